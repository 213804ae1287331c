"""Group spelling variants: words that one typing error turns into each other.

Pivotal grams find them without comparing all words. A word's letter pairs (bigrams) are
ordered from rare to common. Its prefix is the first three, and its pivots are the two of
them that don't overlap and are rarest together, chosen by dynamic programming. One error
leaves one of two disjoint bigrams whole, so of two near words one has a pivot among the
other's prefix, shifted by one place at most. An index on bigram, length and place joins
them, and the exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.links import last_links
from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

WORD = r"[A-Za-zÀ-ÿ]+"
GRAM = 2
ERRORS = 1
# A partner's length and a shared bigram's place in it, relative to the word's own.
SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


def lower_ascii(word) -> F.Column:
    """Lower-case A to Z only."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(texts: DataFrame, text: str, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of words of at least that length and count over all texts."""
    words = texts.select(F.explode_outer(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("word"))
    words = words.where(F.length("word") >= min_length).groupBy(lower_ascii("word").alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def choose_pivots(grams: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Of a prefix of (frequency, gram, place), the disjoint ones that are rarest together.

    ``best[k]`` after each place is the cheapest choice of k grams up to there.
    """
    ordered = sorted(grams, key=lambda gram: gram[2])
    steps: list[list[tuple[int, list] | None]] = [[(0, []), *[None] * (ERRORS + 1)]]
    for i, gram in enumerate(ordered):
        before = steps[sum(g[2] + GRAM <= gram[2] for g in ordered[:i])]
        best = list(steps[-1])
        for k in range(1, ERRORS + 2):
            if before[k - 1] is not None:
                cost = before[k - 1][0] + gram[0]
                if best[k] is None or cost < best[k][0]:
                    best[k] = (cost, [*before[k - 1][1], gram])
        steps.append(best)
    return steps[-1][-1][1]


def _signatures(words: DataFrame) -> DataFrame:
    """``(word, n, size, pivot, gram, place)``: the prefix of each word, pivots twice."""
    places = F.explode(F.sequence(F.lit(1), F.length("word") - (GRAM - 1)))
    grams = words.select(places.alias("place"), "word").groupBy(F.substring("word", F.col("place"), F.lit(GRAM)).alias("g"))
    # All letters of WORD form 7,744 bigrams at most, in lower case or not.
    frequency = {row.g: row["count"] for row in grams.count().collect()}
    shipped = words.sparkSession.sparkContext.broadcast(frequency)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in batches:
            rows = []
            for word, n in zip(*(column.to_pylist() for column in batch.columns)):
                own = sorted((known[word[i : i + GRAM]], word[i : i + GRAM], i) for i in range(len(word) - GRAM + 1))
                prefix = own[: GRAM * ERRORS + 1]
                for pivot, chosen in ((False, prefix), (True, choose_pivots(prefix))):
                    rows += [(word, n, len(word), pivot, gram, place) for _, gram, place in chosen]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema(
        [("word", pa.string()), ("n", pa.int64()), ("size", pa.int32()), ("pivot", pa.bool_()), ("gram", pa.string()),
         ("place", pa.int32())]
    )
    return words.select("word", "n").mapInArrow(
        sign, "word string, n long, size int, pivot boolean, gram string, place int"
    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: every pair of words one error apart, both ways round.

    ``words`` is a stored table of distinct words of at least four letters, with their counts.
    """
    signed = save_and_reload(_signatures(words), new_run_folder(words.sparkSession, "word-pivots"))
    shift = F.explode(F.array(*(F.struct(F.lit(s).alias("size"), F.lit(p).alias("place")) for s, p in SHIFTS)))
    pivots = signed.where("pivot").select("word", "n", "gram", "size", "place", shift.alias("shift"))
    pivots = pivots.select(
        "word", "n", "gram", F.col("place").alias("own_place"),
        (F.col("size") + F.col("shift.size")).alias("size"), (F.col("place") + F.col("shift.place")).alias("place"),
    )
    prefixes = signed.where("not pivot").select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), "gram", "size", "place"
    )
    # The error is on one side of the shared bigram, so the other sides are equal: a cheap test first.
    end = F.lit(GRAM + 1)
    before = F.substring("word", F.lit(1), F.col("own_place")) == F.substring("other", F.lit(1), F.col("place"))
    after = F.substring("word", F.col("own_place") + end, F.length("word")) == F.substring(
        "other", F.col("place") + end, F.length("other")
    )
    pairs = pivots.join(prefixes, ["gram", "size", "place"]).where(
        (before | after) & (F.levenshtein("word", "other", 1) == 1)
    )
    ends = [F.struct(F.col(w).alias("word"), F.col(n).alias("n")) for w, n in (("word", "n"), ("other", "other_n"))]
    ways = F.array(*(F.struct(a.alias("one"), b.alias("two")) for a, b in (ends, ends[::-1])))
    both = pairs.select(F.explode(ways).alias("way"))
    return both.select(
        "way.one.word", "way.one.n", F.col("way.two.word").alias("other"), F.col("way.two.n").alias("other_n")
    ).distinct()


def group_variants(
    texts: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of the texts.

    Words are runs of Latin letters of at least ``min_length`` and ``min_count`` occurrences,
    with A to Z in lower case. ``n_near`` counts the words that differ by one inserted, deleted
    or replaced letter. The commonest of them (on ties the first in code-point order) is the
    word's form if it is at least ``ratio`` times as common, else there is none. ``root`` is
    the last form that is reached from form to form, or the word itself.

    Null and empty texts have no words. Repeated rows count each. Only the named column is read.
    """
    if min_length < GRAM * (ERRORS + 1):
        raise ValueError(f"words of fewer than {GRAM * (ERRORS + 1)} letters have no two disjoint bigrams")
    folder = new_run_folder(texts.sparkSession, "spelling")
    words = save_and_reload(count_words(texts, text, min_length, min_count), f"{folder}/words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"), F.col("other_n").alias("form_n")))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.when(F.col("best.form_n") >= ratio * F.col("n"), F.col("best")).alias("best"))
    near = save_and_reload(near.select("word", "n_near", "best.form", "best.form_n"), f"{folder}/near")
    roots = last_links(near.where("form is not null").select("word", F.col("form").alias("next")), folder)
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )
