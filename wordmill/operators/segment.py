"""Chinese word segmentation by forward maximum matching against a dictionary.

A Han word (a run piece of at most 64 characters, see
:data:`wordmill.functions.TOKEN_PATTERN`) is cut from the left: at each point
take the longest dictionary entry of at most ``max_len`` characters that starts
there, else the single character, and continue after it. Other words pass
through whole.

Two interchangeable strategies compute the same cut:

* ``"broadcast"``: the dictionary's Han entries are shipped once to every
  executor, and an Arrow UDF looks for them at all places of a batch of words
  together (see :mod:`wordmill.operators.entries`). This is the fast path; it is
  used whenever the entry count is below :data:`~wordmill.operators.joins.BROADCAST_MAX_ROWS`.
* ``"join"``: a purely relational cut for dictionaries too large to ship. The
  distinct words are exploded into ``(start, length)`` candidates, joined to the
  dictionary, reduced to the longest match per start and folded left to right
  with the ``aggregate`` higher-order function, then joined back by word.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions import fold, is_han, words
from wordmill.operators.entries import Entries, split_texts, split_words
from wordmill.operators.joins import BROADCAST_MAX_ROWS, bounded, plan_key, row_count

MAX_MATCH = 8


def match_entries(dictionary: DataFrame, max_len: int = MAX_MATCH) -> DataFrame:
    """Dictionary entries that can change a cut: all-Han, 2 to ``max_len`` characters."""
    pattern = r"^\p{IsHan}{2," + str(max_len) + r"}$"
    return dictionary.select("word").where(F.col("word").rlike(pattern)).distinct()


def entries_by_start(entries: Iterable[str], max_len: int = MAX_MATCH) -> dict[str, tuple[str, ...]]:
    """The entries of 2 to ``max_len`` characters by their first two characters, longest first."""
    found: dict[str, tuple[str, ...]] = {}
    for entry in sorted(entries, key=len, reverse=True):
        if 2 <= len(entry) <= max_len:
            found[entry[:2]] = (*found.get(entry[:2], ()), entry)
    return found


def _cut(word: str, by_start: dict[str, tuple[str, ...]]) -> list[str]:
    """The greedy cut. Where no entry starts, which is most places, one look-up says so."""
    pieces = []
    i, n = 0, len(word)
    while i < n:
        piece = word[i]
        for entry in by_start.get(word[i : i + 2], ()):
            if word.startswith(entry, i):
                piece = entry
                break
        pieces.append(piece)
        i += len(piece)
    return pieces


def forward_max_match(word: str, entries: frozenset[str] | set[str], max_len: int = MAX_MATCH) -> list[str]:
    """Cut ``word`` left to right, longest entry first, single character otherwise."""
    return _cut(word, entries_by_start(entries, max_len))


_SHARED: dict[tuple, object] = {}


def shared_entries(entries: DataFrame, max_len: int = MAX_MATCH):
    """:class:`Entries` as a broadcast, built once per application for equal stored plans."""
    spark = entries.sparkSession
    plan = plan_key(entries)
    key = None if plan is None else (*plan, max_len)
    if key is not None and key in _SHARED:
        return _SHARED[key]
    local = Entries((r.word for r in entries.select("word").toLocalIterator()), max_len)
    shared = spark.sparkContext.broadcast(local)
    if key is not None:
        _SHARED[key] = shared
    return shared


def can_ship(*word_lists: DataFrame) -> bool:
    """Whether each of the stored lists is small enough to be sent to every executor."""
    return all(row_count(words) <= BROADCAST_MAX_ROWS for words in word_lists)


def cut_texts(texts: DataFrame, entries: DataFrame, stop: DataFrame, max_len: int = MAX_MATCH) -> DataFrame:
    """``text`` replaced by ``words``: its segmented words in order, as an array, without stop words.

    A text is cut as a whole, so that its words stay together and need no shuffle to find their
    neighbours. Both lists must be small enough to be shipped, see :func:`can_ship`.
    """
    shared = shared_entries(entries, max_len)
    stopped = texts.sparkSession.sparkContext.broadcast([r.word for r in stop.select("word").toLocalIterator()])

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def cut(found: pa.Array, han: pa.Array) -> pa.Array:
        return split_texts(found, han, shared.value, pa.array(stopped.value, pa.string()))

    keys = [c for c in texts.columns if c != "text"]
    found = texts.select(*keys, words(fold("text")).alias("words"))
    return found.select(*keys, cut("words", F.transform("words", is_han)).alias("words"))


def _broadcast_cutter(shared):

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def cut(words: pa.Array) -> pa.Array:
        return split_words(words, shared.value.greedy_starts)

    return cut


def _relational_cuts(words: DataFrame, entries: DataFrame, max_len: int) -> DataFrame:
    """``(word, pieces)`` for the distinct Han words of ``words.word``, by joins only."""
    distinct = words.select("word").where(is_han("word")).distinct()
    starts = distinct.select(
        "word",
        F.length("word").alias("n"),
        F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("i"),
    )
    candidates = starts.select(
        "word",
        "i",
        F.explode(F.sequence(F.lit(2), F.lit(max_len))).alias("len"),
        "n",
    ).where(F.col("i") + F.col("len") <= F.col("n"))
    candidates = candidates.withColumn("cand", F.substring("word", F.col("i") + 1, F.col("len")))
    right = bounded(entries.select(F.col("word").alias("cand")))
    matched = candidates.join(right, "cand", "left_semi")
    longest = matched.groupBy("word", "i").agg(F.max("len").alias("len"))
    best = longest.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "len"))).alias("best")
    )
    cut = distinct.join(best, "word", "left").select(
        "word",
        F.expr(
            """
            transform(
              aggregate(
                sequence(0, length(word) - 1),
                named_struct('next', 0, 'cuts', cast(array() as array<struct<s:int,l:int>>)),
                (acc, i) -> IF(i = acc.next,
                  named_struct(
                    'next', i + coalesce(try_element_at(best, i), 1),
                    'cuts', array_append(acc.cuts,
                      named_struct('s', i, 'l', coalesce(try_element_at(best, i), 1)))),
                  acc)
              ).cuts,
              c -> substring(word, c.s + 1, c.l))
            """
        ).alias("pieces"),
    )
    return cut


def add_pieces(
    df: DataFrame,
    entries: DataFrame,
    word_col: str = "word",
    out_col: str = "pieces",
    method: str = "auto",
    max_len: int = MAX_MATCH,
    backward: bool = False,
) -> DataFrame:
    """Add ``out_col``: the cut of ``word_col`` for Han words, ``[word]`` otherwise.

    ``entries`` is a ``(word)`` DataFrame such as :func:`match_entries` returns.
    ``method`` is ``"broadcast"``, ``"join"`` or ``"auto"`` (broadcast when the
    entry count is within the broadcast bound). ``backward`` cuts from the right
    instead: the mirrored word is cut with mirrored entries.
    """
    if backward:
        mirrored = entries.select(F.reverse("word").alias("word"))
        cut = df.withColumn("__mirrored", F.reverse(word_col))
        cut = add_pieces(cut, mirrored, "__mirrored", out_col, method, max_len).drop("__mirrored")
        return cut.withColumn(out_col, F.reverse(F.transform(out_col, F.reverse)))
    if method == "auto":
        method = "broadcast" if row_count(entries) <= BROADCAST_MAX_ROWS else "join"
    w = F.col(word_col)
    if method == "broadcast":
        cutter = _broadcast_cutter(shared_entries(entries, max_len))
        # Single characters cannot be cut further and never reach Python.
        pieces: Column = cutter(F.when(is_han(w) & (F.length(w) > 1), w))
        return df.withColumn(out_col, F.coalesce(pieces, F.array(w)))
    if method == "join":
        cuts = _relational_cuts(df.select(w.alias("word")), entries, max_len)
        cuts = cuts.withColumnRenamed("word", "__cut_word").withColumnRenamed("pieces", "__cut")
        joined = df.join(cuts, w == F.col("__cut_word"), "left")
        return joined.withColumn(out_col, F.coalesce(F.col("__cut"), F.array(w))).drop(
            "__cut_word", "__cut"
        )
    raise ValueError(f"unknown segmentation method {method!r}")


def segment(
    tokens: DataFrame,
    entries: DataFrame,
    method: str = "auto",
    max_len: int = MAX_MATCH,
) -> DataFrame:
    """One row per piece: the token columns plus ``sub`` (order in the word) and ``word``."""
    keys = [c for c in tokens.columns if c != "word"]
    cut = add_pieces(tokens, entries, method=method, max_len=max_len)
    return cut.select(*keys, F.posexplode_outer("pieces").alias("sub", "word"))
