"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two pairs of models learn from labelled texts, one model of each pair from the toxic
texts and one from the ordinary ones:

- Characters: what follows four characters of an expression (word). The backoff model that
  both classes share counts in how many contexts a character follows a shorter history
  anywhere in the corpus, labelled or not. A rare or new form of an abusive word is judged
  by the stretches it has in common with known ones.
- Words: which words occur, and what follows a word. Abuse made of ordinary words in a telling
  order is found here.

Where neither class has evidence, the two models of a pair agree and the text counts as
neutral. Evidence is the difference of the toxic and the ordinary log-likelihood. It is
divided by length and taken over the strongest stretches of 1, 8 and 64 words and over the
whole text, so a long text doesn't dilute a short insult, and weak signs add up. A logistic
curve, fitted on labelled texts that the language models have not seen, turns the evidence
into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.chunks import parts
from wordmill.llm.words import mix
from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

ORDER = 5
DISCOUNT = 0.75
# Labelled texts that a model learns from, about; this bounds the size of the model.
FIT_ROWS = 20_000
STRETCHES = (1, 8, 64)
# The history of a word whatever stands before it; a text's first word has history 0.
_ANY = np.uint64(1)
_START, _END = "\x02", "\x03"
_NOT_LETTER = re.compile(r"[\W\d_]+")
_GRAM_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
    np.uint64,
)


def sample_labels(labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic", most: int = FIT_ROWS) -> DataFrame:
    """About ``most`` labelled ids at most, chosen by a hash of the id: ``(doc_id, label)``.

    An id that is labelled both ways counts as toxic; null ids and other labels are left out.
    The result is small enough to broadcast, so the texts need no shuffle to meet their labels.
    """
    found = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    found = found.groupBy(doc_id).agg(F.max(label).alias(label))
    share = min(1.0, most / max(found.count(), 1))
    return found.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(share * (1 << 30)))


def expressions(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct expressions of a batch, their number at each place, and the texts' offsets.

    An expression is a run between white space, in lower case, with only its letters; runs
    without letters are left out.
    """
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    cleaned = pa.array([_NOT_LETTER.sub("", x) for x in coded.dictionary.to_pylist()], pa.string()).dictionary_encode()
    words = cleaned.dictionary.to_pylist()
    codes = cleaned.indices.to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)]
    kept = codes != (words.index("") if "" in words else -1)
    before = np.concatenate([[0], np.cumsum(kept)])
    return words, codes[kept], before[offsets - offsets[0]]


def _hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` code points from each place on."""
    h = np.full(len(points) - ORDER + 1, length, np.uint64)
    for i in range(length):
        h += points[i : i + len(h)] * _GRAM_FACTORS[i]
    return mix(h)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _gram_hashes(grams: list[str], length: int) -> np.ndarray:
    """The hash of each string of ``length`` characters."""
    padded = "".join(g + _END * (ORDER - length) for g in grams)
    return _hashes(_points(padded), length)[::ORDER] if grams else np.zeros(0, np.uint64)


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def word_steps(words: list[str], codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the word before each place (0 at a text's start) and of the word there."""
    own = hash_words(words)[codes]
    before = np.concatenate([np.zeros(1, np.uint64), own])[: len(own)]
    before[offsets[:-1][offsets[:-1] < len(own)]] = 0
    return before, own


def _pair_hashes(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    return mix(before * _GRAM_FACTORS[0] + own * _GRAM_FACTORS[1])


class Ratios:
    """Log-likelihood ratios of known sequences, and of histories for sequences that aren't known."""

    def __init__(self, sequences: np.ndarray, ratios: np.ndarray, histories: np.ndarray, backoffs: np.ndarray):
        self.known = self._table(sequences, ratios)
        self.backoff = self._table(histories, backoffs)

    @staticmethod
    def _table(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(keys):
            return np.zeros(1, np.uint64), np.zeros(1)
        order = np.argsort(keys)
        return keys[order], np.asarray(values, np.float64)[order]

    def of(self, sequences: np.ndarray, histories: np.ndarray) -> np.ndarray:
        (known, ratios), (before, backoffs) = self.known, self.backoff
        at = np.minimum(np.searchsorted(known, sequences), len(known) - 1)
        found = np.where(known[at] == sequences, ratios[at], 0.0)
        rest = np.flatnonzero(known[at] != sequences)
        back = np.minimum(np.searchsorted(before, histories[rest]), len(before) - 1)
        found[rest] = np.where(before[back] == histories[rest], backoffs[back], 0.0)
        return found


class Evidence:
    """What speaks for toxicity in a text: the characters of its words, the words, and their order."""

    def __init__(self, characters: Ratios, order: Ratios):
        """``order`` also knows the words by themselves, as those that follow anything."""
        self.characters, self.order = characters, order

    def of_words(self, words: list[str]) -> np.ndarray:
        """The evidence of each expression's characters, divided by its length."""
        if not words:
            return np.zeros(0)
        points = _points("".join(_START * (ORDER - 1) + w + _END for w in words) + _END * ORDER)
        lengths = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.cumsum(lengths + ORDER)])[:-1]
        size = lengths + 1
        first = np.concatenate([[0], np.cumsum(size)])
        places = np.repeat(starts - first[:-1], size) + np.arange(first[-1])
        ratio = self.characters.of(_hashes(points, ORDER)[places], _hashes(points, ORDER - 1)[places])
        return np.add.reduceat(ratio, first[:-1]) / size

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """One row per text: its strongest stretches and its mean, by characters, words and order.

        Texts without words have only zeros.
        """
        words, codes, offsets = expressions(texts)
        before, own = word_steps(words, codes, offsets)
        distinct = hash_words(words)
        after_any = np.full(len(words), _ANY)
        by_word = self.order.of(_pair_hashes(after_any, distinct), after_any)
        by_order = self.order.of(_pair_hashes(before, own), before)
        found = [_stretches(x, offsets) for x in (self.of_words(words)[codes], by_word[codes], by_order)]
        return np.concatenate(found, axis=1)


def _stretches(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The greatest mean of any stretch of each length, and the mean of all, per text.

    A text shorter than a stretch counts as if neutral words followed it.
    """
    counts = np.diff(offsets)
    result = np.zeros((len(counts), len(STRETCHES) + 1))
    full = np.flatnonzero(counts)
    if len(full):
        sums = np.concatenate([[0.0], np.cumsum(values)])
        first, ends = offsets[:-1][full], np.repeat(offsets[1:], counts)
        places = np.arange(len(values))
        for i, length in enumerate(STRETCHES):
            means = (sums[np.minimum(places + length, ends)] - sums[:-1]) / length
            result[full, i] = np.maximum.reduceat(means, first)
        result[full, -1] = (sums[offsets[1:][full]] - sums[first]) / counts[full]
    return result


def _unsigned(hashes: pa.Array) -> np.ndarray:
    return hashes.to_numpy(zero_copy_only=False).view(np.uint64)


def _fetch(table: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The keys and the last column of a table of bounded size, as flat arrays."""
    batches = table.toArrow().to_batches(max_chunksize=1 << 16)
    values = [batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) for batch in batches]
    hashes = [keys(batch) for batch in batches]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0), *values])


FEATURES = 3 * (len(STRETCHES) + 1)


def _expression_counts(rows: DataFrame) -> DataFrame:
    """(word, toxic, ordinary): how often each expression occurs in each class; 0 if only in other texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            words, codes, offsets = expressions(batch.column(0))
            label = np.repeat(batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False), np.diff(offsets))
            counts = [np.bincount(codes[label == c], minlength=len(words)) for c in (1, 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *map(pa.array, counts)], names=["word", "toxic", "ordinary"]
            )

    counts = rows.mapInArrow(count, "word string, toxic long, ordinary long").where("word <> ''")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _pair_counts(labelled: DataFrame) -> DataFrame:
    """(history, last, toxic, ordinary): the texts of each class where a word follows another, as hashes.

    Every word also follows the history that stands for anything. A text counts once for each
    pair, so that a text which repeats itself doesn't speak for its whole class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            words, codes, offsets = expressions(batch.column(0))
            before, own = word_steps(words, codes, offsets)
            before, own = np.concatenate([before, np.full(len(own), _ANY)]), np.tile(own, 2)
            row = np.tile(np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(offsets)), 2)
            pair = _pair_hashes(before, own)
            once = np.unique(_pair_hashes(pair, row), return_index=True)[1]
            before, own, pair, row = before[once], own[once], pair[once], row[once]
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[row.astype(np.int64)] == 1
            _, first, codes = np.unique(pair, return_index=True, return_inverse=True)
            counts = [np.bincount(codes[c], minlength=len(first)) for c in (toxic, ~toxic)]
            columns = [before[first].view(np.int64), own[first].view(np.int64), *counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], names=["history", "last", "toxic", "ordinary"]
            )

    counts = labelled.mapInArrow(count, "history long, last long, toxic long, ordinary long")
    return counts.groupBy("history", "last").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _order_ratios(pairs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(history, last, ratio) of word pairs, and (history, backoff) for what else may follow a word.

    A pair seen only once is discounted in full: it says no more than its history does, and
    needs no row of its own.
    """
    pairs = save_and_reload(pairs, f"{folder}/pairs")
    both = ("toxic", "ordinary")

    def discount(c: str):
        return F.when(F.col("toxic") + F.col("ordinary") > 1, F.least(F.col(c), F.lit(DISCOUNT))).otherwise(F.col(c))

    def left_over(c: str):
        return F.when(F.sum(c) > 0, F.sum(discount(c)) / F.sum(c)).otherwise(1.0).alias(f"left_{c}")

    histories = pairs.groupBy("history").agg(*(F.sum(c).alias(f"all_{c}") for c in both), *map(left_over, both))
    after_words = pairs.where(F.col("history") != int(_ANY))
    ends = after_words.groupBy("last").agg(F.count("*").alias("kinds"))
    all_kinds = max(after_words.count(), 1)

    def likelihood(c: str):
        own = F.when(F.col(f"all_{c}") > 0, (F.col(c) - discount(c)) / F.col(f"all_{c}")).otherwise(0.0)
        return own + F.col(f"left_{c}") * F.col("kinds") / all_kinds

    ratios = pairs.where("toxic + ordinary > 1").join(histories, "history").join(ends, "last")
    ratios = ratios.select("history", "last", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))
    backoffs = histories.select("history", F.log(F.col("left_toxic") / F.col("left_ordinary")).alias("backoff"))
    return ratios, backoffs.where("backoff <> 0")


def _likelihood_ratios(counts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(gram, ratio) of the labelled texts' sequences and (history, backoff) for what may follow them."""
    padded = F.concat(F.lit(_START * (ORDER - 1)), "word", F.lit(_END))
    places = F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    grams = counts.select(padded.alias("word"), "toxic", "ordinary", places.alias("at"))
    grams = grams.groupBy(F.substring("word", F.col("at"), F.lit(ORDER)).alias("gram")).agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    grams = save_and_reload(grams.withColumn("history", F.substring("gram", 1, ORDER - 1)), f"{folder}/grams")

    # Shared backoff: in how many contexts a character follows a shorter history, in all texts.
    shorter = grams.groupBy(F.substring("gram", 2, ORDER - 1).alias("short")).agg(F.count("*").alias("n"))
    shorter = shorter.withColumn("short_history", F.substring("short", 1, ORDER - 2)).withColumn(
        "last", F.substring("short", -1, 1)
    )
    ends = shorter.groupBy("last").agg(F.count("*").alias("n_last"))
    all_ends = shorter.count()
    after = shorter.groupBy("short_history").agg(F.sum("n").alias("n_after"), F.count("*").alias("kinds"))
    shared = shorter.join(after, "short_history").join(ends, "last")
    shared = shared.select(
        "short",
        (
            (F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("n_last") / max(all_ends, 1))
            / F.col("n_after")
        ).alias("p_shared"),
    )

    totals = [F.sum(c).alias(f"all_{c}") for c in ("toxic", "ordinary")]
    kinds = [F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in ("toxic", "ordinary")]
    grams = grams.where("toxic + ordinary > 0")
    histories = grams.groupBy("history").agg(*totals, *kinds)

    def left_over(c: str):
        return F.when(F.col(f"all_{c}") > 0, DISCOUNT * F.col(f"kinds_{c}") / F.col(f"all_{c}")).otherwise(1.0)

    def likelihood(c: str):
        own = F.when(F.col(f"all_{c}") > 0, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"all_{c}"))
        return F.coalesce(own, F.lit(0.0)) + left_over(c) * F.col("p_shared")

    ratios = (
        grams.join(histories, "history")
        .join(shared, F.substring("gram", 2, ORDER - 1) == F.col("short"))
        .select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))
    )
    backoffs = histories.select("history", F.log(left_over("toxic") / left_over("ordinary")).alias("backoff"))
    return ratios, backoffs


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic curve, with a weak pull of the weights towards 0."""
    if not len(toxic) or not toxic.sum():
        return np.zeros(FEATURES), -20.0
    scale = np.maximum(evidence.std(axis=0), 1e-9)
    x = np.column_stack([evidence / scale, np.ones(len(evidence))])
    pull = np.diag([1.0] * FEATURES + [1e-2])
    at = np.zeros(FEATURES + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (toxic - p) - pull @ at
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + pull, slope)
        at = at + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return at[:-1] / scale, float(at[-1])


class ToxicityModel:
    """A fitted model; :meth:`score` applies it to any DataFrame."""

    def __init__(self, evidence: Broadcast[Evidence], weights: np.ndarray, offset: float):
        self.evidence, self.weights, self.offset = evidence, weights, offset

    @classmethod
    def fit(cls, texts: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
        """Learn classes from the rows whose label is 0 or 1, and the shared backoff from all rows.

        Three quarters of the labelled rows, chosen by a hash of their text, teach the language
        models, and the rest the curve. The model grows with the labelled rows and is sent to
        every task: bound them with :func:`sample_labels`. Null texts are left out. Without toxic
        examples every score is 0.
        """
        spark = texts.sparkSession
        rows = texts.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
        rows = rows.where("text is not null")
        for_curve = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
        labelled = rows.where("toxic in (0, 1)")
        folder = new_run_folder(spark, "toxicity")
        counts = _expression_counts(rows.select("text", F.when(~for_curve, F.col("toxic")).alias("toxic")))
        grams, histories = _likelihood_ratios(counts, folder)
        characters = Ratios(
            *_fetch(grams, lambda batch: _gram_hashes(batch["gram"].to_pylist(), ORDER)),
            *_fetch(histories, lambda batch: _gram_hashes(batch["history"].to_pylist(), ORDER - 1)),
        )
        pairs, firsts = _order_ratios(_pair_counts(labelled.where(~for_curve)), folder)
        order = Ratios(
            *_fetch(pairs, lambda batch: _pair_hashes(_unsigned(batch["history"]), _unsigned(batch["last"]))),
            *_fetch(firsts, lambda batch: _unsigned(batch["history"])),
        )
        model = cls(spark.sparkContext.broadcast(Evidence(characters, order)), np.zeros(FEATURES), -20.0)
        found = labelled.where(for_curve).select("toxic", model._measure()("text").alias("evidence")).toPandas()
        evidence = np.array(found.evidence.tolist(), float).reshape(-1, FEATURES)
        model.weights, model.offset = _fit_curve(evidence, found.toxic.to_numpy(float))
        return model

    def _measure(self):
        """A column function: the evidence in a text, as an array."""
        shipped = self.evidence

        @F.pandas_udf("array<double>")
        def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(list(_by_parts(shipped.value.of_texts, batch, FEATURES)), dtype=object)

        return measure

    def add_scores(self, documents: DataFrame, text: str = "text", out: str = "toxicity") -> DataFrame:
        """Add a score from 0 to 1 to every row, whatever its other columns hold; higher is likelier toxic.

        Null and empty texts, and texts without letters, have no evidence and get the
        low score of a neutral text. Repeated rows are scored each.
        """
        shipped, weights, offset = self.evidence, self.weights, self.offset

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                found = _by_parts(shipped.value.of_texts, batch, FEATURES) @ weights + offset
                yield pd.Series(1 / (1 + np.exp(-np.clip(found, -700, 700))))

        return documents.withColumn(out, score(F.col(text)))

    def score(self, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``(doc_id, score)`` for every row, as :meth:`add_scores` scores it."""
        rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        return self.add_scores(rows, out="score").select("doc_id", "score")


def _by_parts(measure, texts: pd.Series, width: int) -> np.ndarray:
    """Apply ``measure`` to a bounded amount of text at a time."""
    rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
    return np.concatenate([np.zeros((0, width)), *(measure(part.column(0)) for part in parts(rows))])
