"""Chinese word segmentation by probability: each Han word takes its most probable cut.

A cut's probability is the product of its pieces' probabilities, which are learned from the
text itself. Each pass weighs all cuts of every word by their probability and makes a piece's
new probability its expected share of all pieces. All cuts are weighed together along
the word, with numpy, for many words of one length at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions import is_han
from wordmill.operators.entries import split_words
from wordmill.operators.joins import BROADCAST_MAX_ROWS, row_count
from wordmill.operators.segment import MAX_MATCH, shared_entries
from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

PASSES = 10
# Cuts whose probabilities differ by less than one part in a billion are equal.
TIE = 1e-9
_BATCH = 4096


def _matches(word: str, entries) -> Iterator[tuple[int, int]]:
    """(start, length) of every piece that a cut of the word may use: entries and single characters."""
    for start in range(len(word)):
        yield start, 1
        for length in range(2, min(MAX_MATCH, len(word) - start) + 1):
            if word[start : start + length] in entries:
                yield start, length


def _log_sums(terms: list[np.ndarray]) -> np.ndarray:
    stacked = np.stack(terms)
    top = stacked.max(axis=0)
    top = np.where(np.isfinite(top), top, 0.0)
    return top + np.log(np.exp(stacked - top).sum(axis=0))


def expected_counts(pieces: np.ndarray, log_p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """How often each piece is expected in words of one length, and the words' log-likelihood.

    ``pieces[w, i, k]`` numbers the piece of ``k + 1`` characters from character ``i`` of word
    ``w``, or is -1. ``n`` says how often each word occurs.
    """
    size = pieces.shape[1]
    own = np.where(pieces >= 0, log_p[pieces], -np.inf)
    before, after = np.zeros((2, len(pieces), size + 1))
    for end in range(1, size + 1):
        lengths = range(1, min(MAX_MATCH, end) + 1)
        before[:, end] = _log_sums([before[:, end - k] + own[:, end - k, k - 1] for k in lengths])
    for start in range(size - 1, -1, -1):
        lengths = range(1, min(MAX_MATCH, size - start) + 1)
        after[:, start] = _log_sums([after[:, start + k] + own[:, start, k - 1] for k in lengths])
    counts = np.zeros(len(log_p))
    for k in range(1, min(MAX_MATCH, size) + 1):
        share = np.exp(before[:, : size - k + 1] + own[:, : size - k + 1, k - 1] + after[:, k:] - before[:, -1:])
        numbers = pieces[:, : size - k + 1, k - 1]
        used = numbers >= 0
        counts += np.bincount(numbers[used], (share * n[:, None])[used], len(log_p))
    return counts, float(before[:, -1] @ n)


def best_lengths(pieces: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """For each place of each word, the length of the piece that the best cut from there starts with.

    Between equal cuts, the one whose first differing piece is longer wins.
    """
    size = pieces.shape[1]
    own = np.where(pieces >= 0, log_p[pieces], -np.inf)
    best, lengths = np.zeros((len(pieces), size + 1)), np.ones((len(pieces), size), np.int64)
    for start in range(size - 1, -1, -1):
        values = np.stack([own[:, start, k - 1] + best[:, start + k] for k in range(1, min(MAX_MATCH, size - start) + 1)])
        best[:, start] = values.max(axis=0)
        equal = values >= best[:, start] - TIE
        lengths[:, start] = len(values) - equal[::-1].argmax(axis=0)
    return lengths


def _check_size(entries: DataFrame) -> None:
    if row_count(entries) > BROADCAST_MAX_ROWS:
        raise ValueError(f"a dictionary may have at most {BROADCAST_MAX_ROWS} entries here")


def add_parts(words: DataFrame, entries: DataFrame, word: str = "word", out: str = "parts") -> DataFrame:
    """Add ``out``: each Han word divided wherever no entry reaches across, other words whole.

    Every cut of a word has a piece that ends there, so its parts can be learned from and cut one by
    one with the same result. Parts are short and recur, while most words occur once.
    """
    _check_size(entries)
    shared = shared_entries(entries)

    @F.arrow_udf("array<string>")
    def divide(column: pa.Array) -> pa.Array:
        return split_words(column, shared.value.free_starts)

    w = F.col(word)
    return words.withColumn(out, F.coalesce(divide(F.when(is_han(w) & (F.length(w) > 1), w)), F.array(w)))


class LikeliestCuts:
    """Piece probabilities learned from Han words; :meth:`add_pieces` cuts words with them.

    ``likelihoods`` holds the words' total log-likelihood before each pass; it never falls.
    """

    def __init__(self, numbers: dict[str, int], log_p: np.ndarray, likelihoods: list[float]):
        self.numbers, self.log_p, self.likelihoods = numbers, log_p, likelihoods

    @classmethod
    def fit(cls, words: DataFrame, entries: DataFrame, passes: int = PASSES) -> LikeliestCuts:
        """Learn from a stored table of distinct Han words, or their parts, ``(word, n)`` and ``entries (word)``.

        The pieces are the entries that occur and all single characters. They are held by every
        executor, so more entries than can be broadcast are refused.
        """
        _check_size(entries)
        spark = words.sparkSession
        known = spark.sparkContext.broadcast(frozenset(r.word for r in entries.select("word").toLocalIterator()))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for word, n in zip(*(column.to_pylist() for column in batch.columns)):
                    for start, length in _matches(word, known.value):
                        found[word[start : start + length]] += n
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["piece", "n"])

        totals = words.select("word", "n").mapInArrow(count, "piece string, n long").groupBy("piece")
        totals = totals.agg(F.sum("n").alias("n")).orderBy("piece").toPandas()
        model = cls({piece: i for i, piece in enumerate(totals.piece)}, _log_shares(totals.n.to_numpy(float)), [])
        lattices = save_and_reload(model._lattices(words.select("word", "n")), new_run_folder(spark, "word-lattices"))
        for _ in range(passes):
            model._learn(lattices)
        return model

    def _numbered(self, words: list[str]) -> np.ndarray:
        """The pieces of words of one length, as :func:`expected_counts` takes them."""
        pieces = np.full((len(words), len(words[0]), MAX_MATCH), -1, np.int32)
        for w, word in enumerate(words):
            for start, length in _matches(word, self.numbers):
                pieces[w, start, length - 1] = self.numbers.get(word[start : start + length], -1)
        return pieces

    def _lattices(self, words: DataFrame) -> DataFrame:
        """``(size, n, pieces)``: the numbered pieces of each word, as bytes."""
        shipped = words.sparkSession.sparkContext.broadcast(self)

        def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, n = (column.to_pylist() for column in batch.columns)
                pieces = [shipped.value._numbered([word]).tobytes() for word in words]
                columns = [pa.array([len(w) for w in words], pa.int32()), pa.array(n), pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["size", "n", "pieces"])

        return words.mapInArrow(number, "size int, n long, pieces binary")

    def _learn(self, lattices: DataFrame) -> None:
        log_p = lattices.sparkSession.sparkContext.broadcast(self.log_p)

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, likelihood = np.zeros(len(log_p.value)), 0.0
            for batch in batches:
                sizes, n = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(float)
                for rows in _by_size(sizes):
                    joined = b"".join(batch.column(2).take(pa.array(rows)).to_pylist())
                    pieces = np.frombuffer(joined, np.int32).reshape(len(rows), -1, MAX_MATCH)
                    with np.errstate(divide="ignore"):
                        more, own = expected_counts(pieces, log_p.value, n[rows])
                    counts, likelihood = counts + more, likelihood + own
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, -1)), pa.array(np.append(counts[used], likelihood))], names=["piece", "n"]
            )

        sums = lattices.select("size", "n", "pieces").mapInArrow(weigh, "piece long, n double")
        sums = sums.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        kept = sums.piece >= 0
        self.likelihoods.append(float(sums.n[~kept].sum()))
        counts = np.zeros(len(self.log_p))
        counts[sums.piece[kept]] = sums.n[kept]
        self.log_p = _log_shares(counts)

    def add_pieces(self, words: DataFrame, word: str = "word", out: str = "pieces") -> DataFrame:
        """Add ``out``, the most probable cut of each Han word. Characters never seen stay single."""
        shipped = words.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("array<string>")
        def cut(column):
            model, texts = shipped.value, column.to_numpy()
            result = np.empty(len(texts), object)
            # A last entry stands for characters that no learned word has.
            log_p = np.append(model.log_p, -1e3)
            for rows in _by_size(np.array([len(text or "") for text in texts], int)):
                if not texts[rows[0]]:
                    continue
                pieces = model._numbered(list(texts[rows]))
                pieces[:, :, 0] = np.where(pieces[:, :, 0] < 0, len(log_p) - 1, pieces[:, :, 0])
                for row, lengths in zip(rows, best_lengths(pieces, log_p).tolist()):
                    start, parts = 0, []
                    while start < len(lengths):
                        parts.append(texts[row][start : start + lengths[start]])
                        start += lengths[start]
                    result[row] = parts
            return type(column)(result, index=column.index)

        return words.withColumn(out, cut(word))


def _log_shares(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / max(counts.sum(), 1e-300))


def _by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of equal size, in bounded groups."""
    order = np.argsort(sizes, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        yield from (group[i : i + _BATCH] for i in range(0, len(group), _BATCH))
