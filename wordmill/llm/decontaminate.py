"""Find passages of benchmark items in documents, within an edit distance.

Comparing every item with every stretch of every document is out of reach, so an item
is cut into one piece more than the edits it may have. However these edits fall, they
leave at least one piece as it is, so looking up every piece among the runs of words of
a document proposes every occurrence: none is lost. The exact word edit distance of the
item to the window around the piece then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.chunks import parts
from wordmill.llm.words import word_hashes

MIN_WORDS = 5
# Items per pass over the documents: their keys go to every executor, a few MB.
ITEMS_PER_PASS = 20_000
# Words of a piece that are looked up; of a longer piece only the first ones.
_PIECE_WORDS = 8
_PLACES = 1 << 16

RESULT = "doc_id long, item_id long, distance int, item_words int, start_word int"


def run_keys(words: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """For runs of 1 to ``most`` words in turn, a key of the run that starts at each word.

    There is no key where the words end before the run does.
    """
    keys = np.zeros(len(words), np.uint64)
    for length in range(1, min(most, len(words)) + 1):
        keys = keys[: len(words) - length + 1] * np.uint64(0x9E3779B97F4A7C15) + words[length - 1 :]
        yield keys ^ (keys >> np.uint64(29))


def piece_bounds(words: int, edits: int) -> np.ndarray:
    """Where ``edits + 1`` pieces of nearly equal length begin, and the end of the last."""
    return np.arange(edits + 2) * words // (edits + 1)


def closest_window(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least word edit distance of ``item`` to any stretch of ``text``, and that stretch's end."""
    n = len(text)
    steps = np.arange(n + 1)
    row = np.zeros(n + 1, np.int64)
    for i, word in enumerate(item):
        new = np.empty(n + 1, np.int64)
        new[0] = i + 1
        np.minimum(row[1:] + 1, row[:-1] + (text != word), out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class _Items:
    """The words of one pass's items, and the keys of their pieces."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, similarity: float):
        words, offsets = word_hashes(texts)
        self.ids = ids
        self.words = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        self.sets = [set(w.tolist()) for w in self.words]
        self.allowed = [int((1 - similarity) * len(w) + 1e-9) for w in self.words]
        found: dict[int, list[tuple]] = {}
        for i, own in enumerate(self.words):
            if len(own) < MIN_WORDS:
                continue
            bounds = piece_bounds(len(own), self.allowed[i])
            lengths = np.minimum(np.diff(bounds), _PIECE_WORDS)
            for length, keys in enumerate(run_keys(own, int(lengths.max())), 1):
                starts = bounds[:-1][lengths == length]
                if len(starts):
                    found.setdefault(length, []).append((keys[starts], np.full(len(starts), i), starts))
        # Per length of run: sorted keys, their items and offsets, and a filter.
        self.pieces = {}
        for length, own in found.items():
            keys, items, starts = (np.concatenate(x) for x in zip(*own))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[keys >> np.uint64(42)] = True
            self.pieces[length] = keys[order], items[order], starts[order], seen


def _candidates(items: _Items, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (item, first word of the item in ``words``, text) where a text holds a piece."""
    found = [np.zeros((0, 3), np.int64)]
    most = max(items.pieces)
    for first in range(0, len(words), _PLACES):
        block = words[first : first + _PLACES + most - 1]
        for length, keys in enumerate(run_keys(block, most), 1):
            if length not in items.pieces:
                continue
            known, item, offset, seen = items.pieces[length]
            keys = keys[:_PLACES]
            hit = np.flatnonzero(seen[keys >> np.uint64(42)])
            low = np.searchsorted(known, keys[hit], "left")
            times = np.searchsorted(known, keys[hit], "right") - low
            which = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            at = np.repeat(hit, times) + first
            text = np.searchsorted(offsets, at, "right") - 1
            found.append(np.stack([item[which], at - offset[which], text], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _matches(items: _Items, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """(text number, item number, distance, first word) of each item found in each text."""
    proposed = _candidates(items, words, offsets)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    done: dict[tuple[int, int], int] = {}
    lows, highs = offsets[proposed[:, 2]], offsets[proposed[:, 2] + 1]
    for (i, at, text), low, high in zip(proposed.tolist(), lows.tolist(), highs.tolist()):
        # A start a few words further on gives the same window.
        if done.get((text, i), -1 << 60) >= at:
            continue
        item, slack = items.words[i], items.allowed[i]
        stretch = words[max(at - slack, low) : min(at + len(item) + 2 * slack + 1, high)]
        # Every distinct item word that the stretch lacks costs an edit.
        if len(items.sets[i].difference(stretch.tolist())) > slack:
            continue
        done[text, i] = at + slack // 2
        distance, end = closest_window(item, stretch)
        if distance <= slack and distance < best.get((text, i), (1 << 60,))[0]:
            best[text, i] = (distance, max(0, max(at - slack, low) + end - len(item) - low))
    for (text, i), (distance, start) in best.items():
        yield text, i, distance, start


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark items that occur in documents: one row per document and item.

    An item occurs where a stretch of the document is within ``1 - similarity`` word
    edits per word of the item. Columns: ``doc_id``, ``item_id``, ``distance`` (word
    edits), ``item_words`` and ``start_word``, the first word of the closest stretch.
    Several occurrences in a document give one row, the closest. ``similarity`` is above
    0; every occurrence within the distance is found, wherever its edits are.

    Items of fewer than five words are too short to tell a leak and are never found.
    Null and empty texts, on either side, match nothing; rows with a null id are
    matched like others. Only the named columns are read. Documents are read once
    for every 20,000 items, without a shuffle.
    """
    items = benchmark.select(
        F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")
    ).where("text is not null")
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    source = source.where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    result = None
    for p in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p)
        found = _scan(source, own, similarity)
        result = found if result is None else result.unionByName(found)
    return result


def _scan(source: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    table = items.toArrow().combine_chunks()
    ids, texts = table.column("item_id").to_pylist(), table.column("text").to_pylist()
    shipped = source.sparkSession.sparkContext.broadcast((ids, texts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shipped.value
        items = _Items(ids, pa.array(texts, pa.string()), similarity)
        for batch in (part for whole in batches for part in parts(whole)):
            words, offsets = word_hashes(batch.column("text"))
            found = list(_matches(items, words, offsets)) if items.pieces and len(words) else []
            docs = batch.column(0).take(pa.array([f[0] for f in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    docs,
                    pa.array([ids[f[1]] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.int32()),
                    pa.array([len(items.words[f[1]]) for f in found], pa.int32()),
                    pa.array([f[3] for f in found], pa.int32()),
                ],
                names=["doc_id", "item_id", "distance", "item_words", "start_word"],
            )

    return source.mapInArrow(scan, RESULT)


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that hold a benchmark item (see :func:`find_leaks`)."""
    key = options.get("doc_id", "doc_id")
    leaked = find_leaks(documents, benchmark, **options).select(F.col("doc_id").alias(key)).distinct()
    return documents.join(leaked, key, "left_anti")
