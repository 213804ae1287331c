"""Encode texts through a table of their distinct chunks.

Where a tokenizer never joins text across white space, each distinct chunk of a
batch is encoded once, and its ids are put back by position.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is split and joined at a time; a longer single text goes alone.
PART_BYTES = 8_000_000
# Distinct chunks that a worker process remembers, about 200 bytes each.
KEPT_CHUNKS = 800_000


def parts(batch: pa.RecordBatch, text: str = "text", most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold a bounded amount of text each, to bound a task's memory."""
    first, size = 0, 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
        if size and size + length > (most or PART_BYTES):
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += length
    if first < batch.num_rows:
        yield batch.slice(first)


def number_chunks(texts: pa.Array, separator: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Cut texts at a separator: distinct chunks, each place's chunk number, the texts' offsets."""
    lists = pc.split_pattern(texts, separator)
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary.to_pylist(), codes, offsets - offsets[0]


class DistinctChunks:
    """Ids of chunks seen so far, kept for later batches of the same worker process.

    ``cut`` may divide a chunk into parts that are encoded on their own; a part that
    many chunks share is then encoded once.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        cut: Callable[[str], tuple[str, ...]] = lambda chunk: (chunk,),
        kept: int = KEPT_CHUNKS,
    ):
        self._encode, self._cut, self._kept = encode, cut, kept
        self._known: dict[str, bytes] = {}

    def ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk as 32-bit integers, encoding only what is new."""
        known = self._known
        if len(known) > self._kept:
            known.clear()
        new = [(c, self._cut(c)) for c in chunks if c not in known]
        parts = list({p for _, cut in new for p in cut if p not in known})
        known.update(zip(parts, self._encode(parts)))
        known.update((c, b"".join([known[p] for p in cut])) for c, cut in new if len(cut) > 1)
        return [known[c] for c in chunks]


def packed(encoded: Iterable[list[int]]) -> Iterator[bytes]:
    """Lists of ids as 32-bit integers."""
    return (array("i", ids).tobytes() for ids in encoded)


def join_ids(
    encoded: list[bytes], codes: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each closed by ``end_id``, and the texts' offsets into them."""
    encoded = [*encoded, array("i", [end_id]).tobytes()]
    sizes = np.array([len(x) for x in encoded], np.int64) // 4
    table = np.frombuffer(b"".join(encoded), np.int32)
    codes = np.insert(codes, offsets[1:], len(encoded) - 1)
    own = sizes[codes]
    before = np.concatenate([[0], np.cumsum(own)])
    places = np.repeat(((np.cumsum(sizes) - sizes)[codes] - before[:-1]).astype(np.int32), own)
    places += np.arange(before[-1], dtype=np.int32)
    return table[places], before[offsets + np.arange(len(offsets))]
