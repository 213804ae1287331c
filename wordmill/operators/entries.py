"""Dictionary entries found at every place of many words at once.

The words of an Arrow batch are laid end to end as one array of characters, and numpy looks for
entries at all places together. Pieces are returned as offsets into the same text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHARACTER_BITS = 21


class Entries:
    """Entries of 2 to ``max_len`` characters, by their beginnings.

    ``keys[k]`` has a number for each beginning of ``k + 1`` characters, in ascending order: the
    place of the beginning without its last character in ``keys[k - 1]``, joined with that character.
    """

    def __init__(self, words: Iterable[str], max_len: int):
        known = {word for word in words if 2 <= len(word) <= max_len}
        self.keys: list[np.ndarray] = []
        self.whole: list[np.ndarray] = []
        places = {"": 0}
        for size in range(1, max((len(word) for word in known), default=0) + 1):
            starts = {word[:size] for word in known if len(word) >= size}
            keys = sorted((places[start[:-1]] << _CHARACTER_BITS | ord(start[-1]), start) for start in starts)
            places = {start: i for i, (_, start) in enumerate(keys)}
            self.keys.append(np.array([key for key, _ in keys], np.int64))
            self.whole.append(np.array([start in known for _, start in keys], bool))

    def matches(self, characters: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """``(size, places)`` where entries of each size start, shortest first.

        ``room`` says how many characters a word still has at each place.
        """
        at, start = np.arange(len(characters)), np.zeros(len(characters), np.int64)
        for size, (keys, whole) in enumerate(zip(self.keys, self.whole), 1):
            fits = room[at] >= size
            at, start = at[fits], start[fits]
            wanted = start << _CHARACTER_BITS | characters[at + size - 1]
            start = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[start] == wanted
            at, start = at[known], start[known]
            yield size, at[whole[start]]

    def greedy_starts(self, characters: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each place if the longest entry is taken from left to right."""
        longest = np.ones(len(characters), np.int64)
        for size, places in self.matches(characters, room):
            longest[places] = size
        found = np.flatnonzero(longest > 1)
        taken, free = [], 0
        for place, end in zip(found.tolist(), (found + longest[found]).tolist()):
            if place >= free:
                taken.append(place)
                free = end
        return _starts(len(characters), [(longest[taken], np.array(taken, np.int64))])

    def free_starts(self, characters: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Whether every cut has a piece that starts at the place, as no entry reaches across it."""
        return _starts(len(characters), self.matches(characters, room))


def _starts(n: int, pieces: Iterable[tuple[int | np.ndarray, np.ndarray]]) -> np.ndarray:
    """True for all ``n`` places but those inside of a piece, given as ``(sizes, places)``."""
    starts = np.ones(n, bool)
    for sizes, places in pieces:
        for inside in range(1, int(np.max(sizes, initial=1))):
            starts[places[np.broadcast_to(sizes, places.shape) > inside] + inside] = False
    return starts


def _joined(words: pa.Array) -> bytes:
    """All words one after the other. They lie so in memory already and needn't be taken out singly."""
    present = words.drop_null().cast(pa.string())
    if not len(present):
        return b""
    _, offsets, data = present.buffers()
    ends = np.frombuffer(offsets, np.int32)[[present.offset, present.offset + len(present)]].tolist()
    return data[ends[0] : ends[1]].to_pybytes() if data else b""


def split_words(
    words: pa.Array, starts: Callable[[np.ndarray, np.ndarray], np.ndarray], whole: np.ndarray | None = None
) -> pa.Array:
    """The pieces of each word as a list; null for null. ``starts`` is a method of :class:`Entries`.

    ``whole`` says of each word whether it stays in one piece.
    """
    data = _joined(words)
    sizes = pc.fill_null(pc.utf8_length(words), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    characters = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = np.cumsum(sizes)
    first = starts(characters, np.repeat(ends, sizes) - np.arange(len(characters)))
    if whole is not None:
        first &= ~np.repeat(whole, sizes)
        first[(ends - sizes)[sizes > 0]] = True
    width = 1 + (characters >= 0x80) + (characters >= 0x800) + (characters >= 0x10000)
    after = np.cumsum(width)
    offsets = np.append((after - width)[first], len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    before = np.append(0, np.cumsum(first))[np.append(0, ends)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(before), pieces, mask=words.is_null())


def split_texts(texts: pa.Array, han: pa.Array, entries: Entries, stop: pa.Array) -> pa.Array:
    """The pieces of each text, given as a list of words, without those in ``stop``; null for null.

    Words that are marked in ``han`` are cut from left to right. The others pass through whole.
    """
    whole = pc.invert(han.flatten()).to_numpy(zero_copy_only=False)
    cut = split_words(texts.flatten(), entries.greedy_starts, whole)
    pieces = cut.flatten()
    kept = pc.invert(pc.is_in(pieces, value_set=stop))
    before = np.append(0, np.cumsum(kept.to_numpy(zero_copy_only=False)))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False))
    offsets = before[cut.offsets.to_numpy()[np.append(0, ends)]].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pieces.filter(kept), mask=texts.is_null())
