"""Words and word shingles of a batch of texts, as flat hash arrays.

A word is a single Han, Kana or Hangul character, or a run of other characters
that holds no white space and no ASCII punctuation. Case is folded. Hashes are
the same in every process, and computed with a few numpy passes over the
texts' UTF-8 bytes, so no string object is made for any word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_SLICE_BYTES = 1 << 20
_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
     0xA0761D6478BD642F],
    dtype=np.uint64,
)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _byte_values() -> np.ndarray:
    """A random value per byte; 0 for control characters, white space and ASCII punctuation."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    kept = np.zeros(256, bool)
    kept[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
    kept[128:] = True
    return np.where(kept, values | np.uint64(1), np.uint64(0))


_VALUES = _byte_values()
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        table = np.full(n, base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base]


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and each text's start and the last one's end."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of every text, and the texts' offsets into them.

    Null texts count as empty.
    """
    if len(texts) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    data, ends = utf8_buffer(pc.utf8_lower(texts.fill_null("")))
    hashes, counts = [], []
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + _SLICE_BYTES, "right")) - 1)
        part, own = _hash_slice(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        hashes.append(part)
        counts.append(own)
        first = last
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _hash_slice(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjoining texts, and how many words each has.

    The hash of a word is the polynomial over its bytes, read off prefix sums;
    separators add nothing, so a word's sum may run up to the next word's start.
    """
    n = len(data)
    values = _VALUES[data]
    inside = values != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    text_starts = ends[:-1][ends[:-1] < n]
    start[text_starts] = inside[text_starts]
    own_word = (data >= 0xE3) & (data <= 0xED)
    if own_word.any():
        start |= own_word
        start[3:] |= own_word[:-3] & inside[3:]
    places = np.flatnonzero(start)
    if len(places) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(ends) - 1, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, n)[:n], out=sums[1:])
    until = sums[np.append(places[1:], n)]
    hashes = mix((until - sums[places]) * _power_table(_INVERSE, n)[places])
    return hashes, np.diff(np.searchsorted(places, ends))


def shingle_hashes(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the texts' offsets into them.

    A text of one to four words has a single shingle of all its words; a text
    without words has none.
    """
    counts = np.diff(offsets)
    n = len(words)
    shingles = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        if n > i:
            shingles[: n - i] += words[i:] * factor
    own = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    for t in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        short = words[offsets[t] : offsets[t + 1]]
        shingles[offsets[t]] = (short * _FACTORS[: len(short)]).sum(dtype=np.uint64)
    shingle_offsets = np.concatenate([[0], np.cumsum(own)])
    taken = np.repeat(offsets[:-1] - shingle_offsets[:-1], own) + np.arange(shingle_offsets[-1])
    return mix(shingles[taken]), shingle_offsets
