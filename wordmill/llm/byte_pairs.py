"""Byte-level BPE ids of texts, and the bytes of ids, by queries of DuckDB in each task.

A text is cut by the tokenizer's split pattern, and each distinct word is encoded once. A
recursive query joins each word's neighbouring tokens to the table of merges and contracts
the leftmost pair of the lowest rank, until no pair of any word can be merged. Decoding picks the
tokens' bytes from the ordered vocabulary. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wordmill.llm.chunks import parts

# How the vocabulary's texts were cut into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that are cut or decoded at a time, words that one query merges, and words that a
# worker process remembers: they bound a task's memory.
PART_BYTES = 2_000_000
QUERY_WORDS = 20_000
KEPT_WORDS = 400_000
LONG_WORD = 200
# The character of token 0 in long words. Those of higher tokens follow, clear of the surrogates.
_FIRST = 0xE000

_MERGE = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
  SELECT word, tokens FROM new_words
  UNION ALL
  (WITH pairs AS (
     SELECT word, unnest(tokens) * 65536::BIGINT + unnest(tokens[2:]) AS pair, generate_subscripts(tokens, 1) AS place
     FROM state
   ),
   lowest AS (SELECT word, min((id::BIGINT << 32) + place) AS first FROM pairs JOIN merges USING (pair) GROUP BY word),
   places AS (SELECT word, (first >> 32)::INT AS id, first & 4294967295 AS place FROM lowest)
   SELECT word, tokens[:place - 1] || [id] || tokens[place + 2:] FROM places JOIN state USING (word))
)
SELECT tokens FROM state ORDER BY word
"""

# The same for long words, such as a line of dashes. A word is a string with one character per
# token here, so that all repeats of a pair are contracted in one step.
_MERGE_LONG = f"""
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
  SELECT word, array_to_string(list_transform(tokens, lambda id: chr(id + {_FIRST})), '') FROM new_words
  UNION ALL
  (WITH lists AS (SELECT word, list_transform(string_split(tokens, ''), lambda c: unicode(c) - {_FIRST}) AS ids FROM state),
   pairs AS (
     SELECT word, unnest(ids) * 65536::BIGINT + unnest(ids[2:]) AS pair, generate_subscripts(ids, 1) AS place FROM lists
   ),
   lowest AS (SELECT word, min((id, place)) AS first FROM pairs JOIN merges USING (pair) GROUP BY word)
   SELECT word, replace(tokens, substr(tokens, first[2], 2), chr(first[1] + {_FIRST})) FROM lowest JOIN state USING (word))
)
SELECT list_transform(string_split(tokens, ''), lambda c: unicode(c) - {_FIRST})::INT[] AS tokens FROM state ORDER BY word
"""

_DECODE = """
SELECT unhex(array_to_string(
  list_select((SELECT list(bytes ORDER BY id) FROM vocabulary), list_transform(ids, lambda id: id + 1)), ''
)) AS decoded
FROM encoded ORDER BY row
"""


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def _ranges(characters: Iterable[str]) -> str:
    """Characters as the inside of a regular expression's character class."""
    found: list[list[int]] = []
    for code in sorted(map(ord, characters)):
        if found and found[-1][1] == code - 1:
            found[-1][1] = code
        else:
            found.append([code, code])
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in found)


def word_splitter(pattern: str = SPLIT) -> Callable[[str], list[str]]:
    """A function that cuts a text into words as the tokenizer's own library does.

    Libraries follow different versions of Unicode, so newly added letters and numbers can
    differ. Texts that hold any of those are cut by a pattern that knows the difference.
    """
    import regex
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    exact, differing = pattern, set()
    for name in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        wanted, own = set(bytes(library.encode_ordinary(every)).decode()), set(regex.findall(name, every))
        known = f"[{name}--[{_ranges(own - wanted)}]]" if own - wanted else name
        exact = exact.replace(name, f"[{known}{_ranges(wanted - own)}]" if wanted - own else known)
        differing |= own ^ wanted
    plain = regex.compile(pattern).findall
    if not differing:
        return plain
    exact, differs = regex.compile("(?V1)" + exact).findall, re.compile(f"[{_ranges(differing)}]").search
    return lambda text: exact(text) if not text.isascii() and differs(text) else plain(text)


def _lists(rows: list[bytes], read: Callable[[bytes], np.ndarray]) -> pa.ListArray:
    """The numbers that ``read`` finds in the joined rows, as a list for each row."""
    values = read(b"".join(rows))
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends * len(values) // max(ends[-1], 1), pa.int32()), pa.array(values))


class BytePairs:
    """A vocabulary with its merges, in a DuckDB database of one worker process."""

    def __init__(self, lines: bytes):
        import duckdb

        ranks = read_ranks(lines)
        self._split = word_splitter()
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._tokens = {token: np.uint32(rank).tobytes() for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}
        self._database = duckdb.connect(config={"threads": 1})
        merges = [
            (ranks[token[:i]] * 65536 + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self._store("merges", pair=pa.array([m[0] for m in merges]), id=pa.array([m[1] for m in merges], pa.int32()))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._store("vocabulary", id=pa.array(range(len(tokens))), bytes=pa.array([t.hex() for t in tokens]))

    def _store(self, name: str, **columns: pa.Array) -> None:
        self._database.register("given", pa.table(columns))
        self._database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")

    def _query(self, query: str, name: str, **columns: pa.Array) -> pa.ChunkedArray:
        self._database.register(name, pa.table(columns))
        return self._database.sql(query).to_arrow_table().column(0)

    def merge(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        new = [w for w in words if w.encode() not in self._tokens]
        for query, own in (
            (_MERGE, (w for w in new if len(w) <= LONG_WORD)), (_MERGE_LONG, (w for w in new if len(w) > LONG_WORD))
        ):
            for some in batched(own, QUERY_WORDS):
                start = _lists([w.encode() for w in some], lambda all_bytes: self._bytes[np.frombuffer(all_bytes, np.uint8)])
                merged = self._query(query, "new_words", word=pa.array(range(len(some))), tokens=start).combine_chunks()
                ids, ends = merged.values.to_numpy().astype("<u4").tobytes(), (merged.offsets.to_numpy() * 4).tolist()
                yield from ((word, ids[a:b]) for word, a, b in zip(some, ends, ends[1:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for null."""
        known = self._known
        if len(known) > KEPT_WORDS:
            known.clear()
        words = [self._split(text or "") for text in texts]
        new = set().union(*words).difference(known)
        known.update((w, self._tokens[w.encode()]) for w in new if w.encode() in self._tokens)
        known.update(self.merge(new))
        return [b"".join(map(known.__getitem__, own)) for own in words]

    def decode(self, encoded: pa.Array) -> pa.ChunkedArray:
        """The bytes of each row of ids."""
        rows = [x or b"" for x in encoded.to_pylist()]
        lists = _lists(rows, lambda ids: np.frombuffer(ids, "<u4").astype(np.int32))
        return self._query(_DECODE, "encoded", row=pa.array(range(len(rows))), ids=lists)


@functools.cache
def load_byte_pairs(lines: bytes) -> BytePairs:
    """The vocabulary, loaded once per worker process."""
    return BytePairs(lines)


def _apply(rows: DataFrame, ranks_path: str, column: str, out: str, work) -> DataFrame:
    """Add the binary column ``out``: what ``work`` of the vocabulary makes of ``column``."""
    with open(ranks_path, "rb") as file:
        shipped = rows.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(shipped.value)
        for part in (part for batch in batches for part in parts(batch, column, PART_BYTES)):
            yield part.append_column(out, work(pairs, part.column(column)))

    return rows.mapInArrow(run, StructType([*rows.schema, StructField(out, BinaryType())]))


def encode_texts(documents: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the ids of each whole text, without special tokens.

    ``ranks_path`` is a rank file that this process can read; executors get its content.
    Null and empty texts have no ids. Repeated rows are encoded each, and rows with a null
    id too. Other columns are not read.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    encoded = _apply(
        rows, ranks_path, "text", "ids", lambda pairs, texts: pa.array(pairs.encode(texts.to_pylist()), pa.binary())
    )
    return encoded.select("doc_id", "ids")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to rows of ``(doc_id, ids)``.

    Null ids give no bytes, nor do ids outside the vocabulary.
    """
    return _apply(
        encoded.select("doc_id", "ids"), ranks_path, "ids", "decoded",
        lambda pairs, ids: pairs.decode(ids).combine_chunks().cast(pa.binary()),
    )
