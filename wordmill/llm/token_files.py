"""Write token ids to Arrow files of equal-length sequences, and read them back.

The ids of all documents, in order of document id and each closed by an end id, form
one stream that is cut into sequences of a fixed length. A file is an Arrow IPC file
with two fixed-size-list columns: ``tokens``, in 16 bits each if the vocabulary allows,
and ``mask``, one bit each, which is false only where the last sequence is filled up. Every batch but the last has the same number
of sequences, so sequence ``i`` is found by division, and a memory-mapped file gives
sequences and masks as views without a copy.

An index table says where each document lies. Tasks write files under names of their
own and report them in the index, which Spark commits once, so a repeated task leaves
at most an unlisted file and never a wrong result.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.chunks import DistinctChunks, join_ids, number_chunks, packed, parts
from wordmill.sources.tables import save_and_reload

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 128
# Chunks and words that a worker process remembers, with their ids.
KEPT_WORDS = 1_400_000
# ">" may end a special token, which is one id.
_WORD_AND_MARKS = re.compile(r"([A-Za-z]+)([!-/:-=?@\[-`{-~]*)")


def _schema(length: int, id_type) -> pa.Schema:
    tokens = pa.list_(pa.from_numpy_dtype(id_type), length)
    return pa.schema([("tokens", tokens), ("mask", pa.list_(pa.bool_(), length))])


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the place in it; Spark's name for S3, ``s3a``, is understood."""
    return fs.FileSystem.from_uri("s3://" + path[6:] if path.startswith("s3a://") else path)


class TokenWriter:
    """Cuts a stream of ids into sequences and writes them to one file."""

    def __init__(self, path: str, length: int = SEQUENCE_LENGTH, id_type=np.uint32):
        self.length, self.id_type, self.size = length, id_type, 0
        self._store, place = _storage(path)
        self._sink = self._store.open_output_stream(place)
        self._file = pa.ipc.new_file(self._sink, _schema(length, id_type))
        self._rest = np.zeros(0, id_type)

    def append(self, ids: np.ndarray) -> None:
        self.size += len(ids)
        ids = np.concatenate([self._rest, ids.astype(self.id_type)])
        step = self.length * BATCH_SEQUENCES
        whole = len(ids) - len(ids) % step
        for first in range(0, whole, step):
            self._write(ids[first : first + step], step)
        self._rest = ids[whole:]

    def _write(self, ids: np.ndarray, size: int) -> None:
        tokens, mask = np.zeros(size, self.id_type), np.zeros(size, bool)
        tokens[: len(ids)], mask[: len(ids)] = ids, True
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (tokens, mask)]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, schema=_schema(self.length, self.id_type)))

    def close(self) -> None:
        if len(self._rest):
            self._write(self._rest, -(-len(self._rest) // self.length) * self.length)
        self._file.close()
        self._sink.close()


class TokenFile:
    """Random access to the sequences of a token file."""

    def __init__(self, path: str):
        store, place = _storage(path)
        local = isinstance(store, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(pa.memory_map(place) if local else store.open_input_file(place))
        self.length = self._file.schema.field("tokens").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Tokens and mask of sequence ``i``, both views of the file."""
        batch, row = self._file.get_batch(i // BATCH_SEQUENCES), i % BATCH_SEQUENCES
        tokens, mask = (batch.column(c).values.slice(row * self.length, self.length) for c in ("tokens", "mask"))
        return tokens.to_numpy(), mask

    def tokens(self, start: int, size: int) -> np.ndarray:
        """``size`` ids of the file's stream from ``start`` on."""
        step = self.length * BATCH_SEQUENCES
        found = []
        while size > 0:
            ids = self._file.get_batch(start // step).column("tokens").values.to_numpy()
            part = ids[start % step : start % step + size]
            found.append(part)
            start, size = start + len(part), size - len(part)
        return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint16), *found])


def _word_and_marks(chunk: str) -> tuple[str, ...]:
    found = _WORD_AND_MARKS.fullmatch(chunk)
    return (found[1].lower(), found[2]) if found else (chunk,)


class WordTokenizer:
    """A tokenizer file applied to batches.

    For tokenizers that ignore case and white space, never join a letter to the
    punctuation after it, and mark the last id of a word. A word is then encoded once
    whatever its capitals and the marks that follow it, and many words in one call.
    """

    def __init__(self, definition: str):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.id_type = np.uint16 if max(vocabulary.values()) < 1 << 16 else np.uint32
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._chunks = DistinctChunks(self._encode, _word_and_marks, KEPT_WORDS)

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        return (e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        words = [c for c in chunks if c.isascii() and c.isalpha()]
        lines = [" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
        ids = np.array([i for line in self._ids(lines) for i in line], np.int32)
        ends = (np.flatnonzero(self._ends_word[ids]) + 1).tolist()
        data = ids.tobytes()
        of_words = (data[4 * a : 4 * b] for a, b in zip([0, *ends], ends, strict=False))
        others = packed(self._ids([c for c in chunks if not (c.isascii() and c.isalpha())]))
        return (next(of_words if c.isascii() and c.isalpha() else others) for c in chunks)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the texts' offsets into them."""
        spaced = pc.replace_substring(texts.fill_null(""), "\n", " ")
        chunks, codes, offsets = number_chunks(spaced, " ")
        return join_ids(self._chunks.ids(chunks), codes, offsets, end_id)


@functools.cache
def load_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer, loaded once per worker process."""
    return WordTokenizer(definition)


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode whole texts in order of ``doc_id``, write token files, and return their index.

    The index, saved at ``folder/index``, has a row per document: ``path``, ``part`` (the
    file's place in the order), ``doc_id``, ``place`` (the document's first id in its file),
    ``n_tokens`` and ``start`` (ids of all documents before it). ``folder`` must be new and
    in a store that all executors can write to.

    Null texts count as empty and consist of the end id. Null ids come first, and rows
    with the same id follow one another by text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shipped = documents.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shipped.value)
        part_id = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part_id:06d}-{uuid.uuid4().hex}.arrow"
        writer = None
        for batch in batches:
            for part in parts(batch, "text"):
                writer = writer or TokenWriter(path, length, tokenizer.id_type)
                ids, offsets = tokenizer.encode(part.column("text"), end_id)
                first = writer.size
                writer.append(ids)
                rows = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([path] * rows, pa.string()),
                        pa.array([part_id] * rows, pa.int32()),
                        part.column("doc_id"),
                        pa.array(offsets[:-1] + first),
                        pa.array(np.diff(offsets)),
                    ],
                    names=["path", "part", "doc_id", "place", "n_tokens"],
                )
        if writer:
            writer.close()

    store, place = _storage(folder)
    store.create_dir(place)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = rows.mapInArrow(write, "path string, part int, doc_id long, place long, n_tokens long")
    index = save_and_reload(index, f"{folder}/documents")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per file.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    index = index.join(files, "part").withColumn("start", F.col("before") + F.col("place")).drop("before")
    return save_and_reload(index, f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, tokens)`` of each document of an index, read from its file.

    ``tokens`` is binary: the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                part = batch.slice(first, 1024)
                tokens = []
                for own, place, size in zip(*(part.column(c).to_pylist() for c in ("path", "place", "n_tokens"))):
                    if own != path:
                        path, file = own, TokenFile(own)
                    tokens.append(file.tokens(place, size).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "tokens"],
                )

    rows = index.select("path", "place", "doc_id", "start", "n_tokens")
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
