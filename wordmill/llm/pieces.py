"""SentencePiece ids of texts, and texts of ids.

The vocabulary's pieces never go on from a word into the white space after it, so a
text can be cut before each marker that follows a word. Each distinct marked word is
segmented once per batch, and its ids are joined back by position. The result is the
library's own, id for id.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.chunks import DistinctChunks, join_ids, number_chunks, packed, parts

MARK = "▁"


class Pieces:
    """A SentencePiece model that encodes and decodes batches."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            if MARK in piece.lstrip(MARK):
                raise ValueError(f"piece {piece!r} goes on past white space")
        self._chunks = DistinctChunks(self._encode)

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        # The library gives an empty text no marker, but an empty chunk is a marker alone.
        alone = [self.model.piece_to_id(MARK)]
        return packed(ids if c else alone for c, ids in zip(chunks, self.model.encode(chunks, num_threads=1)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id, and the texts' offsets into them."""
        marked = pc.replace_substring(texts.fill_null(""), " ", MARK)
        chunks, codes, offsets = _join_marks(*number_chunks(marked, MARK))
        return join_ids(self._chunks.ids(chunks), codes, offsets, self.model.eos_id())


@functools.cache
def load_pieces(model: bytes) -> Pieces:
    """The model, loaded once per worker process."""
    return Pieces(model)


def _join_marks(
    chunks: list[str], codes: np.ndarray, offsets: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Put runs of markers together with the word after them.

    The library sets a marker before each text and in place of each space, so a text
    cut at its markers is a list of marked words without their first marker. Empty
    chunks stand for further markers, which may form pieces with one another.
    """
    if "" not in chunks:
        return chunks, codes, offsets
    empty = chunks.index("")
    known = {c: i for i, c in enumerate(chunks)}
    ends = offsets[1:]
    blank = np.flatnonzero(codes == empty)
    text_of = np.searchsorted(ends, blank, "right")
    new_run = np.ones(len(blank), bool)
    new_run[1:] = (np.diff(blank) > 1) | (np.diff(text_of) > 0)
    firsts = np.flatnonzero(new_run)
    codes = codes.copy()
    keep = np.ones(len(codes), bool)
    keep[blank] = False
    for first, size, text in zip(
        blank[firsts].tolist(), np.diff(np.append(firsts, len(blank))).tolist(), text_of[firsts].tolist()
    ):
        after = first + size
        if after < ends[text]:
            chunk = MARK * size + chunks[codes[after]]
        elif size == 1 and first == offsets[text]:
            continue  # the text is empty and gets no marker
        else:
            after, chunk = first, MARK * (size - 1)
        keep[after] = True
        codes[after] = known.setdefault(chunk, len(known))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return list(known), codes[keep], kept[offsets]


def encode_texts(documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the SentencePiece ids of each whole text, followed by the end id.

    ``model_path`` is a model file that this process can read; executors get its content.
    Null texts count as empty and have the end id only. Repeated rows are encoded each.
    """
    with open(model_path, "rb") as file:
        shipped = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shipped.value)
        for batch in batches:
            for part in parts(batch, "text"):
                ids, offsets = pieces.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to rows of ``(doc_id, ids)``. Null ids give an empty text."""
    with open(model_path, "rb") as file:
        shipped = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_pieces(shipped.value).model
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                decoded = [model.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")
