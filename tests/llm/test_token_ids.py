"""SentencePiece ids and token files against the tokenizers' own results."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from wordmill.llm import chunks, pieces, token_files
from wordmill.session import new_run_folder

PARTS = [" ", "  ", "a", "the", "\n", "▁", "é", "你", "\x00", "\t", "<s>", "'s", "\x1c", "\xa0", "IT,", "!", "3", "<|endoftext|>"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(400)]
    return [*made, None, "", " ", "  ", "word " * 3000]


def test_pieces_equal_the_library(spark, texts, monkeypatch):
    monkeypatch.setattr(chunks, "PART_BYTES", 500)
    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    encoded = pieces.decode_ids(pieces.encode_texts(df, path("piece_bpe_32k.model")), path("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in encoded.collect()}
    for i, text in enumerate(texts):
        ids = [*model.encode(text or ""), model.eos_id()]
        assert found[i].ids == ids and found[i].decoded == model.decode(ids)
    assert pieces.encode_texts(df.limit(0), path("piece_bpe_32k.model")).count() == 0


def test_files_hold_the_tokenizers_ids_in_order(spark, texts):
    model = tokenizers.Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as path").repartition(3)
    folder = new_run_folder(spark, "test-tokens")
    index = token_files.write_token_files(df, path("word_bpe_49k.json"), folder, end_id=2, length=16)
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)


def test_sequences_are_views_with_masks(tmp_path):
    file = f"{tmp_path}/x.arrow"
    writer = token_files.TokenWriter(file, length=4)
    ids = np.arange(4 * token_files.BATCH_SEQUENCES * 2 + 5)
    for part in np.array_split(ids, 7):
        writer.append(part)
    writer.close()
    reader = token_files.TokenFile(file)
    last = 2 * token_files.BATCH_SEQUENCES + 1
    tokens, mask = reader.sequence(last)
    assert tokens[0] == ids[-1] and mask.to_pylist() == [True, False, False, False]
    tokens, _ = reader.sequence(3)
    assert tokens.tolist() == [12, 13, 14, 15] and not tokens.flags.owndata
    assert (reader.tokens(5, len(ids) - 5) == ids[5:]).all()
    assert pa.ipc.open_file(file).schema.field("tokens").type == pa.list_(pa.uint32(), 4)


def test_empty_table_gives_an_empty_index(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    index = token_files.write_token_files(df, path("word_bpe_49k.json"), new_run_folder(spark, "test-empty"), 2)
    assert token_files.read_token_files(index).count() == 0
