"""Byte-level BPE ids against the tokenizer library's own."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from wordmill.llm import byte_pairs

# Made up for the test: white space, contractions, several scripts, new letters, long runs.
PARTS = [" ", "  ", "a", "the", "\n", "\r\n", "é", "你好", "\x00", "\t", "'s", "'ll", "\x1c", "\xa0", "12", "²", "Ⅷ", "!", "?!", "ß",
         "՘", "\U00011de0", "\U0001f600", "<|endoftext|>", "zqx", "ing"]


def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(path(), "rb") as file:
        ranks = byte_pairs.read_ranks(file.read())
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_equal_the_library(spark, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(500)]
    texts += ["".join(rng.choices(rng.choice(["ab", "-=", "etaoin", "a"]), k=rng.randrange(1, 900))) for _ in range(100)]
    texts += [None, "", " " * 5000, "-" * 50_000, "word " * 3000]
    df = spark.createDataFrame([*enumerate(texts), (None, "no id"), (0, texts[0])], "doc_id long, text string")
    df = df.selectExpr("*", "'x' as ids", "'y' as decoded")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(df, path()), path()).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(empty, path()), path()).count() == 0
    null = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert bytes(byte_pairs.decode_ids(null, path()).first().decoded) == b""
