"""Forward against backward cuts, compared with a plain Python version."""

from __future__ import annotations

import random

import pytest

from wordmill.operators.segment import add_pieces, forward_max_match
from wordmill.plans.cuts import ambiguous_spans

from .conftest import rows


def backward_cut(word: str, entries: set[str]) -> list[str]:
    mirrored = forward_max_match(word[::-1], {e[::-1] for e in entries})
    return [piece[::-1] for piece in reversed(mirrored)]


def cut_points(pieces: list[str]) -> list[int]:
    points = [0]
    for piece in pieces:
        points.append(points[-1] + len(piece))
    return points


def spans_of(word: str, entries: set[str]) -> list[str]:
    forward, backward = cut_points(forward_max_match(word, entries)), cut_points(backward_cut(word, entries))
    shared = [p for p in forward if p in backward]
    return [
        word[a:b]
        for a, b in zip(shared, shared[1:])
        if any(a < p < b for p in forward + backward)
    ]


@pytest.fixture(scope="module")
def made_up():
    """Random Han words and dictionaries over a small alphabet, so that matches often overlap."""
    pick = random.Random(7)
    alphabet = "甲乙丙丁"
    words = {"".join(pick.choices(alphabet, k=pick.randint(1, 30))) for _ in range(400)}
    entries = {"".join(pick.choices(alphabet, k=pick.randint(2, 8))) for _ in range(60)}
    return sorted(words), entries


@pytest.mark.parametrize("method", ["broadcast", "join"])
def test_backward_cut(spark, made_up, method):
    words, entries = made_up
    df = spark.createDataFrame([(w,) for w in words], "word string")
    known = spark.createDataFrame([(e,) for e in entries], "word string")
    got = {r.word: r.pieces for r in add_pieces(df, known, method=method, backward=True).collect()}
    assert got == {w: backward_cut(w, entries) for w in words}


def test_ambiguous_spans(spark, made_up):
    words, entries = made_up
    df = spark.createDataFrame(list(enumerate(words)), "id long, word string")
    known = spark.createDataFrame([(e,) for e in entries], "word string")
    want = sorted((i, s) for i, w in enumerate(words) for s in spans_of(w, entries))
    assert rows(ambiguous_spans(df, known)) == want
    assert want


def test_known_example(spark):
    df = spark.createDataFrame([("研究生命",), ("研究",)], "word string")
    known = spark.createDataFrame([("研究",), ("研究生",), ("生命",)], "word string")
    assert rows(ambiguous_spans(df, known)) == [("研究生命",)]
