"""Learned cuts against a version that lists every cut of every word."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordmill.operators.likeliest import LikeliestCuts, add_parts


def all_cuts(word: str, entries: set[str]) -> list[tuple[str, ...]]:
    if not word:
        return [()]
    sizes = [k for k in range(1, min(8, len(word)) + 1) if k == 1 or word[:k] in entries]
    return [(word[:k], *rest) for k in sizes for rest in all_cuts(word[k:], entries)]


def learn(words: dict[str, int], entries: set[str], passes: int) -> dict[str, float]:
    counts: Counter = Counter()
    for word, n in words.items():
        for i in range(len(word)):
            for k in range(1, min(8, len(word) - i) + 1):
                if k == 1 or word[i : i + k] in entries:
                    counts[word[i : i + k]] += n
    for _ in range(passes + 1):
        total = sum(counts.values())
        p = {piece: n / total for piece, n in counts.items()}
        counts = Counter()
        for word, n in words.items():
            weights = {cut: math.prod(p.get(x, 0) for x in cut) for cut in all_cuts(word, entries)}
            for cut, weight in weights.items():
                for piece in cut:
                    counts[piece] += n * weight / sum(weights.values())
    return p


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(11)
    words = {"".join(pick.choices("甲乙丙丁戊", k=pick.randint(1, 9))): pick.randint(1, 9) for _ in range(120)}
    return words, {"".join(pick.choices("甲乙丙丁戊", k=pick.randint(2, 4))) for _ in range(25)}


def test_probabilities_and_cuts(spark, made_up):
    words, entries = made_up
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    model = LikeliestCuts.fit(table, spark.createDataFrame([(e,) for e in entries], "word string"))
    want = learn(words, entries, 10)
    for piece, number in model.numbers.items():
        assert math.exp(model.log_p[number]) == pytest.approx(want[piece], rel=1e-6, abs=1e-12)
    assert all(b >= a - 1e-9 * abs(a) for a, b in zip(model.likelihoods, model.likelihoods[1:]))
    for row in model.add_pieces(table).collect():
        chances = {cut: math.prod(want.get(x, 0) for x in cut) for cut in all_cuts(row.word, entries)}
        best = max(chances.values())
        equal = [cut for cut, chance in chances.items() if chance >= best * (1 - 1e-9)]
        assert tuple(row.pieces) == max(equal, key=lambda cut: [len(x) for x in cut])


def test_greedy_mistake_is_mended(spark):
    """Greedy cutting takes 研究生 first and leaves 命 alone."""
    seen = {"研究生命起源": 1, "研究": 20, "生命": 20, "起源": 20, "研究生": 3, "生命起源": 5}
    table = spark.createDataFrame(list(seen.items()), "word string, n long")
    entries = spark.createDataFrame([(w,) for w in ("研究", "研究生", "生命", "起源")], "word string")
    cut = {r.word: r.pieces for r in LikeliestCuts.fit(table, entries).add_pieces(table).collect()}
    assert cut["研究生命起源"] == ["研究", "生命", "起源"]
    new = spark.createDataFrame([("新生命",), (None,), ("",)], "word string")
    assert [r.pieces for r in LikeliestCuts.fit(table, entries).add_pieces(new).collect()] == [["新", "生命"], None, None]


def test_words_are_divided_where_no_entry_reaches_across(spark):
    entries = spark.createDataFrame([(w,) for w in ("研究", "研究生", "生命", "起源")], "word string")
    words = spark.createDataFrame([("新研究生命起源",), ("起源研究",), ("新",), ("new",), (None,)], "word string")
    parts = {r.word: r.parts for r in add_parts(words, entries).collect()}
    assert parts == {
        "新研究生命起源": ["新", "研究生命", "起源"], "起源研究": ["起源", "研究"], "新": ["新"], "new": ["new"], None: [None]
    }


def test_parts_teach_the_same_as_whole_words(spark, made_up):
    words, entries = made_up
    entries = spark.createDataFrame([(e,) for e in sorted(entries)[::4]], "word string")
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    parts = add_parts(table, entries).select(F.explode("parts").alias("word"), "n").groupBy("word").agg(F.sum("n").alias("n"))
    assert parts.count() < table.count()
    whole, divided = LikeliestCuts.fit(table, entries), LikeliestCuts.fit(parts, entries)
    assert whole.numbers == divided.numbers
    assert divided.log_p == pytest.approx(whole.log_p, rel=1e-6)
    assert divided.likelihoods == pytest.approx(whole.likelihoods)

    def counts(model, rows):
        cut = model.add_pieces(rows).select(F.explode("pieces").alias("piece"), "n")
        return {r.piece: r.n for r in cut.groupBy("piece").agg(F.sum("n").alias("n")).collect()}

    assert counts(whole, table) == counts(divided, parts)
