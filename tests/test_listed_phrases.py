"""Mentions of listed phrases against a naive search."""

from __future__ import annotations

import random
import re

import pytest

from wordmill.operators import phrases as operator

from .conftest import rows


def mentions(text: str, phrase: str) -> int:
    inside = {i for m in re.finditer(r"[a-z]+(?:'[a-z]+)*|[0-9]+", text) for i in range(m.start() + 1, m.end())}
    return sum(
        text.startswith(phrase, i) and i not in inside and i + len(phrase) not in inside for i in range(len(text))
    )


@pytest.mark.parametrize("held", [1_000_000, 7])
def test_counts_match_naive_search(spark, monkeypatch, held):
    monkeypatch.setattr(operator, "AUTOMATON_PHRASES", held)
    pick = random.Random(5)
    made = ["".join(pick.choices(["甲", "乙", "丙", "ab", "a", "1", " ", "'", ","], k=pick.randint(0, 40))) for _ in range(200)]
    texts = [(made[i], made[-i] if i % 5 else None) for i in range(200)]
    listed = sorted({t[i : i + k] for t in made[:40] if t for i, k in [(pick.randrange(len(t)), pick.randint(1, 4))]} | {"cat", "甲乙甲乙"})
    df = spark.createDataFrame([*texts, ("category cat", "甲乙甲乙")], "title string, body string")
    found = operator.count_phrases(df, ("title", "body"), spark.createDataFrame([(p,) for p in listed], "phrase string"))
    per_row = {p: [mentions(a or "", p) + mentions(b or "", p) for a, b in [*texts, ("category cat", "甲乙甲乙")]] for p in listed}
    assert rows(found) == [(p, sum(per_row[p]), sum(n > 0 for n in per_row[p])) for p in listed]
    assert sum(per_row["cat"]) == 1
