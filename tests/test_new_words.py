"""New words equal a brute-force search, and recounting uses them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from wordmill.functions import is_han
from wordmill.plans.forum import Forum
from wordmill.plans.new_words import discover_new_words, recount_with_new_words


def _entropy(neighbours: Counter, n: int) -> float:
    return -sum(c / n * math.log(c / n) for c in neighbours.values())


def test_new_words_equal_brute_force(spark, sf001):
    forum = Forum(spark, sf001)
    runs = [r.word for r in forum.tokens(()).where(is_han("word")).select("word").collect()]
    known = {r.word for r in forum.lexicon.select("word").union(forum.stop.select("word")).collect()}
    counts, before, after = Counter(), defaultdict(Counter), defaultdict(Counter)
    for number, run in enumerate(runs):
        for i in range(len(run)):
            for j in range(i + 1, min(i + 4, len(run)) + 1):
                seq = run[i:j]
                counts[seq] += 1
                before[seq][run[i - 1] if i else (number, i)] += 1
                after[seq][run[j] if j < len(run) else (number, i)] += 1
    total = sum(map(len, runs))
    expected = {}
    for seq, n in counts.items():
        if len(seq) < 2 or n < 5 or seq in known:
            continue
        cohesion = min(math.log(n * total / (counts[seq[:k]] * counts[seq[k:]])) for k in range(1, len(seq)))
        freedom = min(_entropy(before[seq], n), _entropy(after[seq], n))
        if cohesion >= 2 and freedom >= 1:
            expected[seq] = (n, cohesion, freedom)
    got = {r.word: tuple(r)[1:] for r in discover_new_words(spark, sf001, min_count=5, min_freedom=1.0).collect()}
    assert expected and got.keys() == expected.keys()
    for word, values in expected.items():
        assert got[word] == pytest.approx(values)


def test_recount_lists_only_changes(spark, sf01):
    rows = recount_with_new_words(spark, sf01).collect()
    assert any(r.is_new and r.n_before == 0 for r in rows)
    assert all(r.delta == r.n_after - r.n_before != 0 for r in rows)
