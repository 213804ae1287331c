"""Key phrases against an exact solution of the walk."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from wordmill.plans import analytics
from wordmill.plans.analytics import walk_scores
from wordmill.plans.forum import Forum


def exact_phrases(fields: list[list[str]]) -> dict[tuple[str, str], tuple[int, float]]:
    counts = Counter(w for words in fields for w in words)
    nodes = {w: i for i, w in enumerate(sorted(w for w, n in counts.items() if n >= 5))}
    weights = np.zeros((len(nodes), len(nodes)))
    phrases = Counter()
    for words in fields:
        for i, a in enumerate(words):
            for d, b in enumerate(words[i + 1 : i + 5]):
                if a != b and a in nodes and b in nodes:
                    weights[nodes[a], nodes[b]] += 1
                    weights[nodes[b], nodes[a]] += 1
                    phrases[a, b] += d == 0
    total = weights.sum(axis=1)
    share = np.divide(weights, total[:, None], out=np.zeros_like(weights), where=total[:, None] > 0)
    score = np.linalg.solve(np.eye(len(nodes)) - 0.85 * share.T, np.full(len(nodes), 0.15))
    return {(a, b): (n, score[nodes[a]] + score[nodes[b]]) for (a, b), n in phrases.items() if n >= 5}


def test_walk_along_a_path_settles_in_few_steps(spark, tmp_path):
    n = 30
    nodes = spark.createDataFrame([(1, f"w{i:02}") for i in range(n)], "board_id long, word string")
    weights = np.diag(np.ones(n - 1), 1) + np.diag(np.ones(n - 1), -1)
    share = weights / weights.sum(axis=1)[:, None]
    links = [(1, f"w{u:02}", f"w{v:02}", float(share[u, v])) for u, v in zip(*share.nonzero())]
    edges = spark.createDataFrame(links, "board_id long, u string, v string, p double")
    forum = Forum(spark, "", str(tmp_path / "walk"))
    got = [r.s for r in walk_scores(forum, nodes, edges, 0.85, 1e-5).orderBy("word").collect()]
    assert np.allclose(got, np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15)), atol=1e-5)
    assert len(list((tmp_path / "walk").glob("textrank_scores_*"))) <= 7


def test_walk_over_several_ranges_of_words(spark, tmp_path, monkeypatch):
    n = 60
    rng = np.random.default_rng(3)
    weights = np.triu((rng.random((n, n)) < 0.2) * rng.integers(1, 9, (n, n)), 1)
    weights = np.where(np.arange(n)[:, None] == 7, 0, weights + weights.T)
    weights[:, 7] = 0
    monkeypatch.setattr(analytics, "TASK_LINKS", 150)
    nodes = spark.createDataFrame([(b, f"w{i:02}") for b in (1, 2) for i in range(n)], "board_id long, word string")
    links = [(b, f"w{u:02}", f"w{v:02}", float(weights[u, v])) for b in (1, 2) for u, v in zip(*weights.nonzero())]
    edges = spark.createDataFrame(links, "board_id long, u string, v string, p double")
    scores = walk_scores(Forum(spark, "", str(tmp_path / "walk")), nodes, edges, 0.85, 1e-5)
    assert spark.read.parquet(str(tmp_path / "walk/walk_ways")).select("part").distinct().count() > 3
    total = weights.sum(axis=1)[:, None]
    share = np.divide(weights, total, out=np.zeros((n, n)), where=total > 0)
    want = np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15))
    for board in (1, 2):
        assert np.allclose([r.s for r in scores.where(f"board_id = {board}").orderBy("word").collect()], want, atol=1e-5)
