"""Sketches, samples, lexicon growth and TextRank against exact or brute-force answers."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wordmill.operators.segment import forward_max_match
from wordmill.plans import analytics, forum, sketches

from .conftest import data_dir


def folder(sf="sf0.01"):
    return os.path.join(data_dir(), sf)


def test_approx_distinct_within_bounds(spark):
    d = folder()
    approx = {r.board_id: r.approx_distinct for r in sketches.approx_distinct_words_per_board(spark, d).collect()}
    exact = dict(
        forum.count_words_per_board(spark, d).groupBy("board_id").count().rdd.map(tuple).collect()
    )
    assert set(approx) == set(exact)
    for board, n in exact.items():
        if n < 100:
            assert approx[board] == n
        assert abs(approx[board] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark):
    d = folder()
    hh = {r.word: r.approx_n for r in sketches.approx_heavy_hitters(spark, d).collect()}
    exact = {r.word: r.n for r in forum.count_words_in_posts(spark, d).collect()}
    total = sum(exact.values())
    assert all(w in hh for w, n in exact.items() if n >= 0.001 * total)
    assert all(exact[w] >= 0.0005 * total for w in hh)
    assert all(abs(hh[w] - exact[w]) <= 0.0005 * total for w in hh)


def test_misra_gries_summary_bound():
    import pandas as pd

    words = ["a"] * 50 + ["b"] * 30 + [f"w{i}" for i in range(200)]
    batches = [pd.DataFrame({"word": words[i : i + 37]}) for i in range(0, len(words), 37)]
    summary, total = list(sketches._misra_gries(iter(batches), 9))
    assert total.c.tolist() == [len(words)]
    est = dict(zip(summary.word, summary.c))
    assert len(est) <= 9
    for w, n in Counter(words).items():
        assert n - len(words) / 10 <= est.get(w, 0) <= n


def test_quantiles_rank_error(spark):
    d = folder()
    rows = sketches.approx_post_length_quantiles(spark, d).collect()
    lengths = {}
    current = forum.Forum(spark, d).current().where(F.col("body").isNotNull())
    for r in current.select("board_id", F.length("body").alias("l")).collect():
        lengths.setdefault(r.board_id, []).append(r.l)
    for r in rows:
        values = lengths[r.board_id]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_sample_is_stable_and_sized(spark):
    d = folder("sf0.1")
    first = sketches.sample_posts_for_review(spark, d)
    again = sketches.sample_posts_for_review(spark, d)
    ids = sorted(r.post_id for r in first.select("post_id").collect())
    assert ids == sorted(r.post_id for r in again.select("post_id").collect())
    assert len(ids) == len(set(ids))
    m = forum.Forum(spark, d).current().count()
    assert abs(len(ids) - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def _grow(words: Counter, entries: set[str], single: set[str], min_count: int, rounds: int):
    added = {}
    known = set(entries)
    singles = set(single)
    for rnd in range(1, rounds + 1):
        pairs = Counter()
        usable = {e for e in known if 2 <= len(e) <= 8}
        for w, c in words.items():
            pieces = forward_max_match(w, usable)
            for a, b in zip(pieces, pieces[1:]):
                if len(a) == 1 and len(b) == 1 and a not in singles and b not in singles:
                    pairs[a + b] += c
        new = {p: n for p, n in pairs.items() if n >= min_count and p not in known}
        if not new:
            break
        for p, n in new.items():
            added[p] = (rnd, n)
        known |= set(new)
    return added


def _exact_textrank(nodes, weights, d=0.85):
    idx = {w: i for i, w in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = Counter()
    for (a, b), w in weights.items():
        out[a] += w
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w / out[a]
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - d * m, np.full(n, 1 - d))))


def test_textrank_matches_linear_solve(spark):
    d = folder("sf0.001")
    f = forum.Forum(spark, d)
    counted = f.counted(("post_id", "board_id"))
    rows = counted.select("board_id", "post_id", "field", "pos", "sub", "word").collect()
    by_field = {}
    for r in rows:
        by_field.setdefault((r.board_id, r.post_id, r.field), []).append(((r.pos, r.sub), r.word))
    per_board = Counter((r.board_id, r.word) for r in rows)
    got = {}
    for r in analytics.textrank_keywords_per_board(spark, d).collect():
        got[(r.board_id, r.rank)] = (r.word, r.score)
    boards = {b for b, _ in per_board}
    for board in boards:
        nodes = sorted(w for (b, w), n in per_board.items() if b == board and n >= 5)
        if not nodes:
            continue
        weights = Counter()
        for (b, _, _), seq in by_field.items():
            if b != board:
                continue
            words = [w for _, w in sorted(seq)]
            for a, c in zip(words, words[1:]):
                if a != c and a in nodes and c in nodes:
                    weights[(a, c)] += 1
                    weights[(c, a)] += 1
        exact = _exact_textrank(nodes, weights)
        ranked = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        for rank, (word, score) in enumerate(ranked, start=1):
            got_word, got_score = got[(board, rank)]
            assert abs(got_score - exact[got_word]) <= 1e-3 * exact[got_word]
            assert abs(got_score - score) <= 1e-3 * score
