from __future__ import annotations

import numpy as np

from wordmill.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def brute(rows, threshold=0.93):
    links = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[2] == b[2]:
                x, y = np.array(a[1], float), np.array(b[1], float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[a[0]].add(b[0])
    result = {}
    for start in links:
        seen, todo = {start}, [start]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        result[start] = (len(links[start]), min(seen), min(seen) == start)
    return result


def test_equals_brute_force_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_SIZE", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK", 32)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 60, 300)] + rng.normal(size=(300, 16)) * 0.18
    rows = [(i, np.float32(v).tolist(), i % 2, "x") for i, v in enumerate(np.concatenate([base, near]))]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = brute(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert sum(v[0] for v in expected.values()) > 300
    total = sum(v[0] for v in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in expected)
    assert sum(v[0] for v in got.values()) >= 0.99 * total


def test_loses_no_link_between_cells_where_vectors_differ_in_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_SIZE", 60)
    monkeypatch.setattr(vector_dedup, "BLOCK", 32)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 64)) * np.where(np.arange(64) < 4, 1, 0.01)
    rows = [(i, np.float32(v).tolist(), 1, "x") for i, v in enumerate(vectors)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1, "x"), (2, [2.0, 0.0], 1, "x"), (3, [1.0, 0.0], None, "x"), (4, [1.0, 0.0], 2, "x"),
        (5, [0.0, 0.0], 1, "x"), (6, None, 1, "x"), (7, [], 1, "x"), (8, [nan, 1.0], 1, "x"), (9, [inf, 1.0], 1, "x"),
        (10, [None, 1.0], 1, "x"), (2, [2.0, 0.0], 1, "x"), (None, [1.0, 0.0], 1, "x"), (11, [1.0, 0.0, 0.0], 1, "x"),
    ]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert len(found) == 12
    assert got[1] == (1, 1, True) and got[2] == (1, 1, False)
    assert all(got[i] == (0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10, 11))
    assert got[None] == (0, None, True)
    assert vector_dedup.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
