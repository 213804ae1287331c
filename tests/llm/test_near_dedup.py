from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from wordmill.llm import near_dedup
from wordmill.llm.graph import components
from wordmill.llm.words import shingle_hashes, word_hashes


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


def test_words_and_shingles():
    texts = pa.array(["Ab, c你好x ab", None, "", "AB c", "a b c d e f", "!!"])
    words, offsets = word_hashes(texts)
    assert np.diff(offsets).tolist() == [6, 0, 0, 2, 6, 0]
    assert words[0] == words[5] == words[6] and len(set(words[:5].tolist())) == 5
    assert np.diff(shingle_hashes(words, offsets)[1]).tolist() == [2, 0, 0, 1, 2, 0]


def test_components_equal_brute_force(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(i, i + 1) for i in range(300, 360)]
    least = {n: n for e in edges for n in e}
    for _ in edges:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: c for n, c in least.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_groups_of_copies(spark):
    rng = random.Random(6)
    texts, family = [], []
    for i in range(60):
        base = prose(rng, rng.randint(60, 200))
        for copy in range(1 if i % 3 else 12 if i else 150):
            words = base.split()
            if copy % 2:  # the shingles around two changed words differ: similarity 0.83 or more
                for _ in range(len(words) // 60):
                    words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words) + "!" * (copy % 4))
            family.append(i)
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[j], "x") for i, j in enumerate(order)]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, words string"))
    groups = {r.doc_id: r for r in found.collect()}
    by_family = {}
    for i, j in enumerate(order):
        by_family.setdefault(family[j], set()).add(groups[i].group_id)
    assert all(len(g) == 1 for g in by_family.values())
    assert len(set.union(*by_family.values())) == 60
    assert sum(r.kept for r in groups.values()) == 60


def test_odd_rows(spark):
    rows = [(1, "a b"), (2, "A, b!"), (3, None), (4, ""), (5, "..."), (6, "..."), (None, "a b"), (2, "A, b!")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.group_id, r.kept) for r in near_dedup.group_near_duplicates(df).collect())
    assert [f for f in found if f[0] in "12"] == [("1", 1, True), ("2", 1, False), ("2", 1, False)]
    assert all(kept for i, _, kept in found if i not in "12")
    assert near_dedup.drop_near_duplicates(df).count() == 6
    assert near_dedup.group_near_duplicates(df.limit(0)).count() == 0
