"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

from wordmill.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_match_brute_force(spark):
    pick = random.Random(9)
    stems = ["".join(pick.choices("abé", k=pick.randint(5, 9))) for _ in range(40)]
    texts = []
    for _ in range(900):
        word = pick.choice(stems[: pick.randint(1, 40)])
        if pick.random() < 0.3:
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "b"]) + word[at + pick.randint(0, 1) :]
        texts.append(word.upper().replace("É", "é") + "; 12")
    counts = Counter(w for w in (t[:-4].lower() for t in texts) if len(w) >= 6)
    n = {word: k for word, k in counts.items() if k >= 2}
    forms, sizes = {}, {}
    for word in n:
        others = [w for w in n if near(w, word)]
        sizes[word] = len(others)
        best = min(others, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best and n[best] >= 5 * n[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    rows = [(t, 1) for t in [*texts, None, ""]]
    df = spark.createDataFrame(rows, "text string, word int")
    found = {tuple(r) for r in spelling.group_variants(df, min_count=2).collect()}
    assert found == {(w, forms[w], root(w), n[w], sizes[w], n.get(forms[w])) for w in n}
    assert any(forms.values()) and spelling.group_variants(df.limit(0)).count() == 0


def test_pivots_are_disjoint_and_rare():
    grams = [(1, "ab", 0), (2, "bc", 1), (9, "de", 3)]
    assert spelling.choose_pivots(grams) == [(1, "ab", 0), (9, "de", 3)]
    assert spelling.choose_pivots([(5, "ab", 0), (1, "bc", 1), (2, "cd", 2)]) == [(5, "ab", 0), (2, "cd", 2)]
