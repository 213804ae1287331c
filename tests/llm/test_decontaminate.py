from __future__ import annotations

import random

import pyarrow as pa

from wordmill.llm import decontaminate
from wordmill.llm.words import word_hashes


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = ["new" + str(rng.random())[2:6]] * rng.randint(0, 1)
    return " ".join(words)


def brute_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_closest_window_equals_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        item, text = (word_hashes(pa.array([prose(rng, rng.randint(1, 12))]))[0] for _ in range(2))
        item[::3] = text[0]
        assert decontaminate.closest_window(item, text)[0] == brute_distance(item.tolist(), text.tolist())


def test_finds_edited_items_and_leaves_clean_documents(spark):
    rng = random.Random(2)
    items = [prose(rng, rng.randint(6, 60)) for _ in range(40)]
    docs = [f"{prose(rng, 80)} {edited(rng, t, len(t.split()) // 7)}. {prose(rng, 50)}" for t in items * 3]
    clean = [prose(rng, 200) for _ in range(100)]
    documents = spark.createDataFrame(list(enumerate(docs + clean)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.find_leaks(documents, benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    planted = {(i, i % len(items)) for i in range(len(docs))}
    assert pairs <= planted
    assert len(pairs) >= 0.97 * len(planted)
    assert decontaminate.drop_leaks(documents, benchmark).count() == documents.count() - len(pairs)


def test_finds_items_of_every_length_at_the_full_distance(spark):
    rng = random.Random(3)
    items, docs = [], []
    for length in [*range(5, 31), 45, 60]:
        item, edits = prose(rng, length).split(), length // 5
        items.append(" ".join(item))
        adjacent = [range(at, at + edits) for at in range(length - edits + 1)]
        spread = [range(first, length, length // edits) for first in range(length // edits)]
        for places in adjacent + [p[:edits] for p in spread]:
            for new in (["changed"], []):
                words = [w for i, word in enumerate(item) for w in (new if i in places else [word])]
                docs.append((len(items) - 1, f"{prose(rng, 9)} {' '.join(words)} {prose(rng, 9)}"))
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert found == {(i, item) for i, (item, _) in enumerate(docs)}


def test_odd_rows(spark):
    item = "one two three four five six"
    documents = spark.createDataFrame(
        [(1, "x " + item.upper() + "!", 9), (1, item, 9), (None, item, 9), (2, None, 9), (3, "", 9), (4, "one two", 9)],
        "doc_id long, text string, item_id int",
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "one two")], "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.distance) for r in decontaminate.find_leaks(documents, benchmark).collect()]
    assert sorted(found, key=str) == [(1, 7, 0), (1, 7, 0), (None, 7, 0)]
    assert decontaminate.find_leaks(documents, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(documents.limit(0), benchmark).count() == 0
