"""Toxicity on made-up text: ``grubnak`` and its forms stand for abuse."""

from __future__ import annotations

import random

from wordmill.llm.toxicity import ToxicityModel, sample_labels


def make(rng, toxic):
    words = ["".join(rng.choices(["la", "mi", "to", "re", "sun"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
    if toxic:
        words[rng.randrange(len(words))] = "grubnak" + rng.choice(["", "la", "mito", "resun", "tore", "sunmi"])
    return " ".join(words)


def test_held_out_accuracy_and_new_forms(spark):
    rng = random.Random(4)
    rows = [(i, make(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    schema = "doc_id long, text string, toxic int"
    model = ToxicityModel.fit(spark.createDataFrame(rows[:600], schema))
    scores = {r.doc_id: r.score for r in model.score(spark.createDataFrame(rows[600:], schema)).collect()}
    right = sum((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[600:])
    assert right >= 0.97 * 300
    odd = [(1, "Grubnakmimi!"), (2, None), (3, ""), (4, "12 ..."), (None, "la mi"), (4, "12 ...")]
    odd = model.score(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    assert len(odd) == 6
    assert all((r.score >= 0.3) == (r.doc_id == 1) and 0 <= r.score <= 1 for r in odd)


def test_without_examples_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], "text string, toxic int")
    scored = ToxicityModel.fit(empty).score(spark.createDataFrame([(1, "la mi")], "doc_id long, text string"))
    assert scored.first().score < 0.01


def test_scores_are_added_to_rows_of_any_id(spark):
    """Invented insults; ids repeat and are null."""
    rows = [(i % 3 or None, "you blorfhead" if i % 2 else "a calm sentence", i % 2) for i in range(200)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = ToxicityModel.fit(df)
    added = sorted((r.doc_id or -1, round(r.toxicity, 9)) for r in model.add_scores(df).collect())
    assert added == sorted((r.doc_id or -1, round(r.score, 9)) for r in model.score(df).collect())
    assert len(added) == 201


def test_word_order_alone_separates_classes(spark):
    """Both classes use the same made-up words equally often; only toxic texts say "geh weg" in this order."""
    rng = random.Random(7)
    rows = []
    for i in range(800):
        words = rng.choices(["sola", "mire", "tonu", "veka", "lipo", "raste"], k=20)
        words[8:10] = ["geh", "weg"] if i % 2 else ["weg", "geh"]
        rows.append((i, " ".join(words), i % 2))
    schema = "doc_id long, text string, toxic int"
    model = ToxicityModel.fit(spark.createDataFrame(rows[:600], schema))
    scores = {r.doc_id: r.score for r in model.score(spark.createDataFrame(rows[600:], schema)).collect()}
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[600:]) >= 190


def test_label_sample_is_bounded_and_merges_repeats(spark):
    rows = [(i, 0) for i in range(5000)] + [(7, 1), (None, 1), (8, None), (9, 5)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    everything = {r.doc_id: r.toxic for r in sample_labels(labels).collect()}
    assert len(everything) == 5000 and everything[7] == 1 and sum(everything.values()) == 1
    assert 800 < sample_labels(labels, most=1000).count() < 1200
    assert sample_labels(labels.limit(0)).count() == 0
