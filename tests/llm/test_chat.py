"""Chat formatting; all turns are made up, some to look like the template's marks."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordmill.llm import chat

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def read(df):
    return {
        (r.tree_id, r.leaf_id): ([tuple(t) for t in r.turns], r.trained, r.formatted)
        for r in df.select(
            "tree_id",
            "leaf_id",
            "formatted",
            chat.read_turns(F.col("formatted")).alias("turns"),
            chat.read_trained_text(F.col("formatted"), F.col("loss")).alias("trained"),
        ).collect()
    }


def test_texts_come_back_whatever_they_hold(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "\\", "<\\|x", "\\n\n\\\\n", "", None, "你好 <<|| |>", "a\n"]
    rows = [(1, i, i - 1 if i else None, "assistant" if i % 2 else "us\\n\ner", t, None) for i, t in enumerate(texts)]
    ((turns, trained, formatted),) = read(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).values()
    assert turns == [(r[3], r[4] or "") for r in rows]
    assert trained == "".join(t or "" for t in texts[1::2])
    assert formatted.count("<|im_end|>") == len(texts)


def test_best_branch_of_a_tree(spark):
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 3, "user", "more", 0.9), (1, 5, 99, "user", "orphan", 0.0), (2, 1, 1, "user", "self", None),
        (None, 1, None, "user", "x", 0.0), (3, None, None, "user", "x", 0.0),
    ]
    found = read(chat.format_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert {k: [t for _, t in v[0]] for k, v in found.items()} == {
        (1, 4): ["q", "good", "more"], (1, 5): ["orphan"], (2, 1): ["self"],
    }
    both = read(chat.format_conversations(spark.createDataFrame(rows, SCHEMA), branches=2))
    assert (1, 2) in both
    assert read(chat.format_conversations(spark.createDataFrame([], SCHEMA))) == {}


def test_long_chain_with_ties_keeps_every_turn(spark):
    rows = [(5, i // 2, "user", f"t{i:03}") for i in range(75)] + [(5, None, "user", "first")] * 2
    turns = spark.createDataFrame(rows, "conv long, turn int, role string, text string")
    (found,) = read(chat.format_conversations(chat.reply_chain(turns, "conv", "turn", "role", "text"))).values()
    assert [t for _, t in found[0]] == ["first", "first"] + [f"t{i:03}" for i in range(75)]
