"""Physical plans: what runs where for the main counting job."""

from __future__ import annotations

import os
import re

from wordmill.plans.forum import Forum

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_count_plan_is_broadcast_anti_join_and_arrow_udf(spark):
    forum = Forum(spark, os.path.join(data_dir(), "sf0.001"))
    plan = plan_text(forum.counts(("board_id",)))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan
    # Dedup keeps only the latest crawl per post before and after the shuffle.
    assert "WindowGroupLimit" in plan
    # Only the needed columns are read from the posts table.
    assert "url" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_top_k_uses_group_limit(spark):
    from wordmill.operators.counts import top_words_by

    forum = Forum(spark, os.path.join(data_dir(), "sf0.001"))
    plan = plan_text(top_words_by(forum.counts(("board_id",)), ["board_id"], 20))
    assert plan.count("WindowGroupLimit") >= 2


def test_word_pairs_are_counted_where_they_are_formed(spark):
    from wordmill.plans.analytics import word_cooccurrence_pairs

    plan = plan_text(word_cooccurrence_pairs(spark, os.path.join(data_dir(), "sf0.001")))
    assert re.search(r"hashpartitioning\(cell#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\((cell#\d+, )?(a|word_a)#", plan)
