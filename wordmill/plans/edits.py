"""The edit feed: validation, merging into current posts, and its effect on counts.

Edits arrive late, out of order and repeated. An edit is identified by
``(post_id, edit_seq)``; copies collapse to one. The state of a post after its
edits is a pure function of its base row and its set of edits, so it is
computed with one group-by per post rather than by replaying rows in arrival
order, which makes the result independent of delivery order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import EDGE_SPACE
from wordmill.operators.joins import bounded
from wordmill.operators.posts import current_posts
from wordmill.plans.forum import Forum
from wordmill.sources.tables import read_table

ACTIONS = ("edit", "edit_title", "delete", "restore")


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``(post_id, edit_seq)`` with ``n_copies``, the rows delivered for it."""
    return edits.groupBy("post_id", "edit_seq").agg(
        F.first("action").alias("action"),
        F.first("edited_at").alias("edited_at"),
        F.first("new_title").alias("new_title"),
        F.first("new_body").alias("new_body"),
        F.count(F.lit(1)).cast("int").alias("n_copies"),
    )


def merge_edits(base: DataFrame, edits: DataFrame) -> DataFrame:
    """``(post_id, title, body, deleted, n_edits, updated_at)`` for every post of ``base``.

    ``base`` holds one row per post (``post_id, title, body, crawled_at``).
    Edits of unknown posts, and edits made at or before the base crawl, are
    ignored; the rest apply in ``edit_seq`` order.
    """
    stamps = base.select("post_id", "crawled_at")
    applied = (
        distinct_edits(edits)
        .join(stamps, "post_id")
        .where(F.col("edited_at") > F.col("crawled_at"))
    )
    seq = F.col("edit_seq")
    act = F.col("action")
    body_seq = F.when((act == "edit") & F.col("new_body").isNotNull(), seq)
    title_seq = F.when(act == "edit_title", seq)
    state_seq = F.when(act.isin("delete", "restore"), seq)
    per_post = applied.groupBy("post_id").agg(
        F.max_by("new_body", body_seq).alias("e_body"),
        F.max(body_seq).alias("e_body_seq"),
        F.max_by("new_title", title_seq).alias("e_title"),
        F.max(title_seq).alias("e_title_seq"),
        F.max_by(act, state_seq).alias("e_state"),
        F.count(F.lit(1)).cast("int").alias("n_edits"),
        F.max_by("edited_at", seq).alias("e_updated_at"),
    )
    merged = base.join(per_post, "post_id", "left")
    return merged.select(
        "post_id",
        F.when(F.col("e_title_seq").isNotNull(), F.col("e_title")).otherwise(F.col("title")).alias("title"),
        F.when(F.col("e_body_seq").isNotNull(), F.col("e_body")).otherwise(F.col("body")).alias("body"),
        F.coalesce(F.col("e_state") == "delete", F.lit(False)).alias("deleted"),
        F.coalesce("n_edits", F.lit(0)).cast("int").alias("n_edits"),
        F.coalesce("e_updated_at", "crawled_at").alias("updated_at"),
    )


def apply_post_edits(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Current title, body and deletion state of every post; written as the current-posts table."""
    forum = Forum(spark, tables, out)
    merged = merge_edits(forum.current(), forum.table("post_edits"))
    return forum.save(merged, "current_posts")


def validate_post_edits(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(post_id, edit_seq, action, n_copies, reason)`` for every distinct edit.

    Valid edits (null reason) and quarantined ones are written as two tables.
    """
    forum = Forum(spark, tables, out)
    edits = distinct_edits(forum.table("post_edits"))
    known = forum.table("posts").select("post_id").distinct().withColumn("known", F.lit(True))
    act = F.col("action")
    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_post"))
        .when(
            ((act == "edit") & F.col("new_body").isNull())
            | ((act == "edit_title") & F.col("new_title").isNull()),
            F.lit("no_content"),
        )
        .when(~act.isin(*ACTIONS), F.lit("bad_action"))
    )
    checked = edits.join(known, "post_id", "left").withColumn("reason", reason).drop("known")
    checked = forum.save(checked, "checked_edits")
    forum.save(checked.where(F.col("reason").isNull()).drop("reason"), "valid_edits")
    forum.save(checked.where(F.col("reason").isNotNull()), "quarantined_edits")
    return checked.select("post_id", "edit_seq", "action", "n_copies", "reason")


def validate_posts_with_quarantine(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(post_id, crawled_at, reason)`` for every distinct crawled row.

    Rows equal in ``post_id`` and ``crawled_at`` are copies and collapse to one.
    Valid rows go to the clean posts table, the others to a quarantine table.
    """
    forum = Forum(spark, tables, out)
    rows = forum.table("posts").dropDuplicates(["post_id", "crawled_at"])
    boards = bounded(forum.table("boards").select("board_id", F.lit(True).alias("known")))

    def blank(c: str):
        return F.coalesce(F.length(F.trim(F.col(c), F.lit(EDGE_SPACE))) == 0, F.lit(True))

    reason = (
        F.when(F.col("known").isNull(), F.lit("unknown_board"))
        .when(blank("title") & blank("body"), F.lit("no_text"))
        .when(F.col("crawled_at") < F.col("posted_at"), F.lit("clock_skew"))
    )
    checked = forum.save(rows.join(boards, "board_id", "left").withColumn("reason", reason).drop("known"), "checked_posts")
    forum.save(checked.where(F.col("reason").isNull()).drop("reason"), "valid_posts")
    forum.save(checked.where(F.col("reason").isNotNull()), "quarantined_posts")
    return checked.select("post_id", "crawled_at", "reason")


def edit_word_delta(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, n_before, n_after, delta)``: counted words before and after the edit feed."""
    forum = Forum(spark, tables, out)
    current = forum.current()
    before = forum.counts(posts=current)
    merged = merge_edits(current, forum.table("post_edits")).where(~F.col("deleted"))
    after = forum.counts(posts=merged)
    joined = before.withColumnRenamed("n", "n_before").join(
        after.withColumnRenamed("n", "n_after"), "word", "full"
    )
    return joined.select(
        "word",
        F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce("n_after", F.lit(0)).cast("bigint").alias("n_after"),
        (F.coalesce("n_after", F.lit(0)) - F.coalesce("n_before", F.lit(0))).cast("bigint").alias("delta"),
    )


def current_base(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated posts as the starting table of the edit merge."""
    return current_posts(read_table(spark, tables, "posts"))
