"""Crawled forum posts: one current version per post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POST_COLUMNS = (
    "post_id",
    "thread_id",
    "board_id",
    "author_id",
    "author_name",
    "title",
    "body",
    "tags",
    "posted_at",
    "crawled_at",
    "url",
)


def latest_by(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each ``keys`` group in ``order``.

    Planned as a window group limit: every task drops all but its local first
    row per key before the shuffle, so repeated crawls and exact copies are
    thinned out map-side.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    first = df.withColumn("__rn", F.row_number().over(window)).where(F.col("__rn") == 1)
    return first.drop("__rn")


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the crawl with the greatest ``crawled_at``.

    Rows sharing ``post_id`` and ``crawled_at`` are exact copies, so no further
    tie rule is needed. Idempotent.
    """
    return latest_by(posts, ["post_id"], [F.desc("crawled_at")])
