"""Fetched forum thread pages: latest fetch per url, visible text, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import fold, strip_markup
from wordmill.operators.counts import count_words
from wordmill.operators.posts import latest_by
from wordmill.operators.tokens import tokenize
from wordmill.plans.forum import Forum
from wordmill.sources.tables import read_table


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each url (greatest ``fetched_at``, then ``page_id``)."""
    ok = pages.where(
        (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    )
    return latest_by(ok, ["url"], [F.desc("fetched_at"), F.desc("page_id")])


def page_text(pages: DataFrame) -> DataFrame:
    """``(page_id, text)``: markup stripped, then folded; null html gives null text."""
    return pages.select("page_id", fold(strip_markup("html")).alias("text"))


def latest_page_per_url(spark: SparkSession, tables: str) -> DataFrame:
    """The five ``forum_pages`` columns of the latest successful fetch of every url."""
    return latest_pages(read_table(spark, tables, "forum_pages"))


def extract_page_text(spark: SparkSession, tables: str) -> DataFrame:
    """``(page_id, text)`` for every fetched page."""
    return page_text(read_table(spark, tables, "forum_pages"))


def count_words_in_pages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, n)`` of the visible text of the latest fetch per url, segmented, stop words out."""
    forum = Forum(spark, tables, out)
    text = page_text(latest_pages(forum.table("forum_pages")))
    tokens = tokenize(text, "text", folded=True)
    return forum.save(count_words(tokens, entries=forum.entries, stop=forum.stop), "page_word_counts")
