"""Keep a stored word-count table current by merging crawl dates into it.

The store holds numbered versions. A version is the word table, the list of every
crawl date merged so far, and a commit marker written last. A run starts from the last
committed version and merges exactly the dates that are not on its list, so a restart
neither skips nor repeats one, and a date that lands late is merged when it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import utc_date
from wordmill.operators.counts import count_words
from wordmill.operators.tokens import post_tokens
from wordmill.plans.forum import Forum
from wordmill.session import new_run_folder


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def last_version(spark: SparkSession, store: str) -> int:
    """The last committed version of ``store``; 0 if there is none."""
    hpath, fs = _fs(spark, f"{store}/_commits")
    if not fs.exists(hpath):
        return 0
    return max((int(s.getPath().getName()) for s in fs.listStatus(hpath)), default=0)


def merged_dates(spark: SparkSession, store: str) -> list[dt.date]:
    """The crawl dates that ``store`` holds, in order."""
    version = last_version(spark, store)
    if not version:
        return []
    return sorted(r.crawl_date for r in spark.read.parquet(f"{store}/version={version}/dates").collect())


def _commit(spark: SparkSession, store: str, version: int) -> None:
    hpath, fs = _fs(spark, f"{store}/_commits/{version}")
    fs.create(hpath, True).close()


def batch_counts(forum: Forum, posts: DataFrame) -> DataFrame:
    """``(word, n, first_seen, last_seen)`` of a batch of crawled rows, re-crawls included."""
    dated = posts.withColumn("crawl_date", utc_date("crawled_at"))
    tokens = post_tokens(dated, ("crawl_date",)).drop("field", "pos")
    per_day = count_words(tokens, ("crawl_date",), entries=forum.entries, stop=forum.stop)
    return per_day.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
    )


def merge_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: counts add up, first_seen keeps the earliest date, last_seen the latest."""
    s = stored.alias("s")
    b = batch.alias("b")
    return s.join(b, "word", "full").select(
        "word",
        (F.coalesce("s.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))).cast("bigint").alias("n"),
        F.least("s.first_seen", "b.first_seen").alias("first_seen"),
        F.greatest("s.last_seen", "b.last_seen").alias("last_seen"),
    )


def merge_crawl_batches(
    spark: SparkSession, tables: str, store: str, days_per_batch: int | None = None
) -> DataFrame:
    """Merge every crawl date of ``posts`` that ``store`` lacks, and return the stored table.

    All such dates are counted in one pass, or ``days_per_batch`` at a time, oldest
    first; the result does not depend on it. Rows that arrive for a date already merged
    belong to no new date and are left out.
    """
    forum = Forum(spark, tables, new_run_folder(spark, "crawl-merge"))
    posts = forum.table("posts")
    version, done = last_version(spark, store), merged_dates(spark, store)
    days = posts.select(utc_date("crawled_at").alias("d")).distinct()
    pending = sorted({r.d for r in days.collect()} - set(done))
    stored = (
        spark.read.parquet(f"{store}/version={version}/words")
        if version
        else spark.createDataFrame([], "word string, n bigint, first_seen date, last_seen date")
    )
    for i in range(0, len(pending), days_per_batch or max(1, len(pending))):
        chunk = pending[i : i + (days_per_batch or len(pending))]
        # The range on the stored column reaches the scan; the list picks the dates.
        start, end = (_utc_start(d) for d in (chunk[0], chunk[-1] + dt.timedelta(days=1)))
        batch = posts.where((F.col("crawled_at") >= start) & (F.col("crawled_at") < end))
        batch = batch.where(utc_date("crawled_at").isin(chunk))
        merged = merge_counts(stored, batch_counts(forum, batch))
        version, done = version + 1, done + chunk
        merged.write.mode("overwrite").parquet(f"{store}/version={version}/words")
        dates = spark.createDataFrame([(d,) for d in done], "crawl_date date")
        dates.coalesce(1).write.mode("overwrite").parquet(f"{store}/version={version}/dates")
        _commit(spark, store, version)
        stored = spark.read.parquet(f"{store}/version={version}/words")
    return stored


def _utc_start(day: dt.date):
    """The first moment of a UTC date, as a constant column."""
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000))
