"""Streaming word counts resume after a stop and equal the batch answer."""

from __future__ import annotations

import os

import pytest
from wordmill.plans.forum import Forum

from .conftest import data_dir


def test_incremental_merge_takes_late_dates_once(spark, tmp_path):
    from wordmill.functions import utc_date
    from wordmill.plans.incremental import last_version, merge_crawl_batches, merged_dates

    tables = os.path.join(data_dir(), "sf0.001")
    whole = sorted(map(tuple, merge_crawl_batches(spark, tables, str(tmp_path / "whole")).collect()))

    posts = spark.read.parquet(f"{tables}/posts.parquet")
    days = sorted({r[0] for r in posts.select(utc_date("crawled_at").alias("d")).collect()})
    late = days[3::7]
    folder = str(tmp_path / "tables")
    for name in ("stop_entries", "lexicon"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    day = utc_date("crawled_at")
    posts.where(~day.isin(late)).write.parquet(f"{folder}/posts.parquet")
    store = str(tmp_path / "store")
    merge_crawl_batches(spark, folder, store, days_per_batch=150)
    posts.where(day.isin(late)).write.mode("append").parquet(f"{folder}/posts.parquet")
    assert sorted(map(tuple, merge_crawl_batches(spark, folder, store).collect())) == whole
    version = last_version(spark, store)
    assert merged_dates(spark, store) == days
    assert sorted(map(tuple, merge_crawl_batches(spark, folder, store).collect())) == whole
    assert last_version(spark, store) == version
