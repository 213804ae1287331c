"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a word list is shipped to every executor. Stop sets and
# lexicons are a few thousand to a few million short strings; anything larger is
# joined with a shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


_COUNTS: dict[tuple, int] = {}


def plan_key(df: DataFrame) -> tuple | None:
    """A key for results derived from stored files: application, plan hash and input files.

    Plans over in-memory data get no key, so nothing about them is remembered.
    """
    files = df.inputFiles()
    if not files:
        return None
    return (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(files)))


def row_count(df: DataFrame) -> int:
    """``df.count()``, remembered per application for equal plans over the same files."""
    key = plan_key(df)
    if key is None:
        return df.count()
    if key not in _COUNTS:
        _COUNTS[key] = df.count()
    return _COUNTS[key]


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting runs a small job; callers pass tables that are already written
    (their count comes from file metadata) or cheap to compute.
    """
    return F.broadcast(df) if row_count(df) <= max_rows else df


def anti_join_words(df: DataFrame, words: DataFrame, col: str = "word") -> DataFrame:
    """Rows of ``df`` whose ``col`` is not a word of ``words`` (column ``word``)."""
    right = bounded(words.select(F.col("word").alias(col)).distinct())
    return df.join(right, on=col, how="left_anti")


# A key with more than this share of all rows is common. There are fewer than 1,000 of them.
COMMON_SHARE = 1e-3


def join_counted(rows: DataFrame, counted: DataFrame, on: str) -> DataFrame:
    """Inner join of ``rows`` to a stored table ``counted`` of one row per key, without hot tasks.

    ``counted`` has a column ``n``, the key's number of rows in ``rows``. The few common keys
    are broadcast and their rows stay where they are; only the others are shuffled.
    """
    total = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.broadcast(counted.where(F.col("n") > COMMON_SHARE * total))
    others = rows.join(common.select(on), on, "left_anti")
    return rows.join(common, on).unionByName(
        others.join(counted.where(F.col("n") <= COMMON_SHARE * total), on)
    )
