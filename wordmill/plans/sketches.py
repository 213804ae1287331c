"""Bounded-memory estimates and samples for very large forums.

These jobs trade exactness for a fixed footprint per group: mergeable sketches
are built per task and combined, so no step ever holds one group's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.plans.forum import Forum

# HyperLogLog register count exponent: 2^14 registers give a relative
# standard error near 0.8%; small sets stay in the sketch's exact list mode.
HLL_LG_K = 14


def approx_distinct_words_per_board(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_id, approx_distinct)``: HyperLogLog estimate of distinct counted words per board.

    Pieces stream into a per-task sketch per board; sketches are merged after
    the shuffle, which carries one sketch per board and task.
    """
    counted = Forum(spark, tables, out).counted(("post_id", "board_id"))
    sketches = counted.groupBy("board_id").agg(F.hll_sketch_agg("word", HLL_LG_K).alias("sketch"))
    return sketches.select(
        "board_id", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_distinct")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's words with at most ``capacity`` counters.

    Each batch is counted with pandas, merged into the counters, and when more
    than ``capacity`` remain, the (capacity+1)-th largest count is subtracted
    from all and non-positive counters dropped. Every estimate is at most the
    true count and at least the true count minus rows / (capacity + 1).
    """
    counters = pd.Series(dtype="int64")
    rows = 0
    for batch in batches:
        rows += len(batch)
        counts = batch["word"].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    yield pd.DataFrame({"word": counters.index.astype(object), "c": counters.to_numpy(dtype="int64")})
    # The partition's row count, under a null word, gives the total without a second pass.
    yield pd.DataFrame({"word": [None], "c": [rows]})


def approx_heavy_hitters(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    phi: float = 0.001,
    eps: float = 0.0005,
) -> DataFrame:
    """``(word, approx_n)``: words with at least ``phi`` of all counted occurrences.

    Each task keeps a Misra-Gries summary of ``1/eps`` counters; summaries are
    added up per word (a word's estimate is then low by at most ``eps * T``
    over all tasks), and words estimated at ``(phi - eps) * T`` or more are
    reported. Memory per task and the shuffle are bounded by the counter count.
    """
    forum = Forum(spark, tables, out)
    counted = forum.counted().select("word")
    capacity = int(1 / eps)
    summaries = forum.save(
        counted.mapInPandas(lambda it: _misra_gries(it, capacity), schema="word string, c long"),
        "heavy_hitter_summaries",
    )
    estimates = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("approx_n"))
    total = summaries.where(F.col("word").isNull()).select(F.sum("c")).scalar()
    return estimates.where(F.col("approx_n") >= F.lit(phi - eps) * total).select(
        "word", F.col("approx_n").cast("bigint")
    )


def approx_post_length_quantiles(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_id, p50, p90, p99)`` of body lengths with rank error well under 1%."""
    current = Forum(spark, tables, out).current().where(F.col("body").isNotNull())
    q = current.groupBy("board_id").agg(
        F.percentile_approx(F.length("body"), [0.5, 0.9, 0.99], 10_000).alias("q")
    )
    return q.select(
        "board_id",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def sample_posts_for_review(
    spark: SparkSession, tables: str, out: str | None = None, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """Each current post kept independently with probability ``fraction``.

    The draw is a hash of ``post_id`` and ``seed``, so it is the same on every
    rerun and every partitioning, and independent of the board (so every
    board is sampled at the same rate).
    """
    current = Forum(spark, tables, out).current()
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("post_id"), F.lit(seed)), F.lit(scale))
    return current.where(draw < F.lit(int(fraction * scale)))
