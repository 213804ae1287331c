"""Frequency tables and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordmill.operators.joins import anti_join_words
from wordmill.operators.segment import MAX_MATCH, add_pieces


def word_count(pieces: DataFrame, keys: Sequence[str] = (), col: str = "word") -> DataFrame:
    """``(keys..., word, n)``: occurrences per word, optionally per group.

    A plain hash aggregate: each task counts its own rows before the shuffle, so
    a word holding a large share of all rows costs one row per task, not one
    row per occurrence.
    """
    return pieces.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))


def count_words(
    tokens: DataFrame,
    keys: Sequence[str] = (),
    entries: DataFrame | None = None,
    stop: DataFrame | None = None,
    method: str = "auto",
    max_len: int = MAX_MATCH,
    times: str | None = None,
) -> DataFrame:
    """``(keys..., word, n)`` of segmented, stop-filtered words.

    Han words are cut before the only shuffle: most unspaced runs occur once, so
    counting them whole would move nearly all text, while their pieces shrink to
    one row per vocabulary word in each task. Without ``entries`` Han words count
    whole; without ``stop`` nothing is removed. ``times`` names a column that says
    how often each row of ``tokens`` occurs; without it each row counts once.
    """
    total = F.sum(times) if times else F.count(F.lit(1))
    weight = [times] if times else []
    words = tokens
    if entries is not None:
        cut = add_pieces(tokens, entries, method=method, max_len=max_len)
        # The outer form: a plain explode would test the cut for emptiness first, and so cut twice.
        words = cut.select(*keys, F.explode_outer("pieces").alias("word"), *weight)
        if stop is not None:
            words = anti_join_words(words, stop)
    counted = words.groupBy(*keys, "word").agg(total.alias("n"))
    return anti_join_words(counted, stop) if entries is None and stop is not None else counted


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    k: int | None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` (1, 2, ... in ``order`` within ``keys``) and keep ranks up to ``k``.

    ``row_number`` with a rank filter is planned as a window group limit, so each
    task keeps only its local top ``k`` per group before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_words(counts: DataFrame, k: int | None = None) -> DataFrame:
    """``(rank, word, n)``: words by ``n`` descending, ties by word, first ``k``."""
    order = [F.desc("n"), F.asc("word")]
    if k is None:
        return rank_within(counts, [], order, None).select("rank", "word", "n")
    top = counts.orderBy(*order).limit(k)
    return rank_within(top, [], order, None).select("rank", "word", "n")


def top_words_by(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """``(keys..., rank, word, n)``: the ``k`` most frequent words of each group."""
    ranked = rank_within(counts, keys, [F.desc("n"), F.asc("word")], k)
    return ranked.select(*keys, "rank", "word", "n")
