"""Find Chinese words that the dictionary lacks, and show what adding them would change.

A sequence of characters is likely a word if its parts meet more often than by chance
(cohesion) and if many different characters stand next to it (freedom).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import is_han
from wordmill.operators.joins import bounded
from wordmill.operators.wordlists import dictionary
from wordmill.plans.forum import Forum

MAX_LENGTH = 4


def _sequences(han: DataFrame, shortest: int) -> DataFrame:
    """``(word, at, seq, c)``: all sequences of up to MAX_LENGTH characters in ``han (word, c)``."""
    starts = han.select("word", "c", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    lengths = F.explode(F.sequence(F.lit(shortest), F.lit(MAX_LENGTH))).alias("size")
    sized = starts.select("*", lengths).where(F.col("at") + F.col("size") - 1 <= F.length("word"))
    return sized.select("word", "at", F.substring("word", F.col("at"), F.col("size")).alias("seq"), "c")


def _cohesion(counts: DataFrame, candidates: DataFrame, characters) -> DataFrame:
    """``(seq, n, cohesion)``: the least log ratio of a candidate's count to chance, over its splits."""
    cuts = candidates.select("seq", "n", F.explode(F.sequence(F.lit(1), F.length("seq") - 1)).alias("cut"))
    halves = cuts.select(
        "seq",
        "n",
        F.substring("seq", F.lit(1), F.col("cut")).alias("a"),
        F.substring("seq", F.col("cut") + 1, F.lit(MAX_LENGTH)).alias("b"),
    )
    for half in ("a", "b"):
        halves = halves.join(counts.select(F.col("seq").alias(half), F.col("n").alias(f"n_{half}")), half)
    ratio = F.ln(F.col("n") * characters / (F.col("n_a").cast("double") * F.col("n_b")))
    return halves.groupBy("seq", "n").agg(F.min(ratio).alias("cohesion"))


def _freedom(han: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(seq, freedom)``: the lesser entropy of the characters before and after each candidate.

    Where a candidate starts or ends its run of text, that occurrence counts as a
    neighbour of its own, different from all others.
    """
    found = _sequences(han, 2).join(bounded(candidates.select("seq", "n")), "seq")
    before = F.when(F.col("at") > 1, F.substring("word", F.col("at") - 1, F.lit(1)))
    end = F.col("at") + F.length("seq")
    after = F.when(end <= F.length("word"), F.substring("word", end, F.lit(1)))
    sides = F.array(
        F.struct(F.lit("before").alias("side"), before.alias("next")),
        F.struct(F.lit("after").alias("side"), after.alias("next")),
    )
    beside = found.select("seq", "n", "c", F.inline(sides))
    beside = beside.groupBy("seq", "n", "side", "next").agg(F.sum("c").alias("times"))
    share = F.col("times") / F.col("n")
    own = F.when(F.col("next").isNull(), share * F.ln("n")).otherwise(-share * F.ln(share))
    return beside.groupBy("seq", "side").agg(F.sum(own).alias("entropy")).groupBy("seq").agg(
        F.min("entropy").alias("freedom")
    )


def discover_new_words(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    min_count: int = 20,
    min_cohesion: float = 2.0,
    min_freedom: float = 2.0,
) -> DataFrame:
    """``(word, n, cohesion, freedom)``: sequences of 2 to 4 Han characters worth adding to the lexicon.

    Each distinct Han run is taken apart once, weighted by its count. Parts of a frequent
    sequence are at least as frequent, so only frequent ones are kept for the ratios.
    """
    forum = Forum(spark, tables, out)
    han = forum.tokens(()).where(is_han("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    han = forum.save(han, "han_runs")
    counts = _sequences(han, 1).groupBy("seq").agg(F.sum("c").alias("n")).where(F.col("n") >= min_count)
    counts = forum.save(counts, "frequent_sequences")
    characters = han.select(F.sum(F.length("word") * F.col("c")).cast("double")).scalar()
    known = dictionary(forum.lexicon, forum.stop).select(F.col("word").alias("seq"))
    unknown = counts.where(F.length("seq") >= 2).join(known, "seq", "left_anti")
    cohesive = forum.save(
        _cohesion(counts, unknown, characters).where(F.col("cohesion") >= min_cohesion), "cohesive_sequences"
    )
    return (
        cohesive.join(_freedom(han, cohesive), "seq")
        .where(F.col("freedom") >= min_freedom)
        .select(F.col("seq").alias("word"), "n", "cohesion", "freedom")
    )


def recount_with_new_words(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, is_new, n_before, n_after, delta)``: counts that change if new words join the dictionary."""
    forum = Forum(spark, tables, out)
    new = forum.save(discover_new_words(spark, tables, f"{forum.out}/discovery").select("word"), "new_words")
    lexicon = forum.save(dictionary(forum.lexicon, new), "grown_lexicon")
    grown = Forum(spark, tables, forum.out, stop=forum.stop, lexicon=lexicon)
    before = forum.counts().withColumnRenamed("n", "n_before")
    after = grown.counts().withColumnRenamed("n", "n_after")
    both = before.join(after, "word", "full").fillna(0, ["n_before", "n_after"])
    both = both.withColumn("delta", F.col("n_after") - F.col("n_before")).where("delta <> 0")
    marked = both.join(new.withColumn("is_new", F.lit(True)), "word", "left")
    return marked.select("word", F.coalesce("is_new", F.lit(False)).alias("is_new"), "n_before", "n_after", "delta")
