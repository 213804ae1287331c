"""Find misspelt words: rare ones that a single typing error turns into a common one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def likeliest_neighbours(words: DataFrame) -> DataFrame:
    """``(word, other, other_n)``: the commonest word one inserted, deleted or replaced character away.

    ``words`` is a stored table of distinct words ``(word, n)``. On ties the first word in
    code-point order is taken. Of words that are the commonest of all their neighbours, some
    rows are missing: only rarer words need to know where they belong.

    Words meet on what is left when one character is deleted. Each meeting point keeps only its
    commonest word, in each task first, so that no pairs are formed and a crowded point
    costs no more than others.
    """
    places = F.explode(F.sequence(F.lit(1), F.length("word")))
    cut = words.select("word", "n", places.alias("place"))
    left = F.concat(F.substring("word", F.lit(1), F.col("place") - 1), F.substring("word", F.col("place") + 1, F.length("word")))
    cut = cut.withColumn("left", left)
    first = F.min(F.struct((-F.col("n")).alias("rank"), F.col("word").alias("other"))).alias("first")

    replaced = cut.groupBy("left", "place").agg(first)
    replaced = cut.join(replaced, ["left", "place"]).select("word", "first")
    longer = cut.groupBy(F.col("left").alias("word")).agg(first).join(words.select("word"), "word").select("word", "first")
    shorter = words.select(F.col("word").alias("left"), F.struct((-F.col("n")).alias("rank"), F.col("word").alias("other")).alias("first"))
    shorter = cut.join(shorter, "left").select("word", "first")

    found = replaced.unionByName(longer).unionByName(shorter).where("word <> first.other")
    best = found.groupBy("word").agg(F.min("first").alias("first"))
    return best.select("word", "first.other", (-F.col("first.rank")).alias("other_n"))
