"""Jobs on the forum's vocabulary: misspellings, letter case, and what boards share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import clean_entry, fold
from wordmill.operators.joins import anti_join_words, bounded
from wordmill.operators.links import last_links
from wordmill.operators.misspellings import likeliest_neighbours
from wordmill.operators.phrases import count_phrases
from wordmill.operators.tokens import fields, tokenize
from wordmill.plans.forum import Forum


def merge_misspelt_words(
    spark: SparkSession, tables: str, out: str | None = None, min_length: int = 5, ratio: int = 10
) -> DataFrame:
    """``(word, n_exact, n, misspellings)``: word counts with misspellings added to the right word.

    A word of letters without Han characters is misspelt if it has at least ``min_length``
    characters and one typing error turns it into a word at least ``ratio`` times as common.
    The counts are written as a table.
    """
    forum = Forum(spark, tables, out)
    counts = forum.save(forum.counts(), "word_counts")
    near = likeliest_neighbours(counts.where(~F.col("word").rlike(r"[\p{IsHan}0-9]")))
    links = counts.join(near, "word").where((F.length("word") >= min_length) & (F.col("other_n") >= ratio * F.col("n")))
    roots = last_links(links.select("word", F.col("other").alias("next")), forum.out)
    placed = counts.join(roots, "word", "left")
    merged = placed.groupBy(F.coalesce("root", "word").alias("right")).agg(
        F.sum(F.when(F.col("root").isNull(), F.col("n"))).alias("n_exact"),
        F.sum("n").alias("n"),
        F.sort_array(F.collect_list(F.when(F.col("root").isNotNull(), F.col("word")))).alias("misspellings"),
    )
    return forum.save(merged.withColumnRenamed("right", "word"), "merged_word_counts")


def words_stopped_only_by_case(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(spelling, word, n)``: spellings that are stopped only because letter case is ignored.

    ``US`` is one if only ``us`` is a stop entry. Names and abbreviations found here can be
    protected by an allow list, or by counting with letter case kept.
    """
    forum = Forum(spark, tables, out)
    words = tokenize(fields(forum.current()), "text", lowercase=False)
    spellings = words.groupBy(F.col("word").alias("spelling")).agg(F.count("*").alias("n"))
    spellings = spellings.withColumn("word", F.lower("spelling")).join(bounded(forum.stop), "word", "left_semi")
    entries = forum.table("stop_entries").where("kind = 'stop'").select(clean_entry("entry", lowercase=False).alias("word"))
    return anti_join_words(spellings, entries, "spelling").select("spelling", "word", "n")


def approx_shared_vocabulary(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_a, board_b, approx_shared, approx_total)``: vocabulary that two boards share.

    Each board's words are summed up in a theta sketch, written as the table
    ``board_vocabularies``. Sketches of new posts can be merged into it. A sketch keeps
    up to 2**15 hashes: smaller vocabularies are counted exactly, and the standard error of
    larger ones is about 0.6% of the pair's total.
    """
    forum = Forum(spark, tables, out)
    sketches = forum.counts(("board_id",)).groupBy("board_id").agg(F.theta_sketch_agg("word", 15).alias("words"))
    sketches = forum.save(sketches, "board_vocabularies")
    a, b = (sketches.select(F.col("board_id").alias(f"board_{x}"), F.col("words").alias(f"words_{x}")) for x in "ab")
    total = F.theta_sketch_estimate(F.theta_union("words_a", "words_b", 15))
    shared = F.theta_sketch_estimate(F.theta_intersection("words_a", "words_b"))
    return a.join(b, F.col("board_a") < F.col("board_b")).select(
        "board_a", "board_b", F.least(shared, total).alias("approx_shared"), total.alias("approx_total")
    )


def count_listed_phrases(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(phrase, n, n_posts)``: every mention of each lexicon word in current posts.

    Mentions that overlap, or that segmentation cuts apart, count too, so the gap to the word
    counts shows what segmentation hides.
    """
    forum = Forum(spark, tables, out)
    posts = forum.current().select(fold("title").alias("title"), fold("body").alias("body"))
    phrases = forum.lexicon.select(F.col("word").alias("phrase"))
    return count_phrases(posts, ("title", "body"), phrases).withColumnRenamed("n_docs", "n_posts")
