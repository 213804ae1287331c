"""A word index of the forum: which posts use a word, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.plans.forum import Forum

# Posts are grouped into blocks of this many ids, so the list of a common word never becomes one huge row.
BLOCK_POSTS = 1_000_000


def index_words(frequencies: DataFrame, block_posts: int = BLOCK_POSTS) -> DataFrame:
    """``(word, block, n_posts, post_ids, counts)`` from ``(post_id, word, n)``.

    Both lists are in ascending order of the post id. Rows without a post id are left out.
    """
    block = F.expr(f"(post_id - pmod(post_id, {block_posts})) div {block_posts}")
    rows = frequencies.where("post_id is not null").groupBy("word", block.alias("block"))
    posts = rows.agg(F.array_sort(F.collect_list(F.struct("post_id", "n"))).alias("posts"))
    return posts.select(
        "word",
        "block",
        F.size("posts").cast("long").alias("n_posts"),
        F.col("posts.post_id").alias("post_ids"),
        F.col("posts.n").alias("counts"),
    )


def build_search_index(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The word index of current posts, written as a table in order of its words.

    Each file holds a range of words, and its footer says which, so a filter on ``word``
    skips the other files and most pages of the one that is read.
    """
    forum = Forum(spark, tables, out)
    # Written first: choosing the ranges would otherwise count all words twice.
    index = forum.save(index_words(forum.counts(("post_id",))), "unsorted_index")
    return forum.save(index.repartitionByRange("word", "block").sortWithinPartitions("word", "block"), "search_index")


def posts_with_all(index: DataFrame, words: list[str]) -> DataFrame:
    """``(post_id, n)``: the posts that use every one of ``words``, and how often they use them in total.

    Words are compared as the index holds them: folded, and cut as posts are.
    """
    wanted = sorted(set(words))
    uses = index.where(F.col("word").isin(wanted)).select(
        "word", F.explode(F.arrays_zip("post_ids", "counts")).alias("use")
    )
    posts = uses.groupBy(F.col("use.post_ids").alias("post_id")).agg(
        F.sum("use.counts").alias("n"), F.count("*").alias("found")
    )
    return posts.where(F.col("found") == len(wanted)).drop("found")
