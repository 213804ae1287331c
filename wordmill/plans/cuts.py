"""Where greedy segmentation may miscount words, and counts by the most probable cuts instead."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import is_han
from wordmill.operators.joins import anti_join_words
from wordmill.operators.likeliest import LikeliestCuts, add_parts
from wordmill.operators.segment import add_pieces
from wordmill.plans.forum import Forum


def _ends(pieces: str) -> Column:
    """Where the pieces of a word end, after a 0 for its start."""
    return F.aggregate(
        pieces, F.array(F.lit(0)), lambda ends, piece: F.array_append(ends, F.element_at(ends, -1) + F.length(piece))
    )


def ambiguous_spans(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Replace ``word`` by ``span``: a row for each stretch that is cut differently from both ends.

    The cut points that the forward and the backward cut share divide a word into spans.
    A span is ambiguous if either cut divides it further.
    """
    kept = [c for c in words.columns if c != "word"]
    both = add_pieces(add_pieces(words, entries, out_col="forward"), entries, out_col="backward", backward=True)
    both = both.select(*kept, "word", _ends("forward").alias("forward"), _ends("backward").alias("backward"))
    shared = both.withColumn("shared", F.array_intersect("forward", "backward"))
    pairs = F.zip_with(
        F.slice("shared", F.lit(1), F.size("shared") - 1),
        F.slice("shared", F.lit(2), F.size("shared") - 1),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )

    def divided(span: Column) -> Column:
        return F.exists(F.array_union("forward", "backward"), lambda at: (at > span["start"]) & (at < span["end"]))

    spans = F.transform(
        F.filter(pairs, divided),
        lambda span: F.substring(F.col("word"), span["start"] + 1, span["end"] - span["start"]),
    )
    spans = F.when(F.col("forward") != F.col("backward"), spans)
    # The outer form keeps the cut from being computed twice, for a test and for its result.
    return shared.select(*kept, F.explode_outer(spans).alias("span")).where("span is not null")


def segmentation_ambiguities(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(span, forward, backward, n, n_posts)``: Chinese passages with two different cuts.

    The dictionary cuts them one way from the left and another way from the right, so
    their words may be miscounted. ``n`` counts occurrences in current posts.
    """
    forum = Forum(spark, tables, out)
    han = forum.tokens().where(is_han("word")).select("post_id", "word")
    spans = ambiguous_spans(han, forum.entries)
    per_post = spans.groupBy("span", "post_id").agg(F.count("*").alias("n"))
    counts = forum.save(
        per_post.groupBy("span").agg(F.sum("n").alias("n"), F.count("*").alias("n_posts")), "ambiguous_spans"
    )
    cut = add_pieces(counts, forum.entries, "span", "forward")
    cut = add_pieces(cut, forum.entries, "span", "backward", backward=True)
    return cut.select("span", "forward", "backward", "n", "n_posts")


def count_words_by_likeliest_cuts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, n)`` of current posts, with Chinese cut the most probable way, written as a table.

    Piece probabilities are learned from all Han words of the posts and written as the table
    ``piece_probabilities``. Stop words are left out. Han words are first divided where all their
    cuts agree, so that the passes over them grow with the number of different parts, not with the text.
    """
    forum = Forum(spark, tables, out)
    parts = add_parts(forum.tokens(()).select("word"), forum.entries).select(F.explode_outer("parts").alias("word"))
    words = forum.save(parts.groupBy("word").agg(F.count("*").alias("n")), "word_parts")
    han = words.where(is_han("word"))
    model = LikeliestCuts.fit(han, forum.entries)
    learned = pd.DataFrame({"piece": list(model.numbers), "p": np.exp(model.log_p)})
    forum.save(spark.createDataFrame(learned, "piece string, p double"), "piece_probabilities")
    cut = model.add_pieces(han).select(F.explode_outer("pieces").alias("word"), "n")
    counts = cut.unionByName(words.where(~is_han("word"))).groupBy("word").agg(F.sum("n").alias("n"))
    return forum.save(anti_join_words(counts, forum.stop), "word_counts")
