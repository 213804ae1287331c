"""Reports over the counted words of current posts.

Every job takes ``(spark, tables, out=None)`` like :mod:`wordmill.plans.forum`
and returns a DataFrame. Group-level reports aggregate before they join, so
the joins see one row per word or per group instead of one per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions import fold, han_runs, is_han, utc_month, word_class
from wordmill.operators.counts import rank_within, top_words_by
from wordmill.operators.joins import bounded, join_counted
from wordmill.operators.segment import match_entries
from wordmill.operators.tokens import fields
from wordmill.operators.wordlists import clean_words, dictionary
from wordmill.plans.forum import Forum


# Word-level tables (one row per distinct word) are broadcast up to this size.
VOCABULARY_BROADCAST_ROWS = 1_000_000


def _scalar(df: DataFrame):
    """A one-row, one-column aggregate as a scalar subquery expression."""
    return df.scalar()


# ---------------------------------------------------------------- per word


def word_document_frequency(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, n_posts, n)``: posts using each counted word and its total occurrences."""
    per_post = Forum(spark, tables, out).counts(("post_id",))
    return per_post.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("n").alias("n")
    )


def tfidf_keywords_per_post(spark: SparkSession, tables: str, out: str | None = None, k: int = 5) -> DataFrame:
    """``(post_id, rank, word, score)``: top ``k`` words of each post by ``n * ln(N / df)``."""
    forum = Forum(spark, tables, out)
    per_post = forum.save(forum.counts(("post_id",)), "post_word_counts")
    n_docs = _scalar(per_post.select(F.count_distinct("post_id")))
    df = per_post.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # One row per word: broadcast while the vocabulary is within bound, else shuffle.
    scored = per_post.join(bounded(df, VOCABULARY_BROADCAST_ROWS), "word").select(
        "post_id", "word", (F.col("n") * F.ln(n_docs / F.col("df"))).alias("score")
    )
    ranked = rank_within(scored, ["post_id"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("post_id", "rank", "word", "score")


def word_bigram_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(first, second, n)``: adjacent counted words within one field of one post."""
    pairs = _adjacent_pairs(Forum(spark, tables, out), ("post_id",))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("n"))


def _adjacent_pairs(forum: Forum, keys: tuple[str, ...]) -> DataFrame:
    """``(keys..., first, second)``: each kept piece with the next kept piece of its field."""
    return _pairs_of(forum.texts(keys), keys)


def _pairs_of(texts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Neighbours in the ``words`` of each text, which are in order, so nothing is sorted or moved."""
    following = F.slice("words", F.lit(2), F.size("words"))
    # The outer form: a plain one would test the words for emptiness first, and so cut them twice.
    pairs = F.inline_outer(F.arrays_zip(F.col("words").alias("first"), following.alias("second")))
    return texts.select(*keys, pairs.alias("first", "second")).where("second is not null")


# The words are dealt into so many blocks. Pairs are counted apart for each two blocks.
PAIR_BLOCK_WORDS = 16


def word_cooccurrence_pairs(
    spark: SparkSession, tables: str, out: str | None = None, min_posts: int = 5
) -> DataFrame:
    """``(word_a, word_b, n_posts)``: word pairs held together by at least ``min_posts`` posts.

    A pair can only reach ``min_posts`` if both words do, so posts are first
    reduced to their words with at least ``min_posts`` posts. The pairs themselves
    are never moved, since a post has far more pairs than words: each post's words
    are numbered, dealt into groups and sent to one task for each two groups, which
    forms and counts the pairs between them. The pairs of a very long post are
    therefore spread over many tasks.
    """
    forum = Forum(spark, tables, out)
    per_post = forum.save(forum.counts(("post_id",)).select("post_id", "word"), "post_words")
    frequent = per_post.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_posts)
    frequent = forum.save(frequent.select("word", "n", F.monotonically_increasing_id().alias("id")), "frequent_words")
    posts = join_counted(per_post, frequent, "word").groupBy("post_id").agg(F.collect_list("id").alias("ids"))
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(PAIR_BLOCK_WORDS - 1)),
        lambda group: F.filter("ids", lambda i: i % PAIR_BLOCK_WORDS == group),
    )
    posts = posts.select(groups.alias("groups"))
    firsts = posts.select("groups", F.posexplode("groups").alias("i", "first")).where(F.size("first") > 0)
    both = firsts.select("i", "first", F.posexplode("groups").alias("j", "second"))
    both = both.where((F.col("i") <= F.col("j")) & (F.size("second") > 0))
    cells = both.select((F.col("i") * PAIR_BLOCK_WORDS + F.col("j")).alias("cell"), "first", "second")
    cells = cells.repartition(PAIR_BLOCK_WORDS**2, "cell")
    pairs = cells.select("cell", "second", F.explode("first").alias("a")).select("cell", "a", F.explode("second").alias("b"))
    # Within one group each pair is met in both orders.
    pairs = pairs.where((F.col("a") % PAIR_BLOCK_WORDS != F.col("b") % PAIR_BLOCK_WORDS) | (F.col("a") < F.col("b")))
    counted = pairs.groupBy("cell", "a", "b").agg(F.count(F.lit(1)).alias("n_posts")).where(F.col("n_posts") >= min_posts)
    for end in ("a", "b"):
        names = frequent.select(F.col("id").alias(end), F.col("word").alias(f"word_{end}"))
        counted = counted.join(bounded(names, VOCABULARY_BROADCAST_ROWS), end)
    return counted.select(
        F.least("word_a", "word_b").alias("word_a"), F.greatest("word_a", "word_b").alias("word_b"), "n_posts"
    )


# ---------------------------------------------------------------- over time


def monthly_word_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(month, word, n)``: counted words per UTC posting month."""
    forum = Forum(spark, tables, out)
    posts = forum.current().withColumn("month", utc_month("posted_at"))
    return forum.counts(("month",), posts=posts)


def top_words_per_month(spark: SparkSession, tables: str, out: str | None = None, k: int = 10) -> DataFrame:
    """``(month, rank, word, n)``: the ``k`` most frequent counted words of each month."""
    return top_words_by(monthly_word_counts(spark, tables, out), ["month"], k)


def rising_words_month_over_month(
    spark: SparkSession, tables: str, out: str | None = None, k: int = 10, min_count: int = 20
) -> DataFrame:
    """``(month, rank, word, n_prev, n_cur, growth)``: fastest growing words per month."""
    forum = Forum(spark, tables, out)
    monthly = forum.save(monthly_word_counts(spark, tables, forum.out), "monthly_word_counts")
    first_month = _scalar(monthly.select(F.min("month")))
    cur = monthly.where((F.col("n") >= min_count) & (F.col("month") > first_month)).select(
        "month", "word", F.col("n").alias("n_cur")
    )
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), "word", F.col("n").alias("n_prev")
    )
    joined = cur.join(prev, ["month", "word"], "left").withColumn(
        "n_prev", F.coalesce("n_prev", F.lit(0)).cast("bigint")
    )
    scored = joined.withColumn("growth", (F.col("n_cur") + 1) / (F.col("n_prev") + 1))
    ranked = rank_within(scored, ["month"], [F.desc("growth"), F.asc("word")], k)
    return ranked.select("month", "rank", "word", "n_prev", "n_cur", "growth")


def vocabulary_growth_by_month(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(month, n_distinct, n_new, n_cumulative)`` of counted words."""
    monthly = monthly_word_counts(spark, tables, out)
    distinct = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("n_distinct"))
    first = monthly.groupBy("word").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new"))
    per_month = distinct.join(new, "month", "left").withColumn(
        "n_new", F.coalesce("n_new", F.lit(0)).cast("bigint")
    )
    # One row per month: a global running sum over a handful of rows.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "month", "n_distinct", "n_new", F.sum("n_new").over(running).alias("n_cumulative")
    )


# ---------------------------------------------------------------- per board


def distinctive_words_per_board(
    spark: SparkSession, tables: str, out: str | None = None, k: int = 10, min_count: int = 10
) -> DataFrame:
    """``(board_id, name, category, rank, word, n_b, lift)``: words over-represented per board."""
    forum = Forum(spark, tables, out)
    per_board = forum.save(forum.counts(("board_id",)), "board_word_counts")
    overall = per_board.groupBy("word").agg(F.sum("n").alias("n"))
    total = _scalar(per_board.select(F.sum("n")))
    board_total = per_board.groupBy("board_id").agg(F.sum("n").alias("t_b"))
    frequent = per_board.where(F.col("n") >= min_count).withColumnRenamed("n", "n_b")
    scored = (
        frequent.join(board_total, "board_id")
        .join(bounded(overall, VOCABULARY_BROADCAST_ROWS), "word")
        .withColumn("lift", (F.col("n_b") / F.col("t_b")) / (F.col("n") / total))
    )
    ranked = rank_within(scored, ["board_id"], [F.desc("lift"), F.asc("word")], k)
    boards = bounded(forum.table("boards").select("board_id", "name", "category"))
    return ranked.join(boards, "board_id", "left").select(
        "board_id", "name", "category", "rank", "word", "n_b", "lift"
    )


def stop_word_share_by_board(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_id, n_pieces, n_stopped, share)``: how much the stop set removes per board."""
    forum = Forum(spark, tables, out)
    pieces = forum.pieces(("post_id", "board_id"))
    stop = bounded(forum.stop.select("word", F.lit(1).alias("stopped")))
    flagged = pieces.join(stop, "word", "left")
    per_board = flagged.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("n_pieces"), F.count("stopped").alias("n_stopped")
    )
    return per_board.withColumn("share", F.col("n_stopped") / F.col("n_pieces"))


def script_mix_by_board(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_id, n_han, n_letter, n_digit, han_share)``: words of each script per board."""
    tokens = Forum(spark, tables, out).tokens(("board_id",))
    cls = word_class("word")
    mix = tokens.groupBy("board_id").agg(
        F.count(F.when(cls == "han", 1)).alias("n_han"),
        F.count(F.when(cls == "letter", 1)).alias("n_letter"),
        F.count(F.when(cls == "digit", 1)).alias("n_digit"),
    )
    return mix.withColumn(
        "han_share", F.col("n_han") / (F.col("n_han") + F.col("n_letter") + F.col("n_digit"))
    )


def post_length_stats_by_board(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Body length statistics per board, with an exact median.

    The median is found from ``(board, length)`` counts and a running sum over
    distinct lengths, so no board's lengths are ever gathered into one task.
    """
    forum = Forum(spark, tables, out)
    posts = forum.current().select("board_id", F.length("body").alias("len"))
    stats = posts.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("len").isNull(), 1)).alias("n_null_body"),
        F.count(F.when(F.col("len") == 0, 1)).alias("n_empty"),
        F.avg("len").alias("avg_chars"),
        F.max("len").cast("bigint").alias("max_chars"),
        F.count("len").alias("n_len"),
    )
    by_len = posts.where(F.col("len").isNotNull()).groupBy("board_id", "len").agg(
        F.count(F.lit(1)).alias("c")
    )
    upto = Window.partitionBy("board_id").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    cum = by_len.withColumn("cum", F.sum("c").over(upto)).join(
        stats.select("board_id", "n_len"), "board_id"
    )
    lo = F.floor((F.col("n_len") + 1) / 2)
    hi = F.floor(F.col("n_len") / 2) + 1
    middle = cum.groupBy("board_id").agg(
        F.min(F.when(F.col("cum") >= lo, F.col("len"))).alias("lo_len"),
        F.min(F.when(F.col("cum") >= hi, F.col("len"))).alias("hi_len"),
    )
    median = middle.select("board_id", ((F.col("lo_len") + F.col("hi_len")) / 2).alias("median_chars"))
    boards = bounded(forum.table("boards").select("board_id", "category"))
    return (
        stats.join(median, "board_id", "left")
        .join(boards, "board_id", "left")
        .select(
            "board_id", "category", "n_posts", "n_null_body", "n_empty",
            "avg_chars", F.col("median_chars").cast("double"), "max_chars",
        )
    )


def crawl_lag_by_board(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(board_id, n_rows, max_lag_s, n_late_1d, n_late_7d, n_late_30d, n_negative)``."""
    posts = Forum(spark, tables, out).table("posts")
    lag_us = F.unix_micros("crawled_at") - F.unix_micros("posted_at")
    day = 86_400 * 1_000_000
    lags = posts.select("board_id", lag_us.alias("lag"))
    return lags.groupBy("board_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.floor(F.max("lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > day, 1)).alias("n_late_1d"),
        F.count(F.when(F.col("lag") > 7 * day, 1)).alias("n_late_7d"),
        F.count(F.when(F.col("lag") > 30 * day, 1)).alias("n_late_30d"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_negative"),
    )


# ---------------------------------------------------------------- per author / thread


def word_count_by_author(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(author_id, word, n)``; posts of deleted accounts form the null author group.

    One agency account writes a large share of all posts; each task counts its
    rows per ``(author, word)`` before the shuffle, so that author costs one row
    per word and task.
    """
    return Forum(spark, tables, out).counts(("author_id",))


def author_vocabulary_size(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(author_id, n_posts, n_words, n_distinct, n_boards)`` per author group."""
    forum = Forum(spark, tables, out)
    current = forum.current()
    posting = current.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("board_id").alias("n_boards")
    )
    words = forum.counts(("author_id",), posts=current).groupBy("author_id").agg(
        F.sum("n").alias("n_words"), F.count(F.lit(1)).alias("n_distinct")
    )
    joined = posting.join(words, posting.author_id.eqNullSafe(words.author_id), "left")
    return joined.select(
        posting.author_id,
        "n_posts",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "n_boards",
    )


def thread_word_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(thread_id, n_posts, n_words, top_word, top_n)`` per thread of current posts."""
    forum = Forum(spark, tables, out)
    current = forum.current()
    posts = current.groupBy("thread_id").agg(F.count(F.lit(1)).alias("n_posts"))
    per_thread = forum.counts(("thread_id",), posts=current)
    # Most occurrences first, then the least word: the minimum of (-n, word).
    top = per_thread.groupBy("thread_id").agg(
        F.sum("n").alias("n_words"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("word"))).alias("top"),
    )
    return posts.join(top, "thread_id", "left").select(
        "thread_id",
        "n_posts",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.col("top.word").alias("top_word"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("top_n"),
    )


def tag_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(tag, n_posts)``: current posts per cleaned tag."""
    current = Forum(spark, tables, out).current()
    tags = clean_words(current.select("post_id", F.explode("tags").alias("entry")))
    return tags.select("post_id", F.col("word").alias("tag")).distinct().groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_posts")
    )


# ---------------------------------------------------------------- dictionary upkeep


def lexicon_coverage(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, n_chars, n, n_posts)``: how often each clean lexicon word is a piece."""
    forum = Forum(spark, tables, out)
    pieces = forum.pieces()
    used = pieces.join(forum.lexicon.select("word"), "word", "left_semi").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("post_id").alias("n_posts")
    )
    return forum.lexicon.join(used, "word", "left").select(
        "word",
        "n_chars",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
    )


def oov_han_characters(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(word, n, n_posts)``: single Han pieces that no dictionary entry covers."""
    forum = Forum(spark, tables, out)
    singles = forum.pieces().where((F.length("word") == 1) & is_han("word"))
    known = dictionary(forum.lexicon, forum.stop).where(F.length("word") == 1)
    oov = singles.join(bounded(known), "word", "left_anti")
    return oov.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("post_id").alias("n_posts")
    )


def han_run_length_profile(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """``(run_length, n_runs, n_posts)``: lengths of maximal (uncut) Han runs."""
    texts = fields(Forum(spark, tables, out).current())
    runs = texts.select("post_id", F.explode(han_runs(fold("text"))).alias("run"))
    return runs.groupBy(F.length("run").cast("int").alias("run_length")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_distinct("post_id").alias("n_posts")
    )


def stop_list_audit(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per list: lines, blanks, padded lines, distinct entries, repeats, allow overlap, use."""
    forum = Forum(spark, tables, out)
    entries = forum.table("stop_entries")
    cleaned = entries.select(
        "list_name",
        "kind",
        "entry",
        F.trim(fold("entry"), F.lit(" \t\r\n")).alias("word"),
    )
    padded = F.col("entry").rlike("^[ \\t\\r\\n\\u3000]|[ \\t\\r\\n\\u3000]$")
    lines = cleaned.groupBy("list_name").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.length("word") == 0, 1)).alias("n_blank"),
        F.count(F.when(padded, 1)).alias("n_padded"),
    )
    distinct = cleaned.where(F.length("word") > 0).select("list_name", "kind", "word").distinct()
    allow = distinct.where(F.col("kind") == "allow").select("word").distinct()
    used = forum.pieces().select("word").join(distinct.select("word").distinct(), "word", "left_semi").distinct()
    flagged = (
        distinct.join(bounded(allow.withColumn("allowed", F.lit(1))), "word", "left")
        .join(used.withColumn("used", F.lit(1)), "word", "left")
    )
    per_list = flagged.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when((F.col("kind") == "stop") & F.col("allowed").isNotNull(), 1)).alias("n_allowed"),
        F.count("used").alias("n_used"),
    )
    joined = lines.join(per_list, "list_name", "left").fillna(0, ["n_distinct", "n_allowed", "n_used"])
    return joined.select(
        "list_name",
        "kind",
        "n_lines",
        "n_blank",
        "n_padded",
        "n_distinct",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_distinct")).alias("n_repeats"),
        "n_allowed",
        "n_used",
    )


def suggest_stop_words(
    spark: SparkSession, tables: str, out: str | None = None, min_share: float = 0.05
) -> DataFrame:
    """``(word, n_posts, share)``: unlisted counted words found in many current posts."""
    forum = Forum(spark, tables, out)
    per_post = forum.save(forum.counts(("post_id",)), "post_word_counts")
    n_docs = _scalar(per_post.select(F.count_distinct("post_id")))
    docs = per_post.groupBy("word").agg(F.count(F.lit(1)).alias("n_posts"))
    return docs.where(F.col("n_posts") >= F.lit(min_share) * n_docs).select(
        "word", "n_posts", (F.col("n_posts") / n_docs).alias("share")
    )


def build_lexicon_candidates(
    spark: SparkSession, tables: str, out: str | None = None, max_length: int = 4, min_count: int = 2
) -> DataFrame:
    """``(word, n)``: Han substrings of 2 to ``max_length`` characters seen ``min_count`` times.

    Han words are counted first, so each distinct word's substrings are
    generated once and weighted by the word's count.
    """
    tokens = Forum(spark, tables, out).tokens()
    han = tokens.where(is_han("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c"))
    return _substring_counts(han, max_length).where(F.col("n") >= min_count)


def _substring_counts(han: DataFrame, max_length: int) -> DataFrame:
    """``(word, n)`` of all substrings of 2..max_length characters of ``han(word, c)``."""
    starts = han.where(F.length("word") >= 2).select(
        "word", "c", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("i")
    )
    grams = starts.select(
        "word", "c", "i", F.explode(F.sequence(F.lit(2), F.lit(max_length))).alias("len")
    ).where(F.col("i") + F.col("len") - 1 <= F.length("word"))
    sub = grams.select(F.substring("word", F.col("i"), F.col("len")).alias("gram"), "c")
    return sub.groupBy(F.col("gram").alias("word")).agg(F.sum("c").alias("n"))


def merge_lexicon_candidates(
    spark: SparkSession, tables: str, out: str | None = None, min_count: int = 100
) -> DataFrame:
    """``(word, source)``: the clean lexicon (``kept``) plus frequent mined candidates (``mined``).

    Written as the new lexicon table; merging the same input again gives the
    same table.
    """
    forum = Forum(spark, tables, out)
    kept = forum.lexicon.select("word", F.lit("kept").alias("source"))
    candidates = build_lexicon_candidates(spark, tables, forum.out, min_count=min_count)
    mined = candidates.join(kept, "word", "left_anti").select("word", F.lit("mined").alias("source"))
    return forum.save(kept.unionByName(mined), "lexicon_merged")


def iterative_lexicon_growth(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    min_count: int = 50,
    max_rounds: int = 10,
) -> DataFrame:
    """``(word, round, n)``: pairs of unmatched single characters promoted to words, round by round.

    Each round re-cuts the distinct Han words (weighted by their counts) with
    the grown dictionary, counts adjacent pairs of single-character pieces that
    are not entries, and adds the pairs seen at least ``min_count`` times. The
    dictionary of every round is written out, which also cuts the lineage.
    """
    from wordmill.operators.segment import add_pieces

    forum = Forum(spark, tables, out)
    base = dictionary(forum.lexicon, forum.stop)
    han = forum.save(
        forum.tokens().where(is_han("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c")),
        "han_word_counts",
    )
    known = forum.save(base, "dictionary_0")
    added = None
    for rnd in range(1, max_rounds + 1):
        cut = add_pieces(han, match_entries(known))
        pieces = cut.select("c", F.posexplode_outer("pieces").alias("sub", "piece"), "pieces")
        pieces = pieces.select(
            "c",
            "piece",
            F.try_element_at("pieces", F.col("sub") + 2).alias("next"),
        ).where((F.length("piece") == 1) & (F.length("next") == 1))
        singles = known.where(F.length("word") == 1)
        pieces = pieces.join(bounded(singles.withColumnRenamed("word", "piece")), "piece", "left_anti")
        pieces = pieces.join(bounded(singles.withColumnRenamed("word", "next")), "next", "left_anti")
        pairs = pieces.groupBy(F.concat("piece", "next").alias("word")).agg(F.sum("c").alias("n"))
        new = forum.save(
            pairs.where(F.col("n") >= min_count).join(known, "word", "left_anti").withColumn(
                "round", F.lit(rnd)
            ),
            f"added_{rnd}",
        )
        if new.isEmpty():
            break
        added = new if added is None else added.unionByName(new)
        known = forum.save(known.unionByName(new.select("word")), f"dictionary_{rnd}")
    if added is None:
        return spark.createDataFrame([], "word string, round int, n bigint")
    return added.select("word", F.col("round").cast("int"), "n")


# ---------------------------------------------------------------- keyword graphs

STEPS_PER_TABLE = 5
# Links that one task holds, on average, as arrays of 16 bytes a link.
TASK_LINKS = 8_000_000
_PLACE_BITS = 33


def walk_edges(forum: Forum, pairs: DataFrame) -> DataFrame:
    """``(board_id, u, v, p)``: how often a walk at ``u`` goes on to ``v``, in proportion, as a stored table.

    ``pairs`` has a row ``(board_id, a, b)`` for each time that two words occur together, in either
    order. They are counted before anything is joined to them, so that common pairs move once per task.
    """
    near = pairs.where("a <> b").groupBy("board_id", F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
    near = forum.save(near.agg(F.count("*").cast("double").alias("p")), "near_words")
    return near.unionByName(near.select("board_id", F.col("v").alias("u"), F.col("u").alias("v"), "p"))


def _pack_links(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
    """All links from one range of words to another as one row of arrays."""
    arrays = {"ends": np.int32, "starts": np.int32, "p": np.float64}
    packed = {name: [links[name].to_numpy(kind).tobytes()] for name, kind in arrays.items()}
    return pd.DataFrame({"part": [key[0]], "source": [key[1]], **packed})


def _add_leaving(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
    """For each place of a range of words, the sum of the links that start there, as a row without links."""
    all_p = np.zeros(len(words))
    all_p[words.place.to_numpy()] = words.all_p
    return pd.DataFrame({"part": [key[0]], "source": [key[0]], "ends": [None], "starts": [None], "p": [all_p.tobytes()]})


def _walk_step(damping: float, omega: float | None):
    """One step for a range of words, from the links that end there and the scores where they start.

    Without ``omega`` the walk is only set up: all words have the score 1.
    """

    def step(key: tuple, links: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        all_p = np.frombuffer(links[links.ends.isna()].p.iloc[0])

        def shared(s: np.ndarray) -> np.ndarray:
            return np.divide(s, all_p, out=np.zeros(len(s)), where=all_p > 0)

        s = before = np.ones(len(all_p))
        if omega is not None:
            own = scores[scores.source == key[0]].iloc[0]
            last, before = np.frombuffer(own.before), np.frombuffer(own.s)
            shares = {row.source: np.frombuffer(row.share) for row in scores.itertuples() if row.source != key[0]}
            shares[key[0]] = shared(before)
            flow = np.zeros(len(all_p))
            for row in links[links.ends.notna()].itertuples():
                carried = np.frombuffer(row.p) * shares[row.source][np.frombuffer(row.starts, np.int32)]
                flow += np.bincount(np.frombuffer(row.ends, np.int32), carried, len(flow))
            s = last + omega * (1 - damping + damping * flow - last)
        state = {"s": [s.tobytes()], "before": [before.tobytes()], "share": [shared(s).tobytes()]}
        return pd.DataFrame({"part": [key[0]], **state, "change": [np.abs(s - before).sum()]})

    return step


def _leaving(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What leaves each word, added up for each row of packed links."""
    for row in (row for frame in frames for row in frame.itertuples()):
        all_p = np.bincount(np.frombuffer(row.starts, np.int32), np.frombuffer(row.p))
        place = np.flatnonzero(all_p)
        yield pd.DataFrame({"part": row.source, "place": place, "all_p": all_p[place]})


def _unpack_scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for row in (row for frame in frames for row in frame.itertuples()):
        s = np.frombuffer(row.s)
        yield pd.DataFrame({"id": (row.part << _PLACE_BITS) + np.arange(len(s)), "s": s})


def walk_scores(forum: Forum, nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """``(board_id, word, s)``: random-walk scores of all boards by joint iteration.

    Links count equally in both directions, so Chebyshev's weights can speed up the plain power
    iteration: each step also looks at the scores before the last, and fewer steps suffice.
    All words start at 1, so that each connected part of a graph has its final sum at once.

    The words are numbered in ranges of neighbouring boards, and the links dealt by the range where
    they end and kept as arrays. A step moves one array of scores for each two linked ranges, so what
    it moves grows with the words, not with their links. Every fifth step is written out, which
    bounds the plan and lets a lost executor's work start from there.
    """
    spark = forum.spark
    ranges = math.ceil(edges.count() / TASK_LINKS) or 1
    dealt = nodes.repartitionByRange(ranges, "board_id", F.xxhash64("word"))
    numbered = forum.save(dealt.select(F.monotonically_increasing_id().alias("id"), "board_id", "word"), "walk_nodes")
    links = edges
    for end in ("u", "v"):
        ends = numbered.select("board_id", F.col("word").alias(end), F.col("id").alias(f"{end}_id"))
        links = links.join(ends, ["board_id", end]).drop(end)

    def part(column: str):
        return F.shiftright(column, _PLACE_BITS).cast("int")

    def place(column: str):
        return F.col(column).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).cast("int")

    links = links.select(
        part("v_id").alias("part"), part("u_id").alias("source"), place("v_id").alias("ends"), place("u_id").alias("starts"), "p"
    )
    packed = "part int, source int, ends binary, starts binary, p binary"
    links = forum.save(links.groupBy("part", "source").applyInPandas(_pack_links, packed), "walk_links")
    out = links.mapInPandas(_leaving, "part int, place int, all_p double")
    every = numbered.select(part("id").alias("part"), place("id").alias("place"), F.lit(0.0).alias("all_p"))
    words = every.unionByName(out).groupBy("part", "place").agg(F.sum("all_p").alias("all_p"))
    links = links.unionByName(words.groupBy("part").applyInPandas(_add_leaving, packed))
    links = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").persist()
    ways = forum.save(links.select("part", "source").distinct(), "walk_ways")

    def advance(scores: DataFrame, omega: float | None) -> DataFrame:
        own = F.col("part") == F.col("source")
        sent = scores.withColumnRenamed("part", "source").join(F.broadcast(ways), "source").select(
            "part", "source", F.when(own, F.col("s")).alias("s"), F.when(own, F.col("before")).alias("before"),
            F.when(~own, F.col("share")).alias("share"),
        )
        return links.groupBy("part").cogroup(sent.groupBy("part")).applyInPandas(
            _walk_step(damping, omega), "part int, s binary, before binary, share binary, change double"
        )

    nothing = F.lit(None).cast("binary")
    parts = ways.where("part = source").select("part", *(nothing.alias(column) for column in ("s", "before", "share")))
    scores = forum.save(advance(parts, None), "walk_start")
    omega = 1.0
    for table in count():
        for step in range(STEPS_PER_TABLE):
            if table or step:
                omega = 1 / (1 - damping**2 * omega / (2 if (table, step) == (0, 1) else 4))
            scores = advance(scores, omega)
        scores = forum.save(scores, f"textrank_scores_{table}")
        if (scores.agg(F.sum("change")).first()[0] or 0.0) < tolerance:
            links.unpersist()
            return scores.mapInPandas(_unpack_scores, "id long, s double").join(numbered, "id").select("board_id", "word", "s")


def textrank_keywords_per_board(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    k: int = 10,
    min_count: int = 5,
    damping: float = 0.85,
    tolerance: float = 1e-5,
) -> DataFrame:
    """``(board_id, rank, word, score)``: TextRank keywords of each board's word adjacency graph.

    Nodes are words used at least ``min_count`` times on the board; an
    undirected edge joins two different nodes with the number of times they
    are adjacent (either order). The scores solve
    ``s(v) = (1 - d) + d * sum_u w(u, v) / W(u) * s(u)`` by iteration
    until the summed change over every board falls below ``tolerance``.
    """
    forum = Forum(spark, tables, out)
    texts = forum.save(forum.texts(("post_id", "board_id")).select("board_id", "words"), "board_texts")
    pairs = _pairs_of(texts, ("board_id",))
    words = texts.select("board_id", F.explode("words").alias("word"))
    per_board = words.groupBy("board_id", "word").agg(F.count(F.lit(1)).alias("n"))
    nodes = forum.save(
        per_board.where(F.col("n") >= min_count).select("board_id", "word"), "textrank_nodes"
    )
    edges = walk_edges(forum, pairs.select("board_id", F.col("first").alias("a"), F.col("second").alias("b")))
    scores = walk_scores(forum, nodes, edges, damping, tolerance)
    ranked = rank_within(scores, ["board_id"], [F.desc("s"), F.asc("word")], k)
    return ranked.select("board_id", "rank", "word", F.col("s").alias("score"))
