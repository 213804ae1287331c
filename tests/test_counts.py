"""Counting, ranking and word lists on the small hand-written posts."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordmill.operators.counts import count_words, top_words, top_words_by, word_count
from wordmill.operators.joins import anti_join_words
from wordmill.operators.segment import match_entries, segment
from wordmill.operators.tokens import drop_noise, tokenize
from wordmill.operators.wordlists import clean_lexicon, dictionary, merge_stopwords, stop_set

from .test_segment import LEXICON, STOP
from .test_text import POSTS


def inputs(spark):
    posts = spark.createDataFrame(POSTS, "doc_id long, source string, text string")
    stops = stop_set(spark.createDataFrame([("stop", e) for e in STOP], "kind string, entry string"))
    lex = spark.createDataFrame([(w,) for w in LEXICON], "word string")
    return posts, stops, match_entries(dictionary(lex, stops))


def kept_pieces(spark):
    posts, stops, entries = inputs(spark)
    pieces = segment(tokenize(posts, "text", keys=["doc_id", "source"]), entries)
    return drop_noise(anti_join_words(pieces, stops))


def test_stop_set_cleaning(spark):
    stops = stop_set(spark.createDataFrame([("stop", e) for e in STOP], "kind string, entry string"))
    assert sorted(r.word for r in stops.collect()) == sorted(
        ['"', "#", ",", "10", "isn't", "it", "the", "以上", "我", "的", "等", "要求", "谢谢"]
    )


def test_stop_set_removes_allowed_and_folds(spark):
    rows = [("stop", "ＴＨＥ "), ("stop", "要求"), ("allow", " 要求"), ("stop", "\t"), ("allow", "x")]
    stops = stop_set(spark.createDataFrame(rows, "kind string, entry string"))
    assert [r.word for r in stops.collect()] == ["the"]


def test_merge_stopwords(spark):
    a = spark.createDataFrame([("的",), ("the",)], "word string")
    b = spark.createDataFrame([("的",), ("要求",)], "word string")
    allow = spark.createDataFrame([("要求",)], "word string")
    assert sorted(r.word for r in merge_stopwords(a, b, allow=allow).collect()) == ["the", "的"]


def test_clean_lexicon_keeps_first_added(spark):
    rows = [(" 英语", "2024-01-02"), ("英语", "2023-05-01"), ("ＡＢ", "2022-01-01"), ("  ", "2020-01-01")]
    lex = spark.createDataFrame(rows, "word string, added string").select(
        "word", F.to_timestamp("added").alias("added_at")
    )
    got = {r.word: (r.n_chars, str(r.first_added)[:10]) for r in clean_lexicon(lex).collect()}
    assert got == {"英语": (2, "2023-05-01"), "ab": (2, "2022-01-01")}


def test_token_row_counts(spark):
    posts, stops, entries = inputs(spark)
    pieces = segment(tokenize(posts, "text", keys=["doc_id"]), entries)
    assert pieces.count() == 33
    kept = anti_join_words(pieces, stops)
    assert kept.count() == 22
    assert drop_noise(kept).count() == 19


def test_word_count_and_top(spark):
    counts = word_count(kept_pieces(spark))
    top = [(r.word, r.n) for r in top_words(counts).collect()]
    assert top[:3] == [("英语", 3), ("essay", 2), ("写作", 2)]
    assert sorted(w for w, n in top[3:]) == sorted(
        ["cbd", "report", "六级", "分钟", "喜欢", "图书馆", "地铁口", "招聘", "步行", "研究生", "负责", "适合"]
    )
    assert [r.rank for r in top_words(counts, 5).collect()] == [1, 2, 3, 4, 5]


def test_top_words_by_source(spark):
    counts = word_count(kept_pieces(spark), ["source"])
    got = {}
    for r in top_words_by(counts, ["source"], 2).orderBy("source", "rank").collect():
        got.setdefault(r.source, []).append((r.word, r.n))
    assert got == {
        "jobs": [("英语", 3), ("写作", 2)],
        "misc": [("essay", 1), ("喜欢", 1)],
        "rent": [("cbd", 1), ("分钟", 1)],
    }


def test_count_first_equals_row_counts(spark):
    posts, stops, entries = inputs(spark)
    tokens = tokenize(posts, "text", keys=["source"])
    quick = count_words(tokens.drop("pos"), ["source"], entries=entries, stop=stops)
    rows = word_count(anti_join_words(segment(tokens, entries), stops), ["source"])
    assert sorted(map(tuple, quick.collect())) == sorted(map(tuple, rows.collect()))


def test_grouped_counts_sum_to_global_and_ignore_partitioning(spark):
    posts, stops, entries = inputs(spark)
    tokens = tokenize(posts.repartition(3), "text", keys=["source"]).drop("pos")
    per_source = count_words(tokens, ["source"], entries=entries, stop=stops)
    overall = count_words(tokenize(posts, "text").drop("pos"), entries=entries, stop=stops)
    summed = per_source.groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, overall.collect()))
    assert overall.join(stops, "word", "left_semi").count() == 0
