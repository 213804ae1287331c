"""Folding, tokenizing and markup removal on small hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordmill.functions import clean_entry, fold, strip_markup, word_class, words
from wordmill.operators.tokens import drop_noise, tokenize

# Made-up classified-ad snippets covering full-width forms, curly apostrophes,
# list markers, scripts touching each other, trailing spaces, empty and null.
POSTS = [
    (1, "jobs", "招聘英语写作，要求英语六级550分以上！ "),
    (2, "jobs", "1.负责英语写作，Essay, report等；谢谢"),
    (3, "rent", "地铁口步行10分钟，适合ＣＢＤ的研究生！！"),
    (4, "misc", "我喜欢图书馆，谢谢"),
    (5, "misc", "It isn’t the essay"),
    (6, "misc", ""),
    (7, "misc", None),
]


def posts_df(spark):
    return spark.createDataFrame(POSTS, "doc_id long, source string, text string")


def test_fold_full_width_case_and_apostrophe(spark):
    df = spark.createDataFrame(
        [("ＡＢＣ　ｘ’ｙ！",), ("Straße\tÉTÉ\n",), (None,), ("",)], "t string"
    )
    out = [r[0] for r in df.select(fold("t")).collect()]
    assert out == ["abc x'y!", "straße\tété\n", None, ""]


def test_fold_is_idempotent(spark):
    df = spark.createDataFrame([("ＡＢＣ Ｘ’Ｙ 英语",)], "t string")
    once, twice = df.select(fold("t"), fold(fold("t"))).first()
    assert once == twice


def test_clean_entry_trims_tabs_and_newlines(spark):
    df = spark.createDataFrame([(" \t谢谢 \r\n",), ("  ",), ("THE",)], "t string")
    assert [r[0] for r in df.select(clean_entry("t")).collect()] == ["谢谢", "", "the"]


def test_tokenize_expected_words(spark):
    toks = tokenize(posts_df(spark), "text", keys=["doc_id"])
    got = {}
    for r in toks.orderBy("doc_id", "pos").collect():
        got.setdefault(r.doc_id, []).append(r.word)
    assert got == {
        1: ["招聘英语写作", "要求英语六级", "550", "分以上"],
        2: ["1", "负责英语写作", "essay", "report", "等", "谢谢"],
        3: ["地铁口步行", "10", "分钟", "适合", "cbd", "的研究生"],
        4: ["我喜欢图书馆", "谢谢"],
        5: ["it", "isn't", "the", "essay"],
    }


def test_han_runs_cut_at_64(spark):
    run = "一" * 150
    df = spark.createDataFrame([(run,)], "t string")
    pieces = df.select(words("t")).first()[0]
    assert [len(p) for p in pieces] == [64, 64, 22]
    assert "".join(pieces) == run


def test_apostrophes_only_join_letters(spark):
    df = spark.createDataFrame([("don't 'quoted' rock'n'roll l''x 12'3",)], "t string")
    assert df.select(words("t")).first()[0] == ["don't", "quoted", "rock'n'roll", "l", "x", "12", "3"]


def test_word_class(spark):
    df = spark.createDataFrame([("英语",), ("550",), ("essay",), ("größe",)], "w string")
    assert [r[0] for r in df.select(word_class("w")).collect()] == ["han", "digit", "letter", "letter"]


def test_strip_markup_page(spark):
    # Made-up page: a script whose string holds a tag, attributes, a URL glued to
    # Chinese text and an entity.
    html = (
        '<script>var t="</p>";</script><img width="30" height="20">'
        "看房http://www.example.com/a.html谢谢 &amp; ok"
    )
    df = spark.createDataFrame([(html,)], "h string")
    out = df.select(words(fold(strip_markup("h")))).first()[0]
    assert out == ["看房", "谢谢", "ok"]


def test_strip_markup_blocks_across_lines_and_case(spark):
    html = "a<STYLE>\nb{x}\n</style>c<!-- d\n e -->f<BR/>g&#39;h WWW.X.Y/z i"
    df = spark.createDataFrame([(html,)], "h string")
    out = df.select(strip_markup("h")).first()[0]
    assert "<" not in out and "b{x}" not in out and " d" not in out
    assert out.split() == ["a", "c", "f", "g", "h", "i"]


def test_drop_noise(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("12",), ("英",), ("英语",), ("x1",)], "word string")
    assert sorted(r.word for r in drop_noise(df).collect()) == ["ab", "x1", "英语"]


def test_null_and_empty_give_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   ")], "id long, text string")
    assert tokenize(df, "text", keys=["id"]).count() == 0


def test_tokens_never_hold_space(spark):
    toks = tokenize(posts_df(spark), "text", keys=["doc_id"])
    assert toks.where(F.col("word").rlike(r"\s") | (F.length("word") == 0)).count() == 0


def test_utc_dates_ignore_session_time_zone(spark):
    import datetime as dt

    from wordmill.functions import utc_date, utc_month

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        instant = dt.datetime(2025, 4, 1, 2, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(instant,)], "ts timestamp")
        day, month = df.select(utc_date("ts"), utc_month("ts")).first()
        assert (day, month) == (dt.date(2025, 4, 1), dt.date(2025, 4, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
