"""Forward maximum matching: both strategies, against a brute-force cut."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wordmill.operators.entries import Entries, split_words
from wordmill.operators.segment import add_pieces, cut_texts, entries_by_start, forward_max_match, match_entries, segment
from wordmill.operators.tokens import fields, tokenize
from wordmill.operators.wordlists import dictionary, stop_set
from wordmill.plans import analytics

LEXICON = (
    "招聘 英语 写作 要求 六级 以上 负责 谢谢 地铁 地铁口 步行 分钟 适合 "
    "研究 研究生 生命 起源 喜欢 图书 图书馆"
).split()
STOP = ["的", "的", "我", "等", "谢谢 ", "要求", "以上", "the", "THE", "it", "isn't", "，", ",", '"', "#", "10", ""]


def brute_cut(word: str, entries: set[str], max_len: int = 8) -> list[str]:
    """Reference cut written independently: try every length at every start."""
    out, i = [], 0
    while i < len(word):
        fits = [n for n in range(2, max_len + 1) if word[i : i + n] in entries and i + n <= len(word)]
        n = max(fits) if fits else 1
        out.append(word[i : i + n])
        i += n
    return out


def entries_df(spark, words):
    return match_entries(spark.createDataFrame([(w,) for w in words], "word string"))


def test_example_cut():
    # With AB, ABC and CD listed, ABCD is cut as ABC then D.
    assert forward_max_match("甲乙丙丁", {"甲乙", "甲乙丙", "丙丁"}) == ["甲乙丙", "丁"]


def test_entries_are_found_by_their_start():
    found = entries_by_start({"甲乙", "甲乙丙", "丙丁", "丁", "甲乙丙丁"}, max_len=3)
    assert found == {"甲乙": ("甲乙丙", "甲乙"), "丙丁": ("丙丁",)}


def test_greedy_mistake_is_kept():
    assert forward_max_match("研究生命起源", set(LEXICON)) == ["研究生", "命", "起源"]


def test_match_entries_keeps_han_of_two_to_eight(spark):
    words = ["英语", "英", "essay", "一二三四五六七八", "一二三四五六七八九", "英x"]
    got = sorted(r.word for r in entries_df(spark, words).collect())
    assert got == ["一二三四五六七八", "英语"]


def test_segment_fixture_posts(spark):
    posts = spark.createDataFrame(
        [
            (1, "招聘英语写作，要求英语六级550分以上！ "),
            (2, "1.负责英语写作，Essay, report等；谢谢"),
            (3, "地铁口步行10分钟，适合ＣＢＤ的研究生！！"),
            (4, "我喜欢图书馆，谢谢"),
            (5, "It isn’t the essay"),
        ],
        "doc_id long, text string",
    )
    stops = spark.createDataFrame([("stop", e) for e in STOP], "kind string, entry string")
    lex = spark.createDataFrame([(w,) for w in LEXICON], "word string")
    entries = match_entries(dictionary(lex, stop_set(stops)))
    for method in ("broadcast", "join"):
        pieces = segment(tokenize(posts, "text", keys=["doc_id"]), entries, method=method)
        got = {}
        for r in pieces.orderBy("doc_id", "pos", "sub").collect():
            got.setdefault(r.doc_id, []).append(r.word)
        assert got[1] == ["招聘", "英语", "写作", "要求", "英语", "六级", "550", "分", "以上"], method
        assert got[3] == ["地铁口", "步行", "10", "分钟", "适合", "cbd", "的", "研究生"], method
        assert got[4] == ["我", "喜欢", "图书馆", "谢谢"], method
        assert got[5] == ["it", "isn't", "the", "essay"], method
        assert sum(len(v) for v in got.values()) == 33


HAN = "甲乙丙丁戊"


@settings(max_examples=25, deadline=None)
@given(
    words=st.lists(st.text(alphabet=HAN, min_size=1, max_size=30), min_size=1, max_size=12),
    lexicon=st.lists(st.text(alphabet=HAN, min_size=2, max_size=9), max_size=15),
)
def test_strategies_agree_with_brute_force(spark, words, lexicon):
    entries = entries_df(spark, lexicon + ["甲"])
    usable = {w for w in lexicon if 2 <= len(w) <= 8}
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, word string")
    expected = {i: brute_cut(w, usable) for i, w in enumerate(words)}
    for method in ("broadcast", "join"):
        got = {r.id: list(r.pieces) for r in add_pieces(df, entries, method=method).collect()}
        assert got == expected, method
    for i, w in enumerate(words):
        assert "".join(expected[i]) == w


def test_non_han_words_pass_through(spark):
    df = spark.createDataFrame([("essay",), ("550",), ("isn't",)], "word string")
    entries = entries_df(spark, ["英语"])
    for method in ("broadcast", "join"):
        assert sorted(tuple(r.pieces) for r in add_pieces(df, entries, method=method).collect()) == [
            ("550",), ("essay",), ("isn't",)
        ]


@given(
    st.lists(st.one_of(st.none(), st.text("甲乙丙𠀀", max_size=12)), max_size=20),
    st.sets(st.text("甲乙丙𠀀", min_size=1, max_size=5), max_size=12),
)
def test_words_of_a_batch_are_cut_together(words, entries):
    """Made-up words, with nulls, empty ones and characters outside the basic plane."""
    pieces = split_words(pa.array(words, pa.string()), Entries(entries, 4).greedy_starts)
    pieces.validate(full=True)
    assert pieces.to_pylist() == [None if w is None else brute_cut(w, entries, 4) for w in words]


def test_texts_cut_whole_give_the_same_words_in_order(spark):
    rows = [(1, "在北京大学 don't 7", "北京北京"), (2, None, ""), (3, "的", "Ａbc 的大学生 的")]
    posts = spark.createDataFrame(rows, "post_id long, title string, body string")
    entries = spark.createDataFrame([("北京",), ("北京大学",), ("大学",)], "word string")
    stop = spark.createDataFrame([("的",), ("7",)], "word string")
    got = {(r.post_id, r.field): r.words for r in cut_texts(fields(posts), entries, stop).collect()}
    assert got == {
        (1, "title"): ["在", "北京大学", "don't"],
        (1, "body"): ["北京", "北京"],
        (2, "title"): None,
        (2, "body"): [],
        (3, "title"): [],
        (3, "body"): ["abc", "大学", "生"],
    }


def test_neighbouring_words_are_found_without_sorting(spark, sf001):
    plan = analytics.word_bigram_counts(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "lead(" not in plan
