from __future__ import annotations

from wordmill.llm.url_filter import judge_urls

RULES = {"net/": "block", "ok.net/en/": "allow", "a.com/de/": "block"}


def judge(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host")
    return {r.page_id: r for r in judge_urls(df, RULES).collect()}


def test_parts_of_odd_urls(spark):
    found = judge(spark, ["HTTP://A.Com/X?q#f", "x://h?p/q", "no scheme", None, "", "a://b://c/d", "s://É.com#/x"])
    assert [(found[i].host, found[i].path) for i in range(7)] == [
        ("a.com", "/X"), ("h", ""), ("", ""), ("", ""), ("", ""), ("b:", "//c/d"), ("É.com", ""),
    ]


def test_longest_rule_wins_and_fits_subdomains(spark):
    found = judge(spark, ["s://x.ok.net/en/1", "s://ok.net/de/1", "s://ok.net", "s://b.a.com/de/", "s://ba.com/de/"])
    assert [found[i].rule for i in range(5)] == ["ok.net/en/", "net/", None, "a.com/de/", None]
    assert [found[i].verdict for i in (0, 1, 3)] == ["allow", "block", "block"]


def test_templates_learn_from_decided_urls(spark):
    urls = [f"s://h{i % 3}.net/buy/{i}" for i in range(40)] + [f"s://ok.net/en/{i}" for i in range(40)]
    found = judge(spark, urls + ["s://new.org/buy/7", "s://new.org/en/7", "s://new.org/other"])
    assert [found[80 + i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert found[80].rule is None


def names(n):
    return ["".join(chr(97 + int(d)) for d in str(1000 + i)) for i in range(n)]


def test_varying_words_are_generalised_on_hosts_of_any_size(spark):
    blocked = [f"s://h{i % 3}.net/buy/{name}" for i, name in enumerate(names(60))]
    allowed = [f"s://ok.net/en/{name}" for name in names(60)]
    large = [f"s://large.org/buy/x{name}" for name in names(70)]
    new = ["s://small.org/buy/cheap-pills", "s://large.org/buy/cheap-pills", "s://small.org/en/cheap-pills"]
    found = judge(spark, new + blocked + allowed + large)
    assert [found[i].verdict for i in range(3)] == ["block", "block", "allow"]
    assert {found[i].template for i in range(2)} == {"/buy/*"}


def test_deep_sections_are_told_apart(spark):
    blocked = [f"s://h.net/en/a/b/buy/{name}" for name in names(120)]
    allowed = [f"s://ok.net/en/a/b/read/{name}" for name in names(200)]
    found = judge(spark, ["s://new.org/en/a/b/buy/this", "s://new.org/en/a/b/read/this", *blocked, *allowed])
    assert [found[i].verdict for i in range(2)] == ["block", "allow"]
    assert found[0].template == "/en/a/b/buy/*"


def test_no_rows(spark):
    assert judge(spark, ["s://a/b"])[0].verdict == "allow"
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, RULES).count() == 0
