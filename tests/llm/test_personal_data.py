"""Personal data in made-up texts: addresses, numbers and accounts here belong to nobody."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wordmill.llm import personal_data as pd_

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def kinds(text):
    return [(k, text[a:b]) for k, a, b, _ in pd_.find_spans(text)]


def test_each_kind_and_its_checks():
    assert kinds("ask jo.doe@mail.example now") == [("email", "jo.doe@mail.example")]
    assert kinds("10.0.0.255 but 10.0.0.256") == [("ip", "10.0.0.255")]
    assert kinds("4111 1111 1111 1111") == [("card", "4111 1111 1111 1111")]
    assert kinds("4111 1111 1111 1112") == []
    assert kinds("+1 (017) 555-7713.") == [("phone", "+1 (017) 555-7713")]
    assert ("iban", "GB82 WEST 1234 5698 7654 32") in kinds("GB82 WEST 1234 5698 7654 32")
    assert all(k != "iban" for k, _ in kinds("GB83 WEST 1234 5698 7654 32"))


def test_context_decides_weak_forms():
    assert kinds("call 555-010-4477 today") == [("local_phone", "555-010-4477")]
    assert kinds("part 555-010-4477 fits") == []


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a1@.-_ +%", max_size=40))
def test_linear_search_finds_what_the_patterns_find(text):
    spans = pd_.find_spans(text)
    assert [s[1:3] for s in spans if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
    fits = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert [s[1:3] for s in spans if s[0] == "ip"] == fits


def test_long_runs_take_linear_time():
    assert pd_.find_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_rows_and_redaction(spark):
    rows = [(1, "a@b.cd", "x"), (1, "a@b.cd", "x"), (None, None, None), (2, "", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pd_.find_personal_data(df).collect()
    assert sorted(len(r.spans) for r in found) == [0, 0, 1, 1]
    redacted = pd_.redact_personal_data(df)
    assert redacted.columns == df.columns
    assert sorted(str(r.text) for r in redacted.collect()) == ["", "<EMAIL>", "<EMAIL>", "None"]
    assert pd_.find_personal_data(df.limit(0)).count() == 0
