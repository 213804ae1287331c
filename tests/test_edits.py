"""Merging the edit feed: order, copies, unknown posts, edits older than the crawl."""

from __future__ import annotations

import datetime as dt

from wordmill.plans.edits import distinct_edits, merge_edits

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


BASE = [
    (1, "title 1", "body 1", at(0)),
    (2, "title 2", "body 2", at(0)),
    (3, "title 3", None, at(0)),
]
# Edits in arrival order: late, repeated and out of order on purpose.
EDITS = [
    (1, 3, "delete", at(5), None, None),
    (1, 1, "edit", at(1), None, "first body"),
    (1, 2, "edit", at(2), None, "second body"),
    (1, 2, "edit", at(2), None, "second body"),
    (1, 4, "restore", at(6), None, None),
    (1, 5, "edit_title", at(7), "new title", None),
    (2, 1, "edit", at(-1), None, "too old"),
    (2, 2, "delete", at(3), None, None),
    (3, 1, "edit", at(1), None, None),
    (9, 1, "edit", at(1), None, "unknown post"),
]


def run(spark, edits):
    base = spark.createDataFrame(BASE, "post_id long, title string, body string, crawled_at timestamp")
    feed = spark.createDataFrame(
        edits, "post_id long, edit_seq long, action string, edited_at timestamp, new_title string, new_body string"
    )
    return {r.post_id: tuple(r)[1:] for r in merge_edits(base, feed).collect()}


def test_merge_edits(spark):
    got = run(spark, EDITS)
    assert got[1] == ("new title", "second body", False, 5, at(7))
    assert got[2] == ("title 2", "body 2", True, 1, at(3))
    assert got[3] == ("title 3", None, False, 1, at(1))
    assert set(got) == {1, 2, 3}


def test_order_of_delivery_does_not_matter(spark):
    assert run(spark, EDITS) == run(spark, list(reversed(EDITS)))


def test_copies_counted(spark):
    feed = spark.createDataFrame(
        EDITS, "post_id long, edit_seq long, action string, edited_at timestamp, new_title string, new_body string"
    )
    copies = {(r.post_id, r.edit_seq): r.n_copies for r in distinct_edits(feed).collect()}
    assert copies[(1, 2)] == 2 and copies[(1, 1)] == 1
