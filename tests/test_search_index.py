"""The word index gives back the word counts it was made of."""

from __future__ import annotations

from collections import defaultdict

from wordmill.plans.forum import word_frequencies_per_post
from wordmill.plans.search_index import build_search_index, index_words, posts_with_all

from .conftest import rows


def test_index_of_forum_unpacks_to_word_frequencies(spark, sf001):
    index = build_search_index(spark, sf001)
    found = index.collect()
    assert len({(r.word, r.block) for r in found}) == len(found)
    assert all(r.n_posts == len(r.post_ids) == len(r.counts) and r.post_ids == sorted(r.post_ids) for r in found)
    assert all(post // 1_000_000 == r.block for r in found for post in r.post_ids)
    unpacked = sorted((post, r.word, n) for r in found for post, n in zip(r.post_ids, r.counts))
    frequencies = rows(word_frequencies_per_post(spark, sf001).select("post_id", "word", "n"))
    assert unpacked == frequencies

    uses = defaultdict(dict)
    for post, word, n in frequencies:
        uses[word][post] = n
    first, second = sorted(uses, key=lambda w: (-len(uses[w]), w))[:2]
    both = sorted((p, uses[first][p] + uses[second][p]) for p in uses[first].keys() & uses[second].keys())
    assert both and rows(posts_with_all(index, [first, second, first])) == both
    plan = index.where("word = 'a'")._jdf.queryExecution().toString()
    assert "EqualTo(word,a)" in plan


def test_blocks_split_common_words(spark):
    counts = [(i, "la", i + 20) for i in range(-12, 13)] + [(3, "mi", 1), (None, "mi", 4)]
    found = rows(index_words(spark.createDataFrame(counts, "post_id long, word string, n long"), block_posts=10))
    assert [(r[0], r[1], r[2]) for r in found] == [("la", -2, 2), ("la", -1, 10), ("la", 0, 10), ("la", 1, 3), ("mi", 0, 1)]
    assert found[0][3:] == ([-12, -11], [8, 9])
    assert index_words(spark.createDataFrame([], "post_id long, word string, n long")).count() == 0
