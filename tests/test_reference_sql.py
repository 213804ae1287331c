"""The forum jobs against their DuckDB statements, row for row, on the smallest tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from wordmill.plans import analytics, documents, edits, forum, pages
from wordmill.plans import reference_sql as ref

from .conftest import data_dir

TABLES = (
    "posts", "post_edits", "forum_pages", "text_dumps", "boards", "stop_entries", "lexicon",
    "documents", "pages",
)

CASES = [
    (forum.dedupe_crawled_posts, ref.DEDUPE_CRAWLED_POSTS),
    (forum.tokenize_posts, ref.TOKENIZE_POSTS),
    (forum.prepare_stop_list, ref.PREPARE_STOP_LIST),
    (forum.clean_lexicon_table, ref.CLEAN_LEXICON),
    (forum.segment_han_runs, ref.SEGMENT_HAN_RUNS),
    (forum.count_words_in_posts, ref.WORD_COUNTS),
    (forum.count_words_per_board, ref.BOARD_WORD_COUNTS),
    (forum.top_words_per_board, ref.TOP_WORDS_PER_BOARD),
    (forum.word_frequencies_per_post, ref.POST_WORD_COUNTS),
    (analytics.tfidf_keywords_per_post, ref.TFIDF_KEYWORDS_PER_POST),
    (analytics.word_bigram_counts, ref.WORD_BIGRAM_COUNTS),
    (analytics.word_cooccurrence_pairs, ref.WORD_COOCCURRENCE_PAIRS),
    (analytics.rising_words_month_over_month, ref.RISING_WORDS_MONTH_OVER_MONTH),
    (analytics.vocabulary_growth_by_month, ref.VOCABULARY_GROWTH_BY_MONTH),
    (analytics.distinctive_words_per_board, ref.DISTINCTIVE_WORDS_PER_BOARD),
    (analytics.post_length_stats_by_board, ref.POST_LENGTH_STATS_BY_BOARD),
    (analytics.author_vocabulary_size, ref.AUTHOR_VOCABULARY_SIZE),
    (analytics.thread_word_counts, ref.THREAD_WORD_COUNTS),
    (analytics.tag_counts, ref.TAG_COUNTS),
    (analytics.oov_han_characters, ref.OOV_HAN_CHARACTERS),
    (analytics.stop_list_audit, ref.STOP_LIST_AUDIT),
    (analytics.build_lexicon_candidates, ref.BUILD_LEXICON_CANDIDATES),
    (documents.count_words_in_documents, ref.COUNT_WORDS_IN_DOCUMENTS),
    (documents.count_words_in_shared_pages, ref.COUNT_WORDS_IN_SHARED_PAGES),
    (pages.latest_page_per_url, ref.LATEST_PAGE_PER_URL),
    (pages.count_words_in_pages, ref.COUNT_WORDS_IN_PAGES),
    (edits.apply_post_edits, ref.APPLY_POST_EDITS),
    (edits.validate_post_edits, ref.VALIDATE_POST_EDITS),
    (edits.validate_posts_with_quarantine, ref.VALIDATE_POSTS_WITH_QUARANTINE),
    (edits.edit_word_delta, ref.EDIT_WORD_DELTA),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, job, sql):
    folder = os.path.join(data_dir(), "sf0.001")
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    assert got == duck(folder, sql)


def test_cooccurrence_with_small_blocks(spark, monkeypatch):
    folder = os.path.join(data_dir(), "sf0.001")
    monkeypatch.setattr(analytics, "PAIR_BLOCK_WORDS", 3)
    got = Counter(tuple(_norm(x) for x in r) for r in analytics.word_cooccurrence_pairs(spark, folder).collect())
    assert got == duck(folder, ref.WORD_COOCCURRENCE_PAIRS)
