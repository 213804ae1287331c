"""DuckDB statements that state what the jobs return.

They run over the tables registered as views under their own names
(``posts``, ``lexicon``, ``stop_entries`` ...) and are used by the tests to
check the Spark jobs row for row. Segmentation is stated relationally: the
longest dictionary match at every start of a Han word, then a recursive walk
from the left.
"""

from __future__ import annotations

from wordmill.functions.text import HAN_RUN_CAP
from wordmill.plans.documents import ENGLISH_STOP

_FROM = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　’"
_TO = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " '"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def fold_sql(expr: str) -> str:
    """DuckDB form of :func:`wordmill.functions.fold`."""
    return f"lower(translate({expr}, {_q(_FROM)}, {_q(_TO)}))"


def clean_sql(expr: str) -> str:
    """DuckDB form of :func:`wordmill.functions.clean_entry`."""
    return f"trim({fold_sql(expr)}, ' ' || chr(9) || chr(13) || chr(10))"


TOKEN_RE2 = r"\p{Han}{1," + str(HAN_RUN_CAP) + r"}|[^\P{L}\p{Han}]+(?:'[^\P{L}\p{Han}]+)*|[0-9]+"
MARKUP_RE2 = (
    r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->",
    r"</?[A-Za-z!][^>]*>",
    r"(?i)(?:https?://|www\.)[!-~]+",
    r"&#?[A-Za-z0-9]+;",
)
HAN_START = r"'^\p{Han}'"
EN_STOP = "(" + ", ".join(_q(w) for w in ENGLISH_STOP) + ")"


def strip_sql(expr: str) -> str:
    out = expr
    for pattern in MARKUP_RE2:
        out = f"regexp_replace({out}, {_q(pattern)}, ' ', 'g')"
    return out


def utc_month_sql(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr} AT TIME ZONE 'UTC') AS DATE)"


def with_ctes(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip().rstrip(",") for p in parts)


# Word lists and current posts.
LISTS = rf"""
stop_clean AS (
  SELECT list_name, kind, entry, {clean_sql('entry')} AS word FROM stop_entries
),
stop_set AS (
  SELECT DISTINCT word FROM stop_clean WHERE kind = 'stop' AND word <> ''
  EXCEPT
  SELECT word FROM stop_clean WHERE kind = 'allow'
),
lex_clean AS (
  SELECT {clean_sql('word')} AS word, added_at FROM lexicon
),
lex AS (
  SELECT word, CAST(length(word) AS INTEGER) AS n_chars, min(added_at) AS first_added
  FROM lex_clean WHERE word <> '' GROUP BY word
),
dict AS (SELECT word FROM lex UNION SELECT word FROM stop_set),
entries AS (
  SELECT DISTINCT word FROM dict WHERE regexp_full_match(word, '\p{{Han}}{{2,8}}')
)
"""

CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY crawled_at DESC) AS rn FROM posts
  ) WHERE rn = 1
)
"""


def post_texts(source: str = "cur") -> str:
    """``texts(post_id, field, text)``: folded title and body of ``source``."""
    return f"""
texts AS (
  SELECT post_id, 'title' AS field, {fold_sql('title')} AS text FROM {source}
  UNION ALL
  SELECT post_id, 'body' AS field, {fold_sql('body')} AS text FROM {source}
)
"""


def tokens(keys: str) -> str:
    """``toks(keys..., pos, word)`` from ``texts(keys..., text)``."""
    return f"""
tok_lists AS (
  SELECT {keys}, regexp_extract_all(text, {_q(TOKEN_RE2)}) AS ws FROM texts WHERE text IS NOT NULL
),
toks AS (
  SELECT {keys}, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS word
  FROM tok_lists, generate_series(1, len(ws)) AS g(i)
)
"""


def cut_pieces(keys: str) -> str:
    """``pieces(keys..., pos, sub, word)`` and ``counted`` (stop words removed) from ``toks``."""
    tk = ", ".join(f"t.{k.strip()}" for k in keys.split(","))
    return f"""
hw AS (SELECT DISTINCT word AS w FROM toks WHERE regexp_matches(word, {HAN_START})),
cand AS (
  SELECT hw.w, p.p AS pos, l.l
  FROM hw, generate_series(1, length(hw.w)) AS p(p), generate_series(2, 8) AS l(l)
  WHERE p.p + l.l - 1 <= length(hw.w)
),
best AS (
  SELECT c.w, c.pos, max(c.l) AS l FROM cand c JOIN entries e ON e.word = substr(c.w, c.pos, c.l)
  GROUP BY c.w, c.pos
),
steps AS (
  SELECT hw.w, list(coalesce(best.l, 1) ORDER BY p.p) AS ls
  FROM hw, generate_series(1, length(hw.w)) AS p(p)
  LEFT JOIN best ON best.w = hw.w AND best.pos = p.p
  GROUP BY hw.w
),
walk(w, ls, pos, sub, piece) AS (
  SELECT w, ls, 1, -1, CAST(NULL AS VARCHAR) FROM steps
  UNION ALL
  SELECT w, ls, pos + ls[pos], sub + 1, substr(w, pos, ls[pos])
  FROM walk WHERE pos <= length(w)
),
cut AS (SELECT w, CAST(sub AS INTEGER) AS sub, piece FROM walk WHERE sub >= 0),
pieces AS (
  SELECT {tk}, t.pos, c.sub, c.piece AS word
  FROM toks t JOIN cut c ON c.w = t.word
  UNION ALL
  SELECT {keys}, pos, 0 AS sub, word FROM toks WHERE NOT regexp_matches(word, {HAN_START})
),
counted AS (SELECT * FROM pieces WHERE word NOT IN (SELECT word FROM stop_set))
"""


POSTS = with_ctes(LISTS, CURRENT, post_texts(), tokens("post_id, field"), cut_pieces("post_id, field"))


def _rank(order: str, part: str = "") -> str:
    over = f"PARTITION BY {part} ORDER BY {order}" if part else f"ORDER BY {order}"
    return f"CAST(row_number() OVER ({over}) AS INTEGER)"


# ---------------------------------------------------------------- preparation

NORMALIZE_POST_TEXT = f"""
SELECT post_id, crawled_at, {fold_sql('title')} AS title_norm, {fold_sql('body')} AS body_norm FROM posts
"""

DEDUPE_CRAWLED_POSTS = with_ctes(CURRENT) + "\nSELECT * FROM cur"

TOKENIZE_POSTS = with_ctes(CURRENT, post_texts(), tokens("post_id, field")) + "\nSELECT * FROM toks"

PREPARE_STOP_LIST = with_ctes(LISTS) + "\nSELECT word FROM stop_set"

CLEAN_LEXICON = with_ctes(LISTS) + "\nSELECT * FROM lex"

SEGMENT_HAN_RUNS = POSTS + "\nSELECT post_id, field, pos, sub, word FROM pieces"

DROP_NOISE_TOKENS = POSTS + """
SELECT post_id, field, pos, sub, word FROM pieces
WHERE length(word) >= 2 AND regexp_matches(word, '\\p{L}')
"""

# ---------------------------------------------------------------- counting

WORD_COUNTS = POSTS + "\nSELECT word, count(*) AS n FROM counted GROUP BY word"

BOARD_WORD_COUNTS = POSTS + """
SELECT cur.board_id, counted.word, count(*) AS n
FROM counted JOIN cur USING (post_id) GROUP BY cur.board_id, counted.word
"""

CITY_WORD_COUNTS = POSTS + """
SELECT boards.city, counted.word, count(*) AS n
FROM counted JOIN cur USING (post_id) LEFT JOIN boards ON boards.board_id = cur.board_id
GROUP BY boards.city, counted.word
"""

TOP_WORDS_PER_BOARD = POSTS + f"""
, bc AS (
  SELECT cur.board_id, counted.word, count(*) AS n
  FROM counted JOIN cur USING (post_id) GROUP BY cur.board_id, counted.word
)
SELECT board_id, rank, word, n FROM (
  SELECT *, {_rank('n DESC, word', 'board_id')} AS rank FROM bc
) WHERE rank <= 20
"""

TOP_WORDS_OVERALL = POSTS + f"""
, wc AS (SELECT word, count(*) AS n FROM counted GROUP BY word)
SELECT rank, word, n FROM (SELECT *, {_rank('n DESC, word')} AS rank FROM wc) WHERE rank <= 20
"""

POST_WORD_COUNTS = POSTS + "\nSELECT post_id, word, count(*) AS n FROM counted GROUP BY post_id, word"

WORD_DOCUMENT_FREQUENCY = POSTS + """
SELECT word, count(DISTINCT post_id) AS n_posts, count(*) AS n FROM counted GROUP BY word
"""

TFIDF_KEYWORDS_PER_POST = POSTS + f"""
, pw AS (SELECT post_id, word, count(*) AS n FROM counted GROUP BY post_id, word),
docs AS (SELECT count(DISTINCT post_id) AS n_docs FROM pw),
df AS (SELECT word, count(*) AS df FROM pw GROUP BY word),
scored AS (
  SELECT pw.post_id, pw.word, pw.n * ln(docs.n_docs / df.df) AS score
  FROM pw JOIN df USING (word), docs
)
SELECT post_id, rank, word, score FROM (
  SELECT *, {_rank('score DESC, word', 'post_id')} AS rank FROM scored
) WHERE rank <= 5
"""

WORD_BIGRAM_COUNTS = POSTS + """
, nxt AS (
  SELECT word AS first, lead(word) OVER (PARTITION BY post_id, field ORDER BY pos, sub) AS second
  FROM counted
)
SELECT first, second, count(*) AS n FROM nxt WHERE second IS NOT NULL GROUP BY first, second
"""

WORD_COOCCURRENCE_PAIRS = POSTS + """
, pw AS (SELECT DISTINCT post_id, word FROM counted)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_posts
FROM pw a JOIN pw b ON a.post_id = b.post_id AND a.word < b.word
GROUP BY a.word, b.word HAVING count(*) >= 5
"""

_MONTHLY = f"""
, mc AS (
  SELECT {utc_month_sql('cur.posted_at')} AS month, counted.word, count(*) AS n
  FROM counted JOIN cur USING (post_id) GROUP BY ALL
)
"""

MONTHLY_WORD_COUNTS = POSTS + _MONTHLY + "SELECT month, word, n FROM mc"

TOP_WORDS_PER_MONTH = POSTS + _MONTHLY + f"""
SELECT month, rank, word, n FROM (
  SELECT *, {_rank('n DESC, word', 'month')} AS rank FROM mc
) WHERE rank <= 10
"""

RISING_WORDS_MONTH_OVER_MONTH = POSTS + _MONTHLY + f"""
, scored AS (
  SELECT c.month, c.word, CAST(coalesce(p.n, 0) AS BIGINT) AS n_prev, c.n AS n_cur,
         (c.n + 1) / (coalesce(p.n, 0) + 1) AS growth
  FROM mc c LEFT JOIN mc p ON p.word = c.word AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
  WHERE c.n >= 20 AND c.month > (SELECT min(month) FROM mc)
)
SELECT month, rank, word, n_prev, n_cur, growth FROM (
  SELECT *, {_rank('growth DESC, word', 'month')} AS rank FROM scored
) WHERE rank <= 10
"""

VOCABULARY_GROWTH_BY_MONTH = POSTS + _MONTHLY + """
, firsts AS (SELECT word, min(month) AS month FROM mc GROUP BY word),
per AS (
  SELECT m.month, m.n_distinct, coalesce(f.n_new, 0) AS n_new
  FROM (SELECT month, count(*) AS n_distinct FROM mc GROUP BY month) m
  LEFT JOIN (SELECT month, count(*) AS n_new FROM firsts GROUP BY month) f USING (month)
)
SELECT month, n_distinct, CAST(n_new AS BIGINT) AS n_new,
       CAST(sum(n_new) OVER (ORDER BY month) AS BIGINT) AS n_cumulative
FROM per
"""

DISTINCTIVE_WORDS_PER_BOARD = POSTS + f"""
, bc AS (
  SELECT cur.board_id, counted.word, count(*) AS n_b
  FROM counted JOIN cur USING (post_id) GROUP BY ALL
),
wc AS (SELECT word, sum(n_b) AS n FROM bc GROUP BY word),
tb AS (SELECT board_id, sum(n_b) AS t_b FROM bc GROUP BY board_id),
scored AS (
  SELECT bc.board_id, bc.word, bc.n_b,
         (bc.n_b / tb.t_b) / (wc.n / (SELECT sum(n_b) FROM bc)) AS lift
  FROM bc JOIN tb USING (board_id) JOIN wc USING (word) WHERE bc.n_b >= 10
),
ranked AS (SELECT *, {_rank('lift DESC, word', 'board_id')} AS rank FROM scored)
SELECT r.board_id, b.name, b.category, r.rank, r.word, r.n_b, r.lift
FROM ranked r LEFT JOIN boards b USING (board_id) WHERE r.rank <= 10
"""

STOP_WORD_SHARE_BY_BOARD = POSTS + """
, flagged AS (
  SELECT cur.board_id, pieces.word IN (SELECT word FROM stop_set) AS stopped
  FROM pieces JOIN cur USING (post_id)
)
SELECT board_id, count(*) AS n_pieces, count(*) FILTER (WHERE stopped) AS n_stopped,
       count(*) FILTER (WHERE stopped) / count(*) AS share
FROM flagged GROUP BY board_id
"""

SCRIPT_MIX_BY_BOARD = with_ctes(CURRENT, post_texts(), tokens("post_id, field")) + """
, cls AS (
  SELECT cur.board_id,
         CASE WHEN regexp_matches(word, '^\\p{Han}') THEN 'han'
              WHEN regexp_matches(word, '^[0-9]') THEN 'digit' ELSE 'letter' END AS c
  FROM toks JOIN cur USING (post_id)
)
SELECT board_id,
       count(*) FILTER (WHERE c = 'han') AS n_han,
       count(*) FILTER (WHERE c = 'letter') AS n_letter,
       count(*) FILTER (WHERE c = 'digit') AS n_digit,
       count(*) FILTER (WHERE c = 'han') / count(*) AS han_share
FROM cls GROUP BY board_id
"""

POST_LENGTH_STATS_BY_BOARD = with_ctes(CURRENT) + """
SELECT cur.board_id, b.category, count(*) AS n_posts,
       count(*) FILTER (WHERE body IS NULL) AS n_null_body,
       count(*) FILTER (WHERE length(body) = 0) AS n_empty,
       avg(length(body)) AS avg_chars,
       CAST(median(length(body)) AS DOUBLE) AS median_chars,
       CAST(max(length(body)) AS BIGINT) AS max_chars
FROM cur LEFT JOIN boards b USING (board_id) GROUP BY cur.board_id, b.category
"""

CRAWL_LAG_BY_BOARD = """
WITH lags AS (
  SELECT board_id, epoch_us(crawled_at) - epoch_us(posted_at) AS lag FROM posts
)
SELECT board_id, count(*) AS n_rows, CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_s,
       count(*) FILTER (WHERE lag > 86400000000) AS n_late_1d,
       count(*) FILTER (WHERE lag > 7 * 86400000000) AS n_late_7d,
       count(*) FILTER (WHERE lag > 30 * 86400000000) AS n_late_30d,
       count(*) FILTER (WHERE lag < 0) AS n_negative
FROM lags GROUP BY board_id
"""

WORD_COUNT_BY_AUTHOR = POSTS + """
SELECT cur.author_id, counted.word, count(*) AS n
FROM counted JOIN cur USING (post_id) GROUP BY ALL
"""

AUTHOR_VOCABULARY_SIZE = POSTS + """
, aw AS (
  SELECT cur.author_id, counted.word, count(*) AS n FROM counted JOIN cur USING (post_id) GROUP BY ALL
),
words AS (SELECT author_id, sum(n) AS n_words, count(*) AS n_distinct FROM aw GROUP BY author_id),
posting AS (
  SELECT author_id, count(*) AS n_posts, count(DISTINCT board_id) AS n_boards FROM cur GROUP BY author_id
)
SELECT p.author_id, p.n_posts, CAST(coalesce(w.n_words, 0) AS BIGINT) AS n_words,
       CAST(coalesce(w.n_distinct, 0) AS BIGINT) AS n_distinct, p.n_boards
FROM posting p LEFT JOIN words w ON p.author_id IS NOT DISTINCT FROM w.author_id
"""

THREAD_WORD_COUNTS = POSTS + """
, tw AS (
  SELECT cur.thread_id, counted.word, count(*) AS n FROM counted JOIN cur USING (post_id) GROUP BY ALL
),
top AS (
  SELECT thread_id, sum(n) AS n_words, arg_min(word, (-n, word)) AS top_word, max(n) AS top_n
  FROM tw GROUP BY thread_id
),
threads AS (SELECT thread_id, count(*) AS n_posts FROM cur GROUP BY thread_id)
SELECT t.thread_id, t.n_posts, CAST(coalesce(top.n_words, 0) AS BIGINT) AS n_words,
       top.top_word, CAST(coalesce(top.top_n, 0) AS BIGINT) AS top_n
FROM threads t LEFT JOIN top USING (thread_id)
"""

TAG_COUNTS = with_ctes(CURRENT) + f"""
, tags AS (SELECT DISTINCT post_id, {clean_sql('t')} AS tag FROM cur, unnest(cur.tags) AS u(t))
SELECT tag, count(*) AS n_posts FROM tags WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

LEXICON_COVERAGE = POSTS + """
, used AS (SELECT word, count(*) AS n, count(DISTINCT post_id) AS n_posts FROM pieces GROUP BY word)
SELECT lex.word, lex.n_chars, CAST(coalesce(used.n, 0) AS BIGINT) AS n,
       CAST(coalesce(used.n_posts, 0) AS BIGINT) AS n_posts
FROM lex LEFT JOIN used USING (word)
"""

OOV_HAN_CHARACTERS = POSTS + """
SELECT word, count(*) AS n, count(DISTINCT post_id) AS n_posts FROM pieces
WHERE length(word) = 1 AND regexp_matches(word, '^\\p{Han}') AND word NOT IN (SELECT word FROM dict)
GROUP BY word
"""

HAN_RUN_LENGTH_PROFILE = with_ctes(CURRENT, post_texts()) + """
, runs AS (
  SELECT post_id, unnest(regexp_extract_all(text, '\\p{Han}+')) AS run FROM texts WHERE text IS NOT NULL
)
SELECT CAST(length(run) AS INTEGER) AS run_length, count(*) AS n_runs, count(DISTINCT post_id) AS n_posts
FROM runs GROUP BY 1
"""

STOP_LIST_AUDIT = POSTS + """
, lines AS (
  SELECT list_name, any_value(kind) AS kind, count(*) AS n_lines,
         count(*) FILTER (WHERE word = '') AS n_blank,
         count(*) FILTER (WHERE regexp_matches(entry, '^[ \\t\\r\\n\\x{3000}]|[ \\t\\r\\n\\x{3000}]$')) AS n_padded
  FROM stop_clean GROUP BY list_name
),
dist AS (SELECT DISTINCT list_name, kind, word FROM stop_clean WHERE word <> ''),
allow AS (SELECT DISTINCT word FROM dist WHERE kind = 'allow'),
used AS (SELECT DISTINCT word FROM pieces),
per AS (
  SELECT list_name, count(*) AS n_distinct,
         count(*) FILTER (WHERE kind = 'stop' AND word IN (SELECT word FROM allow)) AS n_allowed,
         count(*) FILTER (WHERE word IN (SELECT word FROM used)) AS n_used
  FROM dist GROUP BY list_name
)
SELECT l.list_name, l.kind, l.n_lines, l.n_blank, l.n_padded, coalesce(p.n_distinct, 0) AS n_distinct,
       l.n_lines - l.n_blank - coalesce(p.n_distinct, 0) AS n_repeats,
       coalesce(p.n_allowed, 0) AS n_allowed, coalesce(p.n_used, 0) AS n_used
FROM lines l LEFT JOIN per p USING (list_name)
"""

SUGGEST_STOP_WORDS = POSTS + """
, pw AS (SELECT DISTINCT post_id, word FROM counted),
docs AS (SELECT count(DISTINCT post_id) AS n FROM pw),
dfw AS (SELECT word, count(*) AS n_posts FROM pw GROUP BY word)
SELECT word, n_posts, n_posts / docs.n AS share FROM dfw, docs WHERE n_posts >= 0.05 * docs.n
"""

_CANDIDATES = """
, grams AS (
  SELECT substr(t.word, p.p, l.l) AS word
  FROM toks t, generate_series(1, length(t.word)) AS p(p), generate_series(2, 4) AS l(l)
  WHERE regexp_matches(t.word, '^\\p{Han}') AND p.p + l.l - 1 <= length(t.word)
),
candidates AS (SELECT word, count(*) AS n FROM grams GROUP BY word)
"""

BUILD_LEXICON_CANDIDATES = (
    with_ctes(CURRENT, post_texts(), tokens("post_id, field"))
    + _CANDIDATES
    + "SELECT word, n FROM candidates WHERE n >= 2"
)

MERGE_LEXICON_CANDIDATES = (
    with_ctes(LISTS, CURRENT, post_texts(), tokens("post_id, field"))
    + _CANDIDATES
    + """
SELECT word, 'kept' AS source FROM lex
UNION ALL
SELECT word, 'mined' AS source FROM candidates WHERE n >= 100 AND word NOT IN (SELECT word FROM lex)
"""
)

# ---------------------------------------------------------------- shared tables

_DOC_TOKENS = f"""
WITH docs AS (SELECT lang, {fold_sql('text')} AS text FROM documents WHERE text IS NOT NULL),
toks AS (SELECT lang, unnest(regexp_extract_all(text, {_q(TOKEN_RE2)})) AS word FROM docs)
"""

COUNT_WORDS_IN_DOCUMENTS = _DOC_TOKENS + f"""
SELECT word, count(*) AS n FROM toks WHERE word NOT IN {EN_STOP} GROUP BY word
"""

COUNT_WORDS_BY_LANG_DOCUMENTS = _DOC_TOKENS + f"""
SELECT lang, word, count(*) AS n FROM toks WHERE word NOT IN {EN_STOP} GROUP BY lang, word
"""

COUNT_WORDS_IN_SHARED_PAGES = f"""
WITH texts AS (SELECT {fold_sql(strip_sql('html'))} AS text FROM pages WHERE html IS NOT NULL),
toks AS (SELECT unnest(regexp_extract_all(text, {_q(TOKEN_RE2)})) AS word FROM texts)
SELECT word, count(*) AS n FROM toks WHERE word NOT IN {EN_STOP} GROUP BY word
"""

_MAP_FROM = "abcdefghijklmnopqrstuvwxyz "
_MAP_TO = "".join(chr(0x4E00 + i) for i in range(26))
_MAPPED_LEXICON = ("th", "the", "an", "and", "in", "ing", "ti", "tion", "with", "of")

SEGMENT_MAPPED_DOCUMENTS = with_ctes(
    f"""
entries AS (
  SELECT translate(w, {_q(_MAP_FROM)}, {_q(_MAP_TO)}) AS word
  FROM (VALUES {", ".join(f"({_q(w)})" for w in _MAPPED_LEXICON)}) AS v(w)
)""",
    f"""
texts AS (
  SELECT doc_id, 'body' AS field, translate(lower(text), {_q(_MAP_FROM)}, {_q(_MAP_TO)}) AS text
  FROM documents WHERE lang = 'en'
)""",
    tokens("doc_id, field").replace(f"{_q(TOKEN_RE2)}", _q(r"\p{Han}{1," + str(HAN_RUN_CAP) + "}")),
    cut_pieces("doc_id, field").replace(
        "counted AS (SELECT * FROM pieces WHERE word NOT IN (SELECT word FROM stop_set))",
        "counted AS (SELECT * FROM pieces)",
    ),
) + "\nSELECT word, count(*) AS n FROM counted GROUP BY word"

# ---------------------------------------------------------------- pages

_LATEST_PAGES = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM forum_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
  ) WHERE rn = 1
)
"""

LATEST_PAGE_PER_URL = with_ctes(_LATEST_PAGES) + "\nSELECT * FROM latest"

EXTRACT_PAGE_TEXT = f"SELECT page_id, {fold_sql(strip_sql('html'))} AS text FROM forum_pages"

COUNT_WORDS_IN_PAGES = with_ctes(
    LISTS,
    _LATEST_PAGES,
    f"texts AS (SELECT page_id, {fold_sql(strip_sql('html'))} AS text FROM latest)",
    tokens("page_id"),
    cut_pieces("page_id"),
) + "\nSELECT word, count(*) AS n FROM counted GROUP BY word"

# ---------------------------------------------------------------- dump files

_DUMPS = r"""
dumps AS (
  SELECT path, content,
         replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)) AS body
  FROM text_dumps
),
shaped AS (
  SELECT path, content, body,
         CASE WHEN body = '' THEN []
              ELSE string_split(CASE WHEN suffix(body, chr(10)) THEN body[1:length(body) - 1] ELSE body END,
                                chr(10)) END AS lines,
         regexp_matches(path, '(^|/)dump-[^/]*\.txt$') AS is_dump
  FROM dumps
),
dump_lines AS (
  SELECT path, CAST(i AS INTEGER) AS line_no, lines[i] AS line
  FROM shaped, generate_series(1, len(lines)) AS g(i) WHERE is_dump
)
"""

LOAD_DUMP_LINES = with_ctes(_DUMPS) + "\nSELECT path, line_no, line FROM dump_lines"

READ_DUMP_FILES_WHOLE = with_ctes(_DUMPS) + "\nSELECT path, content AS text FROM shaped WHERE is_dump"

AUDIT_DUMP_FILES = with_ctes(_DUMPS) + """
SELECT path, is_dump, CAST(octet_length(encode(content)) AS BIGINT) AS n_bytes,
       starts_with(content, chr(65279)) AS has_bom,
       contains(content, chr(13) || chr(10)) AS has_crlf,
       suffix(content, chr(10)) AS final_newline,
       CAST(len(lines) AS INTEGER) AS n_lines,
       CAST(coalesce(list_max(list_transform(lines, lambda x: length(x))), 0) AS INTEGER) AS max_line_chars
FROM shaped
"""

_DUMP_PIPELINE = with_ctes(
    LISTS,
    _DUMPS,
    f"texts AS (SELECT path, line_no, {fold_sql('line')} AS text FROM dump_lines)",
    tokens("path, line_no"),
    cut_pieces("path, line_no"),
)

COUNT_WORDS_IN_DUMP_FILES = _DUMP_PIPELINE + "\nSELECT word, count(*) AS n FROM counted GROUP BY word"

FILE_WORD_COUNTS = _DUMP_PIPELINE + f"""
, fc AS (SELECT path, word, count(*) AS n FROM counted GROUP BY path, word)
SELECT path, rank, word, n FROM (SELECT *, {_rank('n DESC, word', 'path')} AS rank FROM fc) WHERE rank <= 10
"""

# ---------------------------------------------------------------- edits and validation

_EDITS = """
edits AS (
  SELECT post_id, edit_seq, any_value(action) AS action, any_value(edited_at) AS edited_at,
         any_value(new_title) AS new_title, any_value(new_body) AS new_body,
         CAST(count(*) AS INTEGER) AS n_copies
  FROM post_edits GROUP BY post_id, edit_seq
),
applied AS (
  SELECT e.* FROM edits e JOIN cur c USING (post_id) WHERE e.edited_at > c.crawled_at
),
per_post AS (
  SELECT post_id,
    arg_max(new_body, edit_seq) FILTER (WHERE action = 'edit' AND new_body IS NOT NULL) AS e_body,
    max(edit_seq) FILTER (WHERE action = 'edit' AND new_body IS NOT NULL) AS e_body_seq,
    arg_max(new_title, edit_seq) FILTER (WHERE action = 'edit_title') AS e_title,
    max(edit_seq) FILTER (WHERE action = 'edit_title') AS e_title_seq,
    arg_max(action, edit_seq) FILTER (WHERE action IN ('delete', 'restore')) AS e_state,
    CAST(count(*) AS INTEGER) AS n_edits,
    arg_max(edited_at, edit_seq) AS e_updated_at
  FROM applied GROUP BY post_id
),
merged AS (
  SELECT c.post_id,
    CASE WHEN p.e_title_seq IS NOT NULL THEN p.e_title ELSE c.title END AS title,
    CASE WHEN p.e_body_seq IS NOT NULL THEN p.e_body ELSE c.body END AS body,
    coalesce(p.e_state = 'delete', false) AS deleted,
    CAST(coalesce(p.n_edits, 0) AS INTEGER) AS n_edits,
    coalesce(p.e_updated_at, c.crawled_at) AS updated_at
  FROM cur c LEFT JOIN per_post p USING (post_id)
)
"""

APPLY_POST_EDITS = with_ctes(CURRENT, _EDITS) + "\nSELECT * FROM merged"

VALIDATE_POST_EDITS = with_ctes(CURRENT, _EDITS) + """
SELECT post_id, edit_seq, action, n_copies,
  CASE WHEN post_id NOT IN (SELECT post_id FROM posts) THEN 'unknown_post'
       WHEN (action = 'edit' AND new_body IS NULL) OR (action = 'edit_title' AND new_title IS NULL)
         THEN 'no_content'
       WHEN action NOT IN ('edit', 'edit_title', 'delete', 'restore') THEN 'bad_action'
  END AS reason
FROM edits
"""

VALIDATE_POSTS_WITH_QUARANTINE = r"""
WITH rows AS (SELECT DISTINCT ON (post_id, crawled_at) * FROM posts)
SELECT post_id, crawled_at,
  CASE WHEN board_id NOT IN (SELECT board_id FROM boards) THEN 'unknown_board'
       WHEN coalesce(trim(title, ' ' || chr(9) || chr(13) || chr(10)), '') = ''
        AND coalesce(trim(body, ' ' || chr(9) || chr(13) || chr(10)), '') = '' THEN 'no_text'
       WHEN crawled_at < posted_at THEN 'clock_skew'
  END AS reason
FROM rows
"""

_AFTER = with_ctes(
    LISTS, CURRENT, _EDITS,
    "live AS (SELECT * FROM merged WHERE NOT deleted)",
    post_texts("live"),
    tokens("post_id, field"),
    cut_pieces("post_id, field"),
) + "\nSELECT word, count(*) AS n FROM counted GROUP BY word"


def _edit_word_delta() -> str:
    return f"""
WITH before AS ({WORD_COUNTS}),
after AS ({_AFTER})
SELECT coalesce(b.word, a.word) AS word, CAST(coalesce(b.n, 0) AS BIGINT) AS n_before,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_after,
       CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS delta
FROM before b FULL JOIN after a ON a.word = b.word
"""


EDIT_WORD_DELTA = _edit_word_delta()

# ---------------------------------------------------------------- streaming results

_ALL_ROWS = with_ctes(
    LISTS,
    "rows AS (SELECT DISTINCT ON (post_id, crawled_at) * FROM posts)",
    "rows_k AS (SELECT row_number() OVER () AS rid, * FROM rows)",
    f"""texts AS (
  SELECT rid, 'title' AS field, {fold_sql('title')} AS text FROM rows_k
  UNION ALL
  SELECT rid, 'body' AS field, {fold_sql('body')} AS text FROM rows_k
)""",
    tokens("rid, field"),
    cut_pieces("rid, field"),
)

STREAMING_WORD_COUNT = _ALL_ROWS + "\nSELECT word, count(*) AS n FROM counted GROUP BY word"

STREAMING_BOARD_WORD_COUNT = _ALL_ROWS + """
SELECT r.board_id, c.word, count(*) AS n FROM counted c JOIN rows_k r USING (rid) GROUP BY ALL
"""

INCREMENTAL_WORD_COUNT_MERGE = with_ctes(
    LISTS,
    "rows_k AS (SELECT row_number() OVER () AS rid, * FROM posts)",
    f"""texts AS (
  SELECT rid, 'title' AS field, {fold_sql('title')} AS text FROM rows_k
  UNION ALL
  SELECT rid, 'body' AS field, {fold_sql('body')} AS text FROM rows_k
)""",
    tokens("rid, field"),
    cut_pieces("rid, field"),
) + """
SELECT c.word, count(*) AS n,
       min(CAST(r.crawled_at AT TIME ZONE 'UTC' AS DATE)) AS first_seen,
       max(CAST(r.crawled_at AT TIME ZONE 'UTC' AS DATE)) AS last_seen
FROM counted c JOIN rows_k r USING (rid) GROUP BY c.word
"""

WRITE_AND_RELOAD_COUNTS = (
    "SELECT f.format, w.word, w.n FROM (" + WORD_COUNTS + ") AS w, "
    "(VALUES ('parquet'), ('csv'), ('json')) AS f(format)"
)
