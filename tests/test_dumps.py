"""Dump-file readers on files written by the test (BOM, CRLF, empty, no final newline)."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from wordmill.plans.dumps import dump_line_dedup_report
from wordmill.sources.dumps import audit_files, load_lines, read_files_whole

from .conftest import rows

# Made-up crawler dump tree: dumps with a byte-order mark, CRLF endings, no final
# newline, an empty file, a lone newline, plus files that are not dumps.
FILES = {
    "crawl/node01/rent/2025-04-01/dump-000001.txt": "\ufeff第一行 \r\nsecond\tline\r\n",
    "crawl/node01/rent/2025-04-01/dump-000002.txt": "a\n\nb  ",
    "crawl/node01/jobs/2025-04-02/dump-000003.txt": "",
    "crawl/node02/jobs/2025-04-02/dump-000004.txt": "\n",
    "crawl/node02/jobs/2025-04-02/dump-000005.txt": "x\ry\r\n",
    "crawl/node02/jobs/2025-04-02/dump-000006.txt.tmp": "partial",
    "crawl/node02/jobs/NOTES.md": "notes",
    "crawl/node02/jobs/stopwords-local-1.txt": "的\n",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    base = tmp_path_factory.mktemp("dumps")
    for rel, text in FILES.items():
        path = base / rel
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))
    return str(base)


def test_whole_files_keep_every_byte(spark, root):
    got = {r.path: r.text for r in read_files_whole(spark, root).collect()}
    expected = {p: t for p, t in FILES.items() if p.split("/")[-1].startswith("dump-") and p.endswith(".txt")}
    assert got == expected


def test_lines(spark, root):
    got = {}
    for r in load_lines(spark, root).orderBy("path", "line_no").collect():
        got.setdefault(r.path, []).append((r.line_no, r.line))
    assert got == {
        "crawl/node01/rent/2025-04-01/dump-000001.txt": [(1, "第一行 "), (2, "second\tline")],
        "crawl/node01/rent/2025-04-01/dump-000002.txt": [(1, "a"), (2, ""), (3, "b  ")],
        "crawl/node02/jobs/2025-04-02/dump-000004.txt": [(1, "")],
        "crawl/node02/jobs/2025-04-02/dump-000005.txt": [(1, "x\ry")],
    }


def test_lines_rebuild_content(spark, root):
    lines = {}
    for r in load_lines(spark, root).orderBy("path", "line_no").collect():
        lines.setdefault(r.path, []).append(r.line)
    for path, parts in lines.items():
        content = FILES[path].lstrip("\ufeff").replace("\r\n", "\n")
        assert "\n".join(parts) in (content, content.removesuffix("\n"))


def test_audit(spark, root):
    got = {r.path: r for r in audit_files(spark, root).collect()}
    assert set(got) == set(FILES)
    first = got["crawl/node01/rent/2025-04-01/dump-000001.txt"]
    assert (first.is_dump, first.has_bom, first.has_crlf, first.final_newline) == (True, True, True, True)
    assert first.n_bytes == len(FILES["crawl/node01/rent/2025-04-01/dump-000001.txt"].encode("utf-8"))
    assert (first.n_lines, first.max_line_chars) == (2, 11)
    empty = got["crawl/node01/jobs/2025-04-02/dump-000003.txt"]
    assert (empty.n_lines, empty.max_line_chars, empty.n_bytes, empty.final_newline) == (0, 0, 0, False)
    assert not got["crawl/node02/jobs/2025-04-02/dump-000006.txt.tmp"].is_dump
    assert not got["crawl/node02/jobs/stopwords-local-1.txt"].is_dump
    assert got["crawl/node01/rent/2025-04-01/dump-000002.txt"].n_lines == 3


def test_line_dedup_report(spark, tmp_path):
    trees = {
        "first": {"dump-1.txt": "Ａ b \nab\r\na b\n\n", "sub/dump-2.txt": "", "notes.txt": "ab\n", "dump-3.txt": "\n\n"},
        "second": {"dump-1.txt": "AB\nonly here\n", "dump-4.txt": "ab\nab"},
    }
    for name, files in trees.items():
        for path, text in files.items():
            file = tmp_path / name / path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_bytes(text.encode())
    found = dump_line_dedup_report(spark, {name: str(tmp_path / name) for name in trees})
    assert rows(found) == [
        ("first", "dump-1.txt", 3, 2, 1, 1),
        ("first", "dump-3.txt", 0, 0, 0, 0),
        ("first", "sub/dump-2.txt", 0, 0, 0, 0),
        ("second", "dump-1.txt", 2, 2, 0, 1),
        ("second", "dump-4.txt", 2, 1, 1, 1),
    ]


def test_shared_lines_match_brute_force(spark, tmp_path):
    """Made-up files whose first line stands in all of them."""
    texts = {f"dump-{i}.txt": ["everywhere", *(f"line {i * j % 50}" for j in range(40))] for i in range(60)}
    for path, lines in texts.items():
        (tmp_path / path).write_text("\n".join(lines))
    held = Counter(line for lines in texts.values() for line in set(lines))
    want = {p: (len(t), len(set(t)), sum(held[x] > 1 for x in set(t))) for p, t in texts.items()}
    found = dump_line_dedup_report(spark, {"tree": str(tmp_path)}).collect()
    assert {r.path: (r.n_lines, r.n_distinct, r.n_elsewhere) for r in found} == want
