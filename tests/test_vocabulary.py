"""Misspellings, chains of links, letter case and encodings, on small made-up rows."""

from __future__ import annotations

import os
import random

from wordmill.operators.links import last_links
from wordmill.operators.misspellings import likeliest_neighbours
from wordmill.plans import forum, vocabulary
from wordmill.plans.texts import word_frequencies
from wordmill.session import new_run_folder
from wordmill.sources.dumps import load_lines, read_mixed_files

from .conftest import data_dir, rows


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_neighbours_match_brute_force(spark):
    pick = random.Random(3)
    words = {"".join(pick.choices("abcé", k=pick.randint(1, 6))): pick.randint(1, 50) for _ in range(300)}
    found = {r.word: r.other for r in likeliest_neighbours(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    for word, n in words.items():
        near = [w for w in words if one_error_apart(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] > n:
            assert found[word] == best
        else:
            assert word not in found or one_error_apart(found[word], word)


def test_last_links(spark):
    chain = [(str(i), str(i + 1)) for i in range(20)] + [("x", "7"), ("y", "z")]
    links = spark.createDataFrame(chain, "word string, next string")
    want = {word: "z" if word == "y" else "20" for word, _ in chain}
    assert dict(rows(last_links(links, new_run_folder(spark, "test-links")))) == want
    assert last_links(links.limit(0), new_run_folder(spark, "test-links")).count() == 0


def test_shared_vocabulary_is_exact_while_small(spark):
    tables = os.path.join(data_dir(), "sf0.001")
    words: dict[int, set[str]] = {}
    for r in forum.count_words_per_board(spark, tables).collect():
        words.setdefault(r.board_id, set()).add(r.word)
    want = [(a, b, len(words[a] & words[b]), len(words[a] | words[b])) for a in words for b in words if a < b]
    assert rows(vocabulary.approx_shared_vocabulary(spark, tables)) == sorted(want)


def test_letter_case_can_be_kept(spark):
    df = spark.createDataFrame([("ＵＳ us US",)], "text string")
    stop = spark.createDataFrame([("us",)], "word string")
    assert rows(word_frequencies(df, "text", stop, lowercase=False)) == [("US", 2)]
    assert rows(word_frequencies(df, "text", stop)) == []


def test_encoding_is_judged_from_the_bytes(spark, tmp_path):
    text = "第一行，出租\r\nplain 𠀀 €\n"
    for name, encoding in (("dump-1.txt", "utf-8"), ("dump-2.txt", "gb18030"), ("dump-3.txt", "utf-8-sig")):
        (tmp_path / name).write_bytes(text.encode(encoding))
    (tmp_path / "dump-4.txt").write_bytes(b"")
    found = {r.path: r.text for r in read_mixed_files(spark, str(tmp_path)).collect()}
    assert found == {"dump-1.txt": text, "dump-2.txt": text, "dump-3.txt": "\ufeff" + text, "dump-4.txt": ""}
    assert load_lines(spark, str(tmp_path)).where("path = 'dump-1.txt'").count() == 2
