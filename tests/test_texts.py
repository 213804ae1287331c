"""Word counts of plain text folders with plain text word lists; all texts are invented."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordmill.plans import forum, texts

STOP = "的\n的 \n,\n\"\n#\n\nThe\nTHE\nisn’t\n  \n谢谢"
WORDS = "英语\n写作 \n英语\n研究生"


def test_folder_with_its_own_lists(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "stop.txt").write_text(STOP, encoding="utf-8")
    (tmp_path / "sub" / "words.txt").write_text(WORDS, encoding="utf-8")
    (tmp_path / "a.txt").write_bytes("\ufeff英语写作，谢谢\r\nThe essay isn’t the end\n".encode())
    (tmp_path / "sub" / "b.md").write_bytes("的研究生\nessay".encode() + b"\xff end")
    found = texts.count_words_in_text_folder(spark, str(tmp_path), "stop.txt", "sub/words.txt")
    assert {r.word: r.n for r in found.collect()} == {"英语": 1, "写作": 1, "研究生": 1, "essay": 2, "end": 2}


def test_stop_list_file(spark, tmp_path):
    (tmp_path / "stop.txt").write_text(STOP, encoding="utf-8")
    found = {r.word: r.n_lines for r in texts.load_stopwords(spark, str(tmp_path / "stop.txt")).collect()}
    assert found == {"的": 2, ",": 1, '"': 1, "#": 1, "the": 2, "isn't": 1, "谢谢": 1}


def test_frequencies_of_a_column(spark):
    df = spark.createDataFrame([("a", "<b>Essay</b> 12 x"), ("a", "essay"), ("b", None)], "k string, body string")
    found = texts.word_frequencies(df, "body", keys=["k"], markup=True, denoise=True)
    assert [tuple(r) for r in found.collect()] == [("a", "essay", 2)]


def test_a_changed_stop_list_takes_effect_in_the_same_session(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [("zh", "stop", 1, w) for w in ("one", "two")]
    schema = "list_name string, kind string, line_no int, entry string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/stop_entries.parquet")
    assert forum.prepare_stop_list(spark, folder).count() == 2
    spark.createDataFrame(rows[:1], schema).write.mode("overwrite").parquet(f"{folder}/stop_entries.parquet")
    out = str(tmp_path / "out")
    assert forum.prepare_stop_list(spark, folder, out).count() == 1
    assert spark.read.parquet(f"{out}/stop_set").where(F.col("word") == "one").count() == 1
