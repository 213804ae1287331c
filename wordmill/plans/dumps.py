"""The original job: count words of text files dumped by the crawler.

``dumps`` is the root folder of the dump tree; ``tables`` the folder holding
the ``lexicon`` and ``stop_entries`` tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import clean_entry
from wordmill.operators.counts import count_words, top_words_by
from wordmill.operators.joins import join_counted
from wordmill.operators.tokens import tokenize
from wordmill.plans.forum import Forum
from wordmill.session import new_run_folder, spread
from wordmill.sources.dumps import audit_files, dump_lines, line_array, load_lines, read_files_whole, read_mixed_files
from wordmill.sources.tables import save_and_reload


def load_dump_lines(spark: SparkSession, dumps: str, out: str | None = None) -> DataFrame:
    """The lines table ``(path, line_no, line)`` of every dump file, written and read back."""
    folder = out or new_run_folder(spark, "dumps")
    return save_and_reload(load_lines(spark, dumps), f"{folder}/dump_lines")


def read_dump_files_whole(spark: SparkSession, dumps: str) -> DataFrame:
    """``(path, text)``: each dump file's content, byte for byte."""
    return read_files_whole(spark, dumps)


def audit_dump_files(spark: SparkSession, dumps: str) -> DataFrame:
    """Shape report of every file in the dump tree (dumps or not)."""
    return audit_files(spark, dumps)


def _line_tokens(spark: SparkSession, dumps: str, keys: tuple[str, ...], mixed: bool = False) -> DataFrame:
    lines = spread(dump_lines(read_mixed_files(spark, dumps)) if mixed else load_lines(spark, dumps))
    return tokenize(lines, "line", keys=list(keys)).drop("pos")


def count_words_in_dump_files(
    spark: SparkSession, dumps: str, tables: str, out: str | None = None, mixed: bool = False
) -> DataFrame:
    """``(word, n)`` over all lines of all dump files, segmented, stop words out; written.

    ``mixed`` accepts files in GB18030, the older Chinese encoding, beside those in UTF-8.
    """
    forum = Forum(spark, tables, out)
    counts = count_words(_line_tokens(spark, dumps, (), mixed), entries=forum.entries, stop=forum.stop)
    return forum.save(counts, "dump_word_counts")


def file_word_counts(
    spark: SparkSession, dumps: str, tables: str, out: str | None = None, k: int = 10
) -> DataFrame:
    """``(path, rank, word, n)``: the ``k`` most frequent kept words of each dump file."""
    forum = Forum(spark, tables, out)
    counts = count_words(
        _line_tokens(spark, dumps, ("path",)), ("path",), entries=forum.entries, stop=forum.stop
    )
    return top_words_by(counts, ["path"], k)


def clean_dump_lines(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``(source, path, lines)``: the cleaned, non-empty lines of every dump file.

    ``folders`` maps a name for each dump tree to its root folder. Files without any
    such line have an empty array.
    """
    lines = F.filter(F.transform(line_array(F.col("text")), lambda line: clean_entry(line)), lambda line: line != "")
    trees = [
        read_files_whole(spark, root).select(F.lit(source).alias("source"), "path", lines.alias("lines"))
        for source, root in folders.items()
    ]
    return reduce(DataFrame.unionByName, trees)


def dump_line_dedup_report(spark: SparkSession, folders: dict[str, str], out: str | None = None) -> DataFrame:
    """``(source, path, n_lines, n_distinct, n_repeats, n_elsewhere)`` of every dump file.

    Repeated lines inflate word counts. Lines are the same if they are equal once folded
    and trimmed. ``n_repeats`` counts repeats within a file, and ``n_elsewhere`` those of its
    different lines that another dump file of any tree holds too.

    Lines that stand in one file only are told apart by a hash, so that only lines which may
    be shared are moved and compared as text. A line that every file holds is counted in
    each task first and joined back without a shuffle.
    """
    out = out or new_run_folder(spark, "dump-lines")
    files = clean_dump_lines(spark, folders).select(
        "source", "path", F.size("lines").cast("long").alias("n_lines"), F.array_distinct("lines").alias("lines")
    )
    files = save_and_reload(files, f"{out}/files")
    lines = files.select("source", "path", F.explode("lines").alias("line")).withColumn("key", F.xxhash64("line"))
    for key in ("key", "line"):
        counts = lines.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
        shared = join_counted(lines, save_and_reload(counts, f"{out}/shared_{key}s"), key)
        lines = save_and_reload(shared.select("source", "path", "line", "key"), f"{out}/lines_by_{key}")
    elsewhere = lines.groupBy("source", "path").agg(F.count("*").alias("n_elsewhere"))
    n_distinct = F.size("lines").cast("long")
    return files.join(elsewhere, ["source", "path"], "left").select(
        "source",
        "path",
        "n_lines",
        n_distinct.alias("n_distinct"),
        (F.col("n_lines") - n_distinct).alias("n_repeats"),
        F.coalesce("n_elsewhere", F.lit(0)).cast("long").alias("n_elsewhere"),
    )
