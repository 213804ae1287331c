"""Text files dumped by the crawler: whole files, their lines, and their shape.

The dump folders also hold partial writes (``*.txt.tmp``), notes and local stop
lists, so readers select files by name pattern. Paths are reported relative to
the root folder the reader was given.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_GLOB = "dump-*.txt"
# The same pattern as a regular expression over a file name.
DUMP_NAME_RE = r"^dump-[^/]*\.txt$"

# U+FEFF, the byte-order mark some writers put at the start of a file.
_BOM = "\ufeff"
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _relative(path_col: Column, root: str) -> Column:
    """The part of a file URI below ``root`` (scheme and authority ignored on both)."""
    bare_root = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    bare = F.regexp_replace(path_col, _SCHEME, "")
    return F.when(
        bare.startswith(bare_root), F.substring(bare, len(bare_root) + 1, 1 << 30)
    ).otherwise(bare)


def _empty_files(spark: SparkSession, root: str, glob: str | None) -> list[str]:
    """Relative paths of the zero-length files below ``root`` matching ``glob``.

    Spark's file sources skip empty files, so they are taken from a listing
    of the tree (file metadata only, as Spark's own file index does).
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = re.sub(_SCHEME, "", fs.makeQualified(base).toString()).rstrip("/") + "/"
    found = []
    listing = fs.listFiles(base, True)
    while listing.hasNext():
        status = listing.next()
        name = status.getPath().getName()
        if status.getLen() == 0 and (glob is None or fnmatch.fnmatchcase(name, glob)):
            bare = re.sub(_SCHEME, "", status.getPath().toString())
            found.append(bare[len(prefix):] if bare.startswith(prefix) else bare)
    return found


def _binary_files(spark: SparkSession, root: str, glob: str | None) -> DataFrame:
    """``(path, content, length)`` of every file below ``root`` matching ``glob``, empty ones too."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root).select(
        _relative(F.col("path"), root).alias("path"), "content", F.col("length").cast("bigint")
    )
    empty = _empty_files(spark, root, glob)
    if not empty:
        return files
    blanks = spark.createDataFrame([(p, bytearray(), 0) for p in empty], "path string, content binary, length bigint")
    return files.unionByName(blanks)


def read_files_whole(spark: SparkSession, root: str, glob: str | None = DUMP_GLOB) -> DataFrame:
    """``(path, text)``: one row per file below ``root`` whose name matches ``glob``.

    The text is the file decoded as UTF-8 with nothing removed: byte-order
    mark, CRs and the final newline stay. Bytes that are not UTF-8 become U+FFFD.
    Empty files give an empty text.
    """
    files = _binary_files(spark, root, glob)
    return files.select("path", _decoded("content").alias("text"))


def _decoded(content: str) -> Column:
    return F.make_valid_utf8(F.col(content).cast("string"))


def read_mixed_files(spark: SparkSession, root: str, glob: str | None = DUMP_GLOB) -> DataFrame:
    """``(path, text)`` as in :func:`read_files_whole`, for files in UTF-8 or GB18030.

    A file's encoding is judged from its bytes: if they are all valid UTF-8 it is UTF-8, else
    GB18030. Spark can't decode the latter, so only those files pass through Python.
    """

    @F.pandas_udf("string")
    def decode(contents):
        return contents.map(lambda content: content.decode("gb18030", "replace"), na_action="ignore")

    as_utf8 = F.col("content").cast("string")
    other = decode(F.when(~F.is_valid_utf8(as_utf8), F.col("content")))
    files = _binary_files(spark, root, glob)
    return files.select("path", F.coalesce(other, as_utf8).alias("text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(path, line)`` of every text file at or below ``path``, whatever its name.

    Large files are read in splits. Lines end at LF; a CR before it stays at the line's
    end, and a byte-order mark at a line's start is dropped.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return lines.select(
        _relative(F.col("_metadata.file_path"), path).alias("path"),
        F.regexp_replace(F.make_valid_utf8("value"), "^" + _BOM, "").alias("line"),
    )


def line_array(text: Column) -> Column:
    """Lines of a file's text: BOM dropped, CR LF read as LF, no line after a final LF.

    An empty file has no lines (an empty array); a file holding only a newline
    has one empty line.
    """
    body = F.regexp_replace(F.regexp_replace(text, "^" + _BOM, ""), "\r\n", "\n")
    without_last = F.when(body.endswith("\n"), F.substring(body, F.lit(1), F.length(body) - 1)).otherwise(body)
    return F.when(F.length(body) == 0, F.array().cast("array<string>")).otherwise(
        F.split(without_last, "\n", -1)
    )


def dump_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` from ``(path, text)``; ``line_no`` counts from 1."""
    exploded = files.select("path", F.posexplode(line_array(F.col("text"))).alias("i", "line"))
    return exploded.select("path", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def load_lines(spark: SparkSession, root: str, glob: str = DUMP_GLOB) -> DataFrame:
    """``(path, line_no, line)`` of the dump files below ``root``."""
    return dump_lines(read_files_whole(spark, root, glob))


def audit_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``, dump or not: name class, encoding marks, line shape."""
    raw = _binary_files(spark, root, None)
    text = _decoded("content")
    lines = line_array(text)
    name = F.substring_index(F.col("path"), "/", -1)
    return raw.select(
        "path",
        name.rlike(DUMP_NAME_RE).alias("is_dump"),
        F.col("length").cast("bigint").alias("n_bytes"),
        (F.hex(F.substring("content", 1, 3)) == "EFBBBF").alias("has_bom"),
        (F.instr(text, "\r\n") > 0).alias("has_crlf"),
        text.endswith("\n").alias("final_newline"),
        F.size(lines).cast("int").alias("n_lines"),
        F.coalesce(F.array_max(F.transform(lines, lambda x: F.length(x))), F.lit(0))
        .cast("int")
        .alias("max_line_chars"),
    )
