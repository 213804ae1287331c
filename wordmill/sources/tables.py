"""Reading the forum tables and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "csv", "json")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_counts(df: DataFrame, path: str, format: str = "parquet", mode: str = "error") -> None:
    """Save a table as Parquet, CSV (with a header row) or JSON lines.

    ``mode="error"`` refuses to overwrite an existing folder.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    writer = df.write.mode(mode).format(format)
    if format == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def read_counts(spark: SparkSession, path: str, schema: str, format: str = "parquet") -> DataFrame:
    """Read a folder written by :func:`write_counts` back with an explicit schema."""
    reader = spark.read.format(format).schema(schema)
    if format == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps and retries after a lost
    executor start from the written files instead of recomputing the plan.
    """
    write_counts(df, path, "parquet", "error")
    return df.sparkSession.read.parquet(path)
