"""Idempotent sinks for running tables written from ``foreachBatch``.

A running table is a folder of Parquet partitions, one per micro-batch
(``batch_id=N``), each holding the rows that batch changed. A batch replayed
after a failure overwrites its own partition, so it is never applied twice.
The current table is the latest row of each key across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_changes(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store the rows changed by micro-batch ``batch_id`` (replays overwrite them)."""
    batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_current(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per ``keys`` over all batches of a running table."""
    changes = spark.read.parquet(table)
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    first = changes.withColumn("__rn", F.row_number().over(latest)).where(F.col("__rn") == 1)
    return first.drop("__rn", "batch_id")


def read_totals(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """``(keys..., n)``: the sum of ``n`` per ``keys`` over all batches of a running table."""
    return spark.read.parquet(table).groupBy(*keys).agg(F.sum("n").alias("n"))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpointed) unless set otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(
            key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
