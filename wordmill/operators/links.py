"""Following links from word to word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.sources.tables import save_and_reload


def last_links(links: DataFrame, folder: str) -> DataFrame:
    """``(word, root)``: where the chain of ``(word, next)`` that starts at each word ends.

    Words have one link each, and links form no circle. Every step doubles the length that is
    covered and is written below ``folder``.
    """
    roots = save_and_reload(links.select("word", F.col("next").alias("root")), f"{folder}/roots-0")
    for step in range(1, 64):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        moved = save_and_reload(moved, f"{folder}/roots-{step}")
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            break
    return roots
