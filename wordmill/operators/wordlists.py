"""Stop lists, allow lists and the segmentation lexicon as DataFrames.

User-kept word lists are dirty: repeated lines, padding, case and width
variants, blank lines and punctuation entries. Every list goes through the same
cleaning as the text it is matched against (:func:`wordmill.functions.fold`)
and is compared by exact string equality, so regex metacharacters are plain
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions import clean_entry
from wordmill.operators.joins import bounded


def clean_words(df: DataFrame, col: str = "entry", out: str = "word", lowercase: bool = True) -> DataFrame:
    """Fold and trim ``col`` into ``out`` and drop entries that end up empty."""
    cleaned = df.withColumn(out, clean_entry(col, lowercase))
    return cleaned.where(F.col(out).isNotNull() & (F.length(out) > 0))


def merge_stopwords(*lists: DataFrame, allow: DataFrame | None = None) -> DataFrame:
    """Distinct union of cleaned stop lists (column ``word``) minus an allow list."""
    if not lists:
        raise ValueError("merge_stopwords needs at least one list")
    merged = lists[0].select("word")
    for other in lists[1:]:
        merged = merged.unionByName(other.select("word"))
    merged = merged.distinct()
    if allow is not None:
        merged = merged.join(bounded(allow.select("word").distinct()), "word", "left_anti")
    return merged


def stop_set(stop_entries: DataFrame) -> DataFrame:
    """The effective stop set from a ``(list_name, kind, line_no, entry, ...)`` table.

    Entries of kind ``stop`` from all lists, cleaned and merged, minus the
    cleaned entries of kind ``allow``. One row per word.
    """
    cleaned = clean_words(stop_entries.select("kind", "entry"))
    stops = cleaned.where(F.col("kind") == "stop").select("word")
    allow = cleaned.where(F.col("kind") == "allow").select("word")
    return merge_stopwords(stops, allow=allow)


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct cleaned lexicon words with their length and first ``added_at``."""
    cleaned = clean_words(lexicon.select("word", "added_at"), col="word", out="word")
    return cleaned.groupBy("word").agg(
        F.length("word").cast("int").alias("n_chars"),
        F.min("added_at").alias("first_added"),
    )


def dictionary(*word_lists: DataFrame) -> DataFrame:
    """Union of word lists (column ``word``), distinct: the segmentation dictionary."""
    out = word_lists[0].select("word")
    for other in word_lists[1:]:
        out = out.unionByName(other.select("word"))
    return out.distinct()
