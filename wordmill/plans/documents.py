"""Word counts of the shared ``documents`` and ``pages`` tables (no segmentation).

These tables hold Latin-script prose; Han runs, where present, count whole in
pieces of 64. A fixed English stop list stands in for the forum's stop lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions import fold, is_han, strip_markup
from wordmill.operators.counts import count_words
from wordmill.operators.segment import match_entries
from wordmill.operators.tokens import tokenize
from wordmill.session import spread
from wordmill.sources.tables import read_table

# The fixed English stop list used for the shared tables.
ENGLISH_STOP = ("the", "of", "and", "to", "is", "with", "for", "by", "on", "as")


def _without_english_stop(tokens: DataFrame) -> DataFrame:
    return tokens.where(~F.col("word").isin(*ENGLISH_STOP))


def count_words_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, n)`` over every ``documents`` row: folded, tokenized, English stop words dropped."""
    docs = spread(read_table(spark, tables, "documents").select("text"))
    return count_words(_without_english_stop(tokenize(docs, "text")))


def count_words_by_lang_documents(spark: SparkSession, tables: str) -> DataFrame:
    """``(lang, word, n)``: the same counts per language (null ``lang`` is one group)."""
    docs = spread(read_table(spark, tables, "documents").select("lang", "text"))
    return count_words(_without_english_stop(tokenize(docs, "text", keys=["lang"])), keys=["lang"])


def count_words_in_shared_pages(spark: SparkSession, tables: str) -> DataFrame:
    """``(word, n)`` of the visible text of every ``pages`` row, English stop words dropped."""
    pages = spread(read_table(spark, tables, "pages").select("html"))
    text = pages.select(fold(strip_markup("html")).alias("text"))
    return count_words(_without_english_stop(tokenize(text, "text", folded=True)))


def count_segmented_han_words(texts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: Han words of ``texts`` (other words ignored) cut against ``lexicon``.

    ``texts`` is used as given (no folding); each Han run piece of at most 64
    characters is cut by forward maximum matching against the ``word`` column
    of ``lexicon``, with no stop list.
    """
    tokens = tokenize(spread(texts.select(text_col)), text_col, folded=True)
    return count_words(tokens.where(is_han("word")), entries=match_entries(lexicon))
