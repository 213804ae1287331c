"""From rows of text to one row per word occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions import fold, has_letter, words


def tokenize(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    folded: bool = False,
    lowercase: bool = True,
) -> DataFrame:
    """``(keys..., pos, word)``: the words of ``text_col`` in text order, ``pos`` from 0.

    The text is folded first unless ``folded`` says it already is; ``lowercase=False`` keeps
    its letter case. Null or empty
    text yields no rows. Repeated rows each yield their words.
    """
    text = F.col(text_col) if folded else fold(text_col, lowercase)
    return df.select(*keys, F.posexplode(words(text)).alias("pos", "word"))


def fields(posts: DataFrame, keys: Sequence[str] = ("post_id",)) -> DataFrame:
    """``(keys..., field, text)``: title and body of each post as two rows."""
    both = F.array(
        F.struct(F.lit("title").alias("field"), F.col("title").alias("text")),
        F.struct(F.lit("body").alias("field"), F.col("body").alias("text")),
    )
    return posts.select(*keys, F.inline(both))


def post_tokens(posts: DataFrame, keys: Sequence[str] = ("post_id",)) -> DataFrame:
    """``(keys..., field, pos, word)``: folded words of title and body, each field on its own."""
    return tokenize(fields(posts, keys), "text", keys=[*keys, "field"])


def drop_noise(
    pieces: DataFrame, min_length: int = 2, col: str = "word", drop_numbers: bool = True
) -> DataFrame:
    """Keep words of at least ``min_length`` characters; drop those without a letter, unless told not to."""
    long_enough = pieces.where(F.length(col) >= min_length)
    return long_enough.where(has_letter(col)) if drop_numbers else long_enough
