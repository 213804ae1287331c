"""Column-level building blocks: folding, markup removal, tokens and token classes."""

from wordmill.functions.text import (
    EDGE_SPACE,
    HAN_RUN_CAP,
    TOKEN_PATTERN,
    clean_entry,
    fold,
    han_runs,
    has_letter,
    is_han,
    strip_markup,
    utc_date,
    utc_month,
    word_class,
    words,
)

__all__ = [
    "EDGE_SPACE",
    "HAN_RUN_CAP",
    "TOKEN_PATTERN",
    "clean_entry",
    "fold",
    "han_runs",
    "has_letter",
    "is_han",
    "strip_markup",
    "utc_date",
    "utc_month",
    "word_class",
    "words",
]
