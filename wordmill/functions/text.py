"""Column expressions for cleaning and splitting mixed Chinese / Latin text.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the JVM and can be
used in ``select``, ``where`` or ``groupBy`` like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folding rule: the full-width forms U+FF01..U+FF5E map to the ASCII characters
# 0xFEE0 below them ("!" .. "~"), the ideographic space U+3000 to a space and the
# right single quotation mark U+2019 to an apostrophe.
_FOLD_FROM = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　’"
_FOLD_TO = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " '"

# White space removed from the ends of list entries and tags.
EDGE_SPACE = " \t\r\n"

# A word: a run of Han characters cut into pieces of at most 64 (the cap keeps
# segmentation cost linear in pathological unbroken runs); a run of other
# letters, where single apostrophes between letters join them; or a run of
# ASCII digits. Everything else only separates words.
HAN_RUN_CAP = 64
_OTHER_LETTER = r"[\p{L}&&[^\p{IsHan}]]"
TOKEN_PATTERN = (
    r"\p{IsHan}{1," + str(HAN_RUN_CAP) + r"}"
    + "|" + _OTHER_LETTER + "+(?:'" + _OTHER_LETTER + "+)*"
    + "|[0-9]+"
)
# A maximal Han run, without the cap (for profiling run lengths).
HAN_RUN_PATTERN = r"\p{IsHan}+"

# Markup removal, applied in this order, each match replaced by one space:
# script/style blocks and comments, tags, URLs, then character entities.
MARKUP_PATTERNS = (
    r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->",
    r"</?[A-Za-z!][^>]*>",
    r"(?i)(?:https?://|www\.)[!-~]+",
    r"&#?[A-Za-z0-9]+;",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str, lowercase: bool = True) -> Column:
    """Fold full-width ASCII forms, U+3000 and U+2019 to ASCII, then lowercase unless told not to.

    Nothing else changes: no trimming, and null stays null. Idempotent.
    """
    folded = F.translate(_col(c), _FOLD_FROM, _FOLD_TO)
    return F.lower(folded) if lowercase else folded


def clean_entry(c: Column | str, lowercase: bool = True) -> Column:
    """Fold a list entry and trim surrounding spaces, tabs, CRs and LFs."""
    return F.trim(fold(c, lowercase), F.lit(EDGE_SPACE))


def strip_markup(c: Column | str) -> Column:
    """Replace script/style blocks, comments, tags, URLs and entities with a space."""
    out = _col(c)
    for pattern in MARKUP_PATTERNS:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(" "))
    return out


def words(c: Column | str) -> Column:
    """The words of a text, in order, as ``array<string>`` (empty for "", null for null)."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def han_runs(c: Column | str) -> Column:
    """Maximal Han runs of a text, uncut."""
    return F.regexp_extract_all(_col(c), F.lit(HAN_RUN_PATTERN), 0)


def is_han(c: Column | str) -> Column:
    """True for a word made of Han characters (words never mix scripts)."""
    return _col(c).rlike(r"^\p{IsHan}")


def has_letter(c: Column | str) -> Column:
    """True when the text holds at least one Unicode letter, Han included."""
    return _col(c).rlike(r"\p{L}")


def word_class(c: Column | str) -> Column:
    """'han', 'digit' or 'letter' for a word produced by :func:`words`."""
    w = _col(c)
    return (
        F.when(is_han(w), F.lit("han"))
        .when(w.rlike(r"^[0-9]"), F.lit("digit"))
        .otherwise(F.lit("letter"))
    )


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    )


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")
