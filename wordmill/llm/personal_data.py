"""Find and redact personal data in text.

Regular expressions propose spans, checksums confirm them (Luhn for card numbers,
mod 97 for bank accounts), and words nearby raise the score of weak forms such as
a phone number without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructType

# In the order in which spans with the same start are listed. The first four are
# reported wherever they are well-formed; the others need a score of MIN_SCORE.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "national_id")
ALWAYS = KINDS[:4]
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

SPANS = ArrayType(
    StructType()
    .add("kind", StringType())
    .add("start", IntegerType())
    .add("end", IntegerType())
    .add("score", FloatType())
)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DIGIT = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its start only, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

_BASE_SCORE = {
    "email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "national_id": 0.3,
}
# Words that make a kind likelier when they stand just before or after a span.
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
    "local_phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|cell|fax|whatsapp)\b"),
    "national_id": re.compile(r"(?i)\b(?:ssn|social security|tax id|national id)\b"),
}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for the others (Luhn checksum)."""
    doubled = "0246813579"
    total = sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, ``@`` and a dotted domain, found from the ``@`` outwards."""
    done = 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        # No local part reaches back over an "@".
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if 15 <= len(account) <= 34 and passes_mod97(account):
            yield "iban", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()
    for m in _NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in a text, by start, then kind.

    Positions count code points, and ``end`` is exclusive. Spans of the first four
    kinds may overlap one another; the other kinds never overlap any span.
    """
    if not text:
        return []
    kept: list[tuple[str, int, int, float]] = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
        score = min(1.0, _BASE_SCORE[kind] + 0.3 * bool(_CONTEXT[kind].search(near)))
        if kind in ALWAYS or (
            score >= MIN_SCORE and not any(start < e and s < end for _, s, e, _ in kept)
        ):
            kept.append((kind, start, end, score))
    return sorted(kept, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS)
def personal_spans(text: pd.Series) -> pd.Series:
    """Column of the personal data in a text column; empty for null texts."""
    return text.map(find_spans)


@F.pandas_udf(StringType())
def redacted(text: pd.Series) -> pd.Series:
    """A text column with each span of personal data replaced by ``<KIND>``."""

    def redact(value: str | None) -> str | None:
        if not value:
            return value
        parts, done = [], 0
        for kind, start, end, _ in find_spans(value):
            if start >= done:
                parts += [value[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    return text.map(redact)


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row: what personal data its whole text holds, and where.

    ``spans`` is an array of (kind, start, end, score), empty for null and empty texts.
    Repeated rows give repeated results; rows with a null id are kept.
    """
    return documents.select(F.col(doc_id).alias("doc_id"), personal_spans(F.col(text)).alias("spans"))


def redact_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with personal data in the text column replaced by its kind, as ``<EMAIL>``.

    Overlapping spans are replaced together, under the name of the first. All rows and
    other columns stay as they are; null texts stay null.
    """
    return documents.withColumn(text, redacted(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
