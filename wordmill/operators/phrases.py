"""Count every mention of a large list of phrases in one pass over the texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions import is_han, words

# Phrases that one automaton holds. Longer lists are split, and each part reads the texts once.
AUTOMATON_PHRASES = 1_000_000


def _inside_words(text: str, tokens: list[str]) -> bytearray:
    """For each place between two characters, whether it lies inside one of the words, given in order."""
    inside, at = bytearray(len(text) + 1), 0
    for token in tokens:
        at = text.index(token, at)
        inside[at + 1 : at + len(token)] = b"\1" * (len(token) - 1)
        at += len(token)
    return inside


def count_phrases(documents: DataFrame, columns: Sequence[str], phrases: DataFrame) -> DataFrame:
    """``(phrase, n, n_docs)``: mentions of each phrase in the folded text ``columns``, and rows with one.

    ``phrases`` is a stored table with distinct, non-empty values in ``phrase``. A mention is the same
    characters in one column; mentions that overlap or lie in one another all count. One that
    starts or ends inside a word of other letters than Han, or inside a number, doesn't: ``cat`` is
    not found in ``category``. Phrases without a mention are listed with 0.

    All phrases are looked for at once by an Aho-Corasick automaton, and each task adds up
    its own mentions, so a phrase in every text costs one row per task.
    """
    whole_words = [F.filter(words(c), lambda word: ~is_han(word)).alias(f"{c}_words") for c in columns]
    texts = documents.select(*columns, *whole_words)
    parts = max(1, math.ceil(phrases.count() / AUTOMATON_PHRASES))
    found = None
    for part in range(parts):
        own = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(parts)) == part)
        shipped = documents.sparkSession.sparkContext.broadcast([r.phrase for r in own.toLocalIterator()])

        def search(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for phrase in shipped.value:
                automaton.add_word(phrase, phrase)
            automaton.make_automaton()
            mentions: Counter[str] = Counter()
            docs: Counter[str] = Counter()
            for row in (row for batch in batches if shipped.value for row in batch.to_pylist()):
                seen: Counter[str] = Counter()
                for column in columns:
                    text = row[column] or ""
                    inside = _inside_words(text, row[f"{column}_words"] or [])
                    for last, phrase in automaton.iter(text):
                        seen[phrase] += not (inside[last + 1] or inside[last + 1 - len(phrase)])
                mentions.update(seen)
                docs.update(phrase for phrase, n in seen.items() if n)
            columns_out = [pa.array(mentions, pa.string()), pa.array(mentions.values(), pa.int64())]
            columns_out.append(pa.array([docs[phrase] for phrase in mentions], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns_out, names=["phrase", "n", "n_docs"])

        own_found = texts.mapInArrow(search, "phrase string, n long, n_docs long")
        found = own_found if found is None else found.unionByName(own_found)
    counts = found.groupBy("phrase").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    zero = F.lit(0).cast("long")
    return phrases.select("phrase").join(counts, "phrase", "left").select(
        "phrase", F.coalesce("n", zero).alias("n"), F.coalesce("n_docs", zero).alias("n_docs")
    )
