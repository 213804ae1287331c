"""The operators applied to a folder of tables, as functions of (spark, folder).

Each reads ``{folder}/{table}.parquet`` and returns a DataFrame. Vocabulary files are
looked up in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import byte_pairs, decontaminate, main_text, near_dedup, personal_data, pieces, token_files
from wordmill.llm import toxicity, url_filter, vector_dedup
from wordmill.session import new_run_folder
from wordmill.sources.tables import read_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_SCORE = 0.3
# Ends each document in token files.
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, and where it stands.

    ``base_sha256`` is the digest of the spans of the four counted kinds, ``spans`` lists all.
    """
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.ALWAYS
    ]
    digest = F.sha2(personal_data.span_list(base), 256)
    return found.select(
        "doc_id", *counts, digest.alias("base_sha256"), personal_data.span_list(F.col("spans")).alias("spans")
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page, by URL_RULES and the templates they teach."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or within a fifth of its words in edits."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with the same label."""
    return vector_dedup.link_vectors(read_table(spark, folder, "embeddings"))


def labelled_documents(spark: SparkSession, folder: str, documents: DataFrame) -> DataFrame:
    """(text, toxic) of all documents; ``toxic`` is null unless toxicity may be learned from the label."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    labels = F.broadcast(toxicity.sample_labels(labels))
    return documents.select("doc_id", "text").join(labels, "doc_id", "left").select("text", "toxic")


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept back for tests of the toxicity score."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that aren't held out."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.ToxicityModel.fit(labelled_documents(spark, folder, documents))
    return model.score(documents).select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and their text, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.decode_ids(pieces.encode_texts(read_table(spark, folder, "documents"), model), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and return what is read back, with a checksum."""
    out = new_run_folder(spark, "token-files")
    index = token_files.write_token_files(
        read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), out, END_ID
    )
    return token_files.read_token_files(index).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def extract_article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    found = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.group_near_duplicates(read_table(spark, folder, "documents"))


def encode_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
