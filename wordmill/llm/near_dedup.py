"""Group near-duplicate documents by the weighted Jaccard similarity of their shingles.

A document is a set of five-word shingles with TF-IDF weights. Improved consistent
weighted sampling (Ioffe, 2010) draws one shingle per document and sample so that
two documents draw the same with probability equal to their weighted Jaccard
similarity. Samples are joined into bands, documents that agree in a band are
candidates, and the exact similarity decides.

Steps, each with its own guard against very large groups:

1. Count, over all documents, in how many of them each shingle occurs. Shingles
   are counted in 2**20 buckets, and only buckets that hold a thousandth of the
   documents matter, so the table sent to executors is bounded at any size.
2. Documents with the same words form one class at once, by a key of their words.
   Only the first of each class goes on.
3. In each band bucket every class is compared with one hub, the member that shares
   buckets with most others. It is closest to what a family of copies has in common, so
   large groups are joined with one comparison per member and band.
4. What a bucket still holds of other components is compared with all its members,
   in blocks of bounded size, so no candidate pair is left out.
5. Connected components of the links are the groups.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.chunks import parts
from wordmill.llm.graph import components
from wordmill.llm.words import mix, shingle_hashes, word_hashes
from wordmill.operators.joins import join_counted
from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

BUCKET_BITS = 20
COMMON_SHARE = 1e-3
BANDS, ROWS = 12, 3
BLOCK = 128
# Members that one copy of a hub's text is joined to.
HUB_MEMBERS = 512
_SLICE = 1 << 16


def _quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Values of a Gamma(2, 1) variable at 65,536 even quantiles, and their logarithms."""
    p = (np.arange(1 << 16) + 0.5) / (1 << 16)
    x = np.full(1 << 16, 2.0)
    for _ in range(60):  # Newton steps on 1 - (1 + x) exp(-x) = p, kept positive
        x = np.maximum(x - (1 - (1 + x) * np.exp(-x) - p) / (x * np.exp(-x)), x / 4)
    return x.astype(np.float32), np.log(x).astype(np.float32)


class Weights:
    """TF-IDF weights of shingles, given the document counts of common buckets.

    A shingle's weight is ``1 + ln(tf)`` times an inverse document frequency that
    falls from 1 for shingles in at most a thousandth of the documents to 2/3 for
    shingles in all of them. The range is narrow so that a family of copies that
    fills much of the corpus still counts as copies.
    """

    def __init__(self, common: dict[int, int], documents: int):
        self.idf = np.ones(1 << BUCKET_BITS, np.float32)
        for bucket, count in common.items():
            share = min(1.0, max(COMMON_SHARE, count / max(documents, 1)))
            self.idf[bucket] = (2 + math.log(share) / math.log(COMMON_SHARE)) / 3

    def profiles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Distinct shingles in order, their weights, offsets by text, and each text's word key."""
        words, word_offsets = word_hashes(texts)
        keys = [
            hashlib.md5(words[a:b].tobytes()).digest()
            for a, b in zip(word_offsets[:-1], word_offsets[1:])
        ]
        shingles, offsets = shingle_hashes(words, word_offsets)
        distinct, counts, sizes = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            own, n = np.unique(shingles[a:b], return_counts=True)
            distinct.append(own)
            counts.append(n)
            sizes.append(len(own))
        if not distinct:
            return np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros(1, np.int64), keys
        shingles, tf = np.concatenate(distinct), np.concatenate(counts)
        weights = (1 + np.log(tf)).astype(np.float32) * self.idf[_bucket(shingles)]
        return shingles, weights, np.concatenate([[0], np.cumsum(sizes)]), keys


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def similarity(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Weighted Jaccard similarity of two profiles with ascending shingles."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    same = b[at] == a if len(b) else np.zeros(len(a), bool)
    shared = float(np.minimum(wa[same], wb[at[same]]).sum(dtype=np.float64))
    total = float(wa.sum(dtype=np.float64) + wb.sum(dtype=np.float64)) - shared
    return shared / total if total else 0.0


def similarities(own: tuple, others: tuple) -> np.ndarray:
    """Weighted Jaccard similarity of each text of one side with each of the other.

    Both sides are given as by :meth:`Weights.profiles`.
    """
    s, w, o, _ = own
    t, v, p, _ = others
    n, m = len(o) - 1, len(p) - 1
    sums_own, sums_others = (
        np.bincount(np.repeat(np.arange(len(x) - 1), np.diff(x)), y, len(x) - 1) for x, y in ((o, w), (p, v))
    )
    order = np.argsort(t, kind="stable")
    t, v, owner = t[order], v[order], np.repeat(np.arange(m), np.diff(p))[order]
    shared = np.zeros((n, m))
    for i in range(n):
        a, wa = s[o[i] : o[i + 1]], w[o[i] : o[i + 1]]
        low = np.searchsorted(t, a, "left")
        times = np.searchsorted(t, a, "right") - low
        at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        shared[i] = np.bincount(owner[at], np.minimum(np.repeat(wa, times), v[at]), m)
    total = sums_own[:, None] + sums_others[None, :] - shared
    return np.divide(shared, total, out=np.zeros((n, m)), where=total > 0)


class Sampler:
    """Improved consistent weighted sampling, with its random numbers read from tables."""

    def __init__(self) -> None:
        self.gamma, self.log_gamma = _quantiles()

    def bands(self, shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A key per text and band; texts without shingles get zeros."""
        texts = len(offsets) - 1
        keys = np.zeros((texts, BANDS), np.uint64)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return keys
        logs = np.log(weights)
        scores = np.empty(len(shingles), np.float32)
        steps = np.empty(len(shingles), np.int32)
        for sample in range(BANDS * ROWS):
            seed = np.uint64((2 * sample + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
            for a in range(0, len(shingles), _SLICE):
                part = slice(a, a + _SLICE)
                h = (shingles[part] ^ seed) * np.uint64(0xD6E8FEB86659FD93)
                h ^= h >> np.uint64(32)
                r = self.gamma[(h & np.uint64(0xFFFF)).astype(np.int64)]
                log_c = self.log_gamma[((h >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64)]
                beta = ((h >> np.uint64(40)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
                t = np.floor(logs[part] / r + beta)
                steps[part] = t
                scores[part] = log_c - r * (t - beta + 1)
            least = np.minimum.reduceat(scores, offsets[:-1][full])
            is_least = np.flatnonzero(scores == np.repeat(least, np.diff(offsets)[full]))
            chosen = is_least[np.searchsorted(is_least, offsets[:-1][full])]
            drawn = mix(shingles[chosen] + steps[chosen].astype(np.uint64))
            band = keys[:, sample // ROWS]
            band[full] = mix(band[full] * np.uint64(31) + drawn)
        return keys


def common_buckets(documents: DataFrame) -> tuple[dict[int, int], int]:
    """Buckets of shingles that at least a thousandth of the documents hold, and the documents.

    At most 1,000 times the mean number of shingles of a document can be that common.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << BUCKET_BITS, np.int64)
        rows = 0
        for batch in (part for whole in batches for part in parts(whole)):
            rows += batch.num_rows
            shingles, offsets = shingle_hashes(*word_hashes(batch.column("text")))
            buckets = _bucket(shingles)
            for a, b in zip(offsets[:-1], offsets[1:]):
                totals[np.unique(buckets[a:b])] += 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(totals[used], rows))], names=["bucket", "n"]
        )

    counts = documents.select("text").mapInArrow(count, "bucket long, n long")
    counts = save_and_reload(
        counts.groupBy("bucket").agg(F.sum("n").alias("n")),
        new_run_folder(documents.sparkSession, "shingle-buckets"),
    )
    total = counts.where("bucket = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where((F.col("bucket") >= 0) & (F.col("n") > max(1, COMMON_SHARE * total))).toPandas()
    return dict(zip(common.bucket.tolist(), common.n.tolist())), total


def _signatures(documents: DataFrame, shipped) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sampler = Weights(*shipped.value), Sampler()
        for batch in (part for whole in batches for part in parts(whole)):
            shingles, w, offsets, keys = weights.profiles(batch.column("text"))
            bands = sampler.bands(shingles, w, offsets).astype(np.int64)
            blank = np.diff(offsets) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([None if b else k for b, k in zip(blank, keys)], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(bands) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())
                    ),
                ],
                names=["id", "words", "bands"],
            )

    return documents.mapInArrow(sign, "id long, words binary, bands array<long>")


def _similar_pairs(pairs: DataFrame, texts: DataFrame, shipped, threshold: float, folder: str) -> DataFrame:
    """Of ``pairs (a, b)``, those whose texts are similar enough.

    ``b`` is a hub that may have very many partners: its text is copied for every
    HUB_MEMBERS of them, so that they spread over tasks.
    """
    sizes = save_and_reload(pairs.groupBy("b").agg(F.count("*").alias("n")), f"{folder}/hub-sizes")
    copies = F.ceil(F.col("n") / HUB_MEMBERS).cast("int")
    pairs = join_counted(pairs, sizes, "b").withColumn("copy", F.pmod(F.xxhash64("a"), copies).cast("int"))
    hubs = sizes.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    hubs = hubs.select("b", "text_b", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    full = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(hubs, ["b", "copy"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(*shipped.value)
        for batch in batches:
            for part in parts(batch, "text_a"):
                hubs = part.column("text_b").dictionary_encode()
                s, w, o, _ = weights.profiles(part.column("text_a"))
                hs, hw, ho, _ = weights.profiles(hubs.dictionary)
                near = [
                    similarity(s[o[i] : o[i + 1]], w[o[i] : o[i + 1]], hs[ho[j] : ho[j + 1]], hw[ho[j] : ho[j + 1]])
                    >= threshold
                    for i, j in enumerate(hubs.indices.to_pylist())
                ]
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return full.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def _block_links(members: DataFrame, texts: DataFrame, shipped, threshold: float) -> DataFrame:
    """Links between components that share a bucket, from all comparisons in blocks.

    ``members`` has (bucket, id, component, main, n, n_rest): the component of the bucket's hub,
    the bucket's size, and how many members are outside that component. Those are compared
    with all members.
    """
    blocks, sides = (F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n_rest", "n"))

    def spread_over(whole: F.Column, own: str, copied: F.Column, other: str, rows: DataFrame) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), whole).cast("int").alias(own)
        return rows.select("bucket", "id", "component", own_block, F.explode(F.sequence(F.lit(0), copied - 1)).alias(other))

    rest = spread_over(blocks, "block", sides, "other", members.where("component <> main"))
    every = spread_over(sides, "other", blocks, "block", members)
    rows = rest.withColumn("rest", F.lit(True)).unionByName(every.withColumn("rest", F.lit(False))).join(texts, "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        weights = Weights(*shipped.value)
        own, others = group[group.rest], group[~group.rest]
        near = similarities(
            weights.profiles(pa.array(own.text, pa.string())), weights.profiles(pa.array(others.text, pa.string()))
        )
        components = own.component.to_numpy(), others.component.to_numpy()
        joined = {int(c): int(c) for c in group.component.unique()}

        def root(c: int) -> int:
            while joined[c] != c:
                c = joined[c]
            return c

        found = []
        similar = (near >= threshold) & (components[0][:, None] != components[1][None, :])
        for i, j in np.argwhere(similar).tolist():
            a, b = root(int(components[0][i])), root(int(components[1][j]))
            if a != b:
                joined[a] = b
                found.append((own.id.iloc[i], others.id.iloc[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.groupBy("bucket", "block", "other").applyInPandas(compare, "a long, b long")


def group_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document with its group: ``(doc_id, group_id, kept)``.

    ``group_id`` is the smallest id among the documents that are linked, directly or
    through others, by a weighted Jaccard similarity of at least ``threshold``.
    ``kept`` marks the one document of each group that stays, the one with that id.
    Two documents of similarity ``s`` become candidates with probability
    ``1 - (1 - s**3)**12``: 0.9998 at 0.8.

    Texts that are null, empty or without any letter or digit are similar to nothing
    and are kept. Rows with a null id get a null group and are kept. Repeated rows of
    one id share its group and its mark. Only the two named columns are read.
    """
    spark = documents.sparkSession
    source = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    common, total = common_buckets(source)
    shipped = spark.sparkContext.broadcast((common, total))
    folder = new_run_folder(spark, "near-duplicates")
    signed = save_and_reload(_signatures(source, shipped), f"{folder}/signatures")

    known = signed.where("id is not null and words is not null")
    classes = save_and_reload(
        known.groupBy("words").agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands")),
        f"{folder}/classes",
    )
    members = classes.select("id", F.posexplode("bands").alias("band", "key"))
    members = members.select(F.xxhash64("band", "key").alias("bucket"), "id")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = join_counted(members, save_and_reload(sizes, f"{folder}/bucket-sizes"), "bucket")
    members = save_and_reload(members, f"{folder}/shared-buckets")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    closest = F.max_by("id", F.struct("company", -F.col("id"))).alias("hub")
    hubs = members.join(company, "id").groupBy("bucket").agg(F.count("*").alias("n"), closest)
    members = join_counted(members.drop("n"), save_and_reload(hubs, f"{folder}/hubs"), "bucket")
    members = save_and_reload(members, f"{folder}/buckets")

    wanted = members.select("id").distinct()
    texts = save_and_reload(
        source.where("text is not null").join(wanted, "id").dropDuplicates(["id"]), f"{folder}/candidates"
    )
    pairs = members.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = save_and_reload(_similar_pairs(pairs, texts, shipped, threshold, folder), f"{folder}/hub-links")

    grouped = components(links)
    placed = members.join(grouped.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    mains = save_and_reload(
        placed.where("id = hub").select("bucket", F.col("component").alias("main"), "n"), f"{folder}/main-components"
    )
    placed = join_counted(placed.select("bucket", "id", "component"), mains, "bucket")
    placed = save_and_reload(placed, f"{folder}/placed")
    mixed = placed.where("component <> main").groupBy("bucket", "n").agg(F.count("*").alias("n_rest"))
    mixed = save_and_reload(mixed, f"{folder}/mixed-buckets")
    open_buckets = join_counted(placed.drop("n"), mixed, "bucket")
    more = save_and_reload(_block_links(open_buckets, texts, shipped, threshold), f"{folder}/block-links")

    groups = components(links.unionByName(more)).select(F.col("node").alias("id"), "component")
    by_words = classes.join(groups, "id", "left").select("words", F.coalesce("component", "id").alias("group_id"))
    result = signed.select("id", "words").join(by_words, "words", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("group_id", "id"))
    result = result.select("id", group.alias("group_id"))
    return result.select(
        F.col("id").alias("doc_id"), "group_id", (F.col("id").eqNullSafe(F.col("group_id"))).alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with one document of each group of near duplicates."""
    dropped = group_near_duplicates(documents, threshold, doc_id, text).where("not kept")
    return documents.join(dropped.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti")
