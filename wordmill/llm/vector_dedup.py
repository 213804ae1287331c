"""Link near-duplicate vectors and keep one of each group.

Spherical k-means puts vectors into cells. Within a label, the vectors of a cell, and
those just outside it, are compared by cosine in blocks of bounded size, so a cell of
any size spreads over many tasks. Each block pair reports only how many links each
vector has and the components it sees; connected components over these are the groups.

Vectors that are near each other can still fall on two sides of a border between cells.
A vector therefore also visits the cells whose border is within a margin, half the
distance of a pair at the threshold. Of two vectors that close, one at least is within
the margin of the border between them, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.graph import components
from wordmill.session import new_run_folder
from wordmill.sources.tables import save_and_reload

# Vectors of the largest label per cell, at which the number of cells is aimed.
CELL_SIZE = 4096
MAX_CELLS = 4096
BLOCK = 1024
# Rows that the cells' centres are fitted on; all rows are then assigned and compared.
FIT_ROWS = 50_000
FIT_ROUNDS = 10


def unit_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of length 1 in double precision, for each vector size.

    Null, empty and zero vectors and those with null or non-finite components are left out.
    """
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = vectors.offsets.to_numpy(zero_copy_only=False)[:-1]
    values = vectors.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        largest = np.abs(matrix).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        # Scaled first, so that no square overflows or vanishes.
        matrix = matrix[good] / largest[good, None]
        yield rows[good], matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _clean(embeddings: DataFrame) -> DataFrame:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in unit_vectors(batch.column(2)):
                taken = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(taken),
                        batch.column(1).take(taken),
                        pa.array([matrix.shape[1]] * len(rows), pa.int32()),
                        pa.array([v.tobytes() for v in matrix], pa.binary()),
                    ],
                    names=["id", "label", "size", "unit"],
                )

    return embeddings.mapInArrow(clean, "id long, label string, size int, unit binary")


def _matrix(units, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(-1, size)


def fit_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Spherical k-means: unit centres that the sample's vectors gather around."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(FIT_ROUNDS):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a matrix of all cells it belongs to or visits."""
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2) if len(centres) <= 64 else np.sqrt(
        np.maximum(0.0, 2 - 2 * (centres @ centres.T)[home])
    )
    return home, near.max(axis=1, keepdims=True) - near <= margin * apart


def _components_in(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches in a symmetric link matrix."""
    found = ids.copy()
    while True:
        least = np.minimum(found, np.where(linked, found[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == found).all():
            return found
        found = least


def link_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """One row per vector: ``(vec_id, n_links, component_id, kept)``.

    Two vectors are linked if their labels are equal and not null, their sizes are equal,
    and their cosine in double precision is at least ``threshold``. ``n_links`` counts a
    vector's direct links, ``component_id`` is the smallest id it reaches over links,
    itself included, and ``kept`` marks the vector with that id.

    Vectors that are null, empty, zero, or hold a null or non-finite component have no
    links. Rows that share an id are one vector, the greatest of them by label and vector.
    Rows with a null id have no links and are kept. Only the named columns are read.
    """
    spark = embeddings.sparkSession
    folder = new_run_folder(spark, "vectors")
    rows = embeddings.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector")
    )
    one_each = rows.where("id is not null").groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row"))
    vectors = _clean(one_each.where("row.label is not null").select("id", "row.label", "row.vector"))
    vectors = save_and_reload(vectors, f"{folder}/unit")

    largest = vectors.groupBy("label", "size").count().orderBy(F.desc("count")).first()
    if largest is None:
        parts = spark.createDataFrame([], "id long, links long, component long")
    else:
        cells = min(MAX_CELLS, math.ceil(largest["count"] / CELL_SIZE))
        # A little more than half the distance, for rounding.
        margin = math.sqrt(max(0.0, 2 - 2 * threshold)) / 2 + 1e-7
        centres = _centres(vectors.where(F.col("size") == largest["size"]), largest["size"], cells)
        parts = save_and_reload(_compare(_placed(vectors, centres, margin), centres, margin, threshold), f"{folder}/links")
    links = parts.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = components(parts.select(F.col("id").alias("a"), F.col("component").alias("b")))
    ids = one_each.select("id").unionByName(rows.where("id is null").select("id"))
    result = ids.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _centres(vectors: DataFrame, size: int, cells: int) -> np.ndarray:
    """Centres fitted on at most FIT_ROWS vectors, spread evenly by a hash of their id."""
    if cells == 1:
        return np.zeros((1, size))
    share = max(1, math.ceil(vectors.count() / FIT_ROWS))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).select("unit").limit(FIT_ROWS)
    return fit_centres(_matrix(sample.toPandas().unit, size), cells)


def _placed(vectors: DataFrame, centres: np.ndarray, margin: float) -> DataFrame:
    """A row for each vector and cell it belongs to (``own``) or visits."""
    shipped = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = shipped.value
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                homes = np.zeros(part.num_rows, np.int64)
                member = np.zeros((part.num_rows, len(centres)), bool)
                member[:, 0] = True  # vectors of an unusual size share the first cell
                usual = np.flatnonzero(part.column("size").to_numpy() == centres.shape[1])
                if len(usual):
                    units = _matrix(part.column("unit").take(pa.array(usual)).to_pylist(), centres.shape[1])
                    homes[usual], member[usual] = visited_cells(units, centres, margin)
                row, cell = np.nonzero(member)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cell, pa.int32()), pa.array(homes[row], pa.int32())],
                    names=[*part.schema.names, "cell", "home"],
                )

    return vectors.mapInArrow(place, "id long, label string, size int, unit binary, cell int, home int")


def _compare(placed: DataFrame, centres: np.ndarray, margin: float, threshold: float) -> DataFrame:
    """(id, links, component) from every pair of blocks of every cell."""
    keys = ["label", "size", "cell"]
    blocks = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = placed.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(
        *keys, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "unit", "home"
    )
    shipped = placed.sparkSession.sparkContext.broadcast(centres)

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, size, cell, i, j = key
        units, ids, home = _matrix(group.unit, size), group.id.to_numpy(), group.home.to_numpy()
        block = group.block.to_numpy()
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if i != j:  # pairs inside a block have a group of their own
            linked &= block[:, None] != block[None, :]
        visitor = home != cell
        if visitor.any():
            linked &= ~(visitor[:, None] & visitor[None, :])
            # If the resident visits the visitor's cell too, the pair counts in the first of the two.
            a, b = np.nonzero(linked & visitor[None, :])
            if len(a):
                _, member = visited_cells(units[a], shipped.value, margin)
                twice = member[np.arange(len(a)), home[b]] & (home[b] < cell)
                linked[a[twice], b[twice]] = linked[b[twice], a[twice]] = False
        counts = linked.sum(axis=1)
        some = counts > 0
        component = _components_in(linked[np.ix_(some, some)], ids[some]) if some.any() else ids[some]
        return pd.DataFrame({"id": ids[some], "links": counts[some], "component": component})

    return rows.groupBy(*keys, "i", "j").applyInPandas(compare, "id long, links long, component long")
