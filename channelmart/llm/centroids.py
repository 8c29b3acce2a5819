"""Group vectors around centroids, with exact integer distances.

Vectors become integers: each component is multiplied by ``SCALE`` and rounded down. The
starting centroids also serve as fixed pivots. Each vector's distances to the pivots are
computed once and stored beside it. In every round the pivots bound the distance between a
vector and a centroid from below, as both have known distances to each pivot. Only
centroids whose bound does not exceed the best distance so far receive an exact one.

Sums and means are exact, so results do not depend on how Spark deals out the rows.

Left out are vectors that are null, have another number of components than ``dims``, or hold
a null, non-finite or very large component (``LIMIT``: its squares would not fit 64 bits).
With fewer vectors than centroids, each vector starts one. Rows may repeat a vec_id; equal
rows count each. Ties go to the centroid with the smaller number. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import storage
from channelmart.session import new_work_dir
from channelmart.sources.tables import read_table

SCALE = 1024
#: Size of the largest component after scaling.
LIMIT = 1 << 27
DIMS, CENTROIDS, ROUNDS, SEED = 64, 8, 10, "3"


def _matrix(column: pa.Array, dtype: str, width: int) -> np.ndarray:
    """Rows of a binary column that all hold ``width`` numbers."""
    rows = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return rows.reshape(-1, width).astype(np.int64)


def _scale(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = pc.equal(pc.list_value_length(batch.column("embedding")), dims).fill_null(False)
        batch = batch.filter(fits)
        values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
        scaled = np.floor(values * SCALE)
        used = (np.abs(scaled) <= LIMIT).all(axis=1)  # false for nulls, which are not a number here
        rows = [row.tobytes() for row in scaled[used].astype("<i4")]
        yield pa.record_batch([batch.column("vec_id").filter(pa.array(used)), pa.array(rows, pa.binary())], names=["vec_id", "vector"])


def _squares(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    return ((vectors - other) ** 2).sum(axis=1)


def _add_pivot_distances(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column("vector"), "<i4", pivots.shape[1])
        distances = np.stack([_squares(vectors, pivot) for pivot in pivots], axis=1).astype("<i8")
        yield pa.record_batch(
            [batch.column("vec_id"), batch.column("vector"), pa.array([row.tobytes() for row in distances], pa.binary())],
            names=["vec_id", "vector", "to_pivots"],
        )


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, and the squared distance to it."""
    from_pivots = np.sqrt(np.stack([_squares(centroids, pivot) for pivot in pivots], axis=1).astype(np.float64))
    to_pivots = np.sqrt(to_pivots.astype(np.float64))
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - from_pivots[None, :, p]), out=bound)
    bound = bound**2 * (1 - 1e-9) - 1  # never above the true distance, for all rounding errors of the roots
    best = np.argmin(bound, axis=1)
    distance = _squares(vectors, centroids[best])
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= distance) & (best != c))
        exact = _squares(vectors[rows], centroids[c])
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (c < best[rows]))
        best[rows[closer]], distance[rows[closer]] = c, exact[closer]
    return best, distance


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"), "<i4", pivots.shape[1])
            yield batch, vectors, *nearest(vectors, _matrix(batch.column("to_pivots"), "<i8", len(pivots)), centroids, pivots)


def _sum_members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum of each component over the members of each cluster, and as a last one their number."""
    for _, vectors, cluster, _ in _assign(batches, centroids, pivots):
        used = np.unique(cluster)
        sums = np.array([[*vectors[cluster == c].sum(axis=0), (cluster == c).sum()] for c in used])
        place = np.tile(np.arange(sums.shape[1]), len(used))
        yield pa.record_batch([np.repeat(used, sums.shape[1]), place, sums.ravel()], names=["cluster", "component", "total"])


def _label(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, _, cluster, distance in _assign(batches, centroids, pivots):
        yield pa.record_batch([batch.column("vec_id"), cluster.astype(np.int32), distance], names=["vec_id", "cluster", "distance"])


def exact_sum(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(38,0)"))


def cluster_vectors(
    vectors: DataFrame, folder: str, dims: int = DIMS, k: int = CENTROIDS, rounds: int = ROUNDS, seed: str = SEED
) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of each of ``vectors`` (vec_id, embedding) after ``rounds``: vec_id, cluster, distance; and the centroids.

    The ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` start the clusters.
    """
    scaled = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        lambda b: _scale(b, dims), "vec_id long, vector binary"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = scaled.orderBy(digest.asc_nulls_last(), "vector").limit(k).select("vector").toArrow().column("vector").combine_chunks()
    pivots = _matrix(first, "<i4", dims)
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), pivots
    table = storage.keep(
        scaled.mapInArrow(lambda b: _add_pivot_distances(b, pivots), "vec_id long, vector binary, to_pivots binary"), f"{folder}/vectors"
    )
    centroids = pivots.copy()
    for _ in range(rounds):
        sums = table.select("vector", "to_pivots").mapInArrow(
            lambda b, c=centroids: _sum_members(b, c, pivots), "cluster long, component long, total long"
        )
        totals = {(r.cluster, r.component): int(r.total) for r in sums.groupBy("cluster", "component").agg(exact_sum("total").alias("total")).collect()}
        moved = centroids.copy()
        for cluster, component in totals:
            if component < dims:
                moved[cluster, component] = totals[cluster, component] // totals[cluster, dims]
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved
    return table.mapInArrow(lambda b: _label(b, centroids, pivots), "vec_id long, cluster int, distance long"), centroids


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the whole ``embeddings`` table, with each cluster's inertia and the digest of its centroid."""
    folder = new_work_dir(spark, "centroids")
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"), folder)
    found = storage.keep(found, f"{folder}/clustered")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(exact_sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]

    def of_cluster(values: list, kind: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)

    return found.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([inertia.get(c, 0) for c in range(len(digests))] or [0], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster(digests or [""], "string").alias("centroid_sha256"),
    )
