"""Clusters vectors around centroids, with distances to a few pivots as a filter.

The pivots span a simplex. A vector's distances to them, taken once and stored,
make it the apex of a larger simplex with the pivots as its base. Between two
such apexes lie a lower and an upper bound of the vectors' distance. In every
round a vector is compared only with the centroids whose lower bound is below
the least upper bound, mostly one or two; these comparisons use integers.

A round reads the stored vectors and sends one sum per task and cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.session import materialize

PIVOTS = 12
CANDIDATES = 64
"""Vectors from which the pivots are chosen."""
LARGEST = 1 << 25
"""Components must stay below this, so that squared distances fit in 64 bits."""
SLACK = 1e-6
"""Share of the squared lengths by which bounds may be off through rounding."""
ROWS = 4096
"""Vectors that are compared at a time."""


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each integer vector to each of a few others."""
    return np.stack([((vectors - x) ** 2).sum(axis=1) for x in others], axis=1)


class Simplex(NamedTuple):
    """Pivots, their squared distance to the first one, and what turns distances into coordinates."""

    pivots: np.ndarray
    edges: np.ndarray
    solve: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector's apex; the last one is its height above the base."""
        far = squared_distances(vectors, self.pivots).astype(float)
        base = (far[:, :1] + self.edges - far[:, 1:]) / 2 @ self.solve.T
        return np.column_stack([base, np.sqrt(np.maximum(far[:, 0] - (base**2).sum(axis=1), 0))])


def choose_pivots(candidates: np.ndarray) -> Simplex:
    """Take the candidates that lie furthest off the simplex of those taken before."""
    first = candidates[0]
    rest = (candidates - first).astype(float)
    off, taken = rest.copy(), []
    while len(taken) < PIVOTS - 1:
        height = (off**2).sum(axis=1)
        best = int(height.argmax())
        if height[best] <= 1e-4 * (rest**2).sum(axis=1).max():
            break
        taken.append(best)
        unit = off[best] / np.sqrt(height[best])
        off -= np.outer(off @ unit, unit)
    pivots = np.concatenate((candidates[:1], candidates[taken]))
    edges = squared_distances(pivots[1:], pivots).astype(float)
    gram = (edges[:, :1] + edges[:, 0] - edges[:, 1:]) / 2
    return Simplex(pivots, edges[:, 0], np.linalg.inv(np.linalg.cholesky(gram)) if taken else gram)


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Whether each centroid may be the nearest one of each vector, by the bounds alone."""
    base = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    lower = base + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    upper = base + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    slack = SLACK * (1 + (apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1))
    return lower - slack <= (upper + slack).min(axis=1, keepdims=True)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller one if tied, and the squared distance."""
    left = possible(apexes, simplex.apexes(centroids))
    cluster, distance = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(left[:, k])
        own = ((vectors[at] - centroid) ** 2).sum(axis=1)
        closer = own < distance[at]
        cluster[at[closer]], distance[at[closer]] = k, own[closer]
    return cluster, distance


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of lists of one length as an array with a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding", size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Group vectors around ``clusters`` centroids in integer arithmetic.

    Vectors with exactly ``size`` components, none null or non-finite, take
    part; each component x becomes floor(``scale`` * x). Vectors with a
    component of 2**25 or more after that are left out, as their distances
    exceed a long. The centroids start as the vectors whose ``seed:ID`` has the
    smallest SHA-256, in rising order (a null ID counts as empty text; of equal
    IDs the smaller vector comes first). Each round assigns every vector to the
    nearest centroid, of equally near ones to the first, and moves centroids to
    the floor of the mean; a centroid without vectors stays.

    Returns one row per vector that takes part: the ID, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over its cluster and over all) and ``centroid``, its cluster's final
    centroid. With fewer vectors than clusters there are as many clusters as
    vectors. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    numbers = F.col("vector")
    scaled = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    scaled = scaled.where((F.size(numbers) == size) & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST)))
    scaled = scaled.select("id", F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector"))
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    first = scaled.orderBy(order, "vector").limit(max(CANDIDATES, clusters)).toArrow()
    out = f"id {scaled.schema['id'].dataType.simpleString()}, "
    if not first.num_rows:
        return spark.createDataFrame([], f"{out}cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>").withColumnRenamed("id", id_column)
    candidates = matrix(first["vector"].combine_chunks(), np.int64)
    simplex, centroids = choose_pivots(candidates), candidates[:clusters]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                found = simplex.apexes(matrix(part.column(1), np.int64))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(found), pa.list_(pa.float64()))], ["id", "vector", "apex"])

    table = materialize(scaled.mapInArrow(project, f"{out}vector array<long>, apex array<double>"), "apexes")

    def sums(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, times = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                for part in _parts(batch):
                    own = matrix(part.column(0), np.int64)
                    cluster, _ = nearest(own, matrix(part.column(1), float), centroids, simplex)
                    np.add.at(total, cluster, own)
                    times += np.bincount(cluster, minlength=len(centroids))
            some = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some]), pa.array(list(total[some]), pa.list_(pa.int64()))], ["cluster", "times", "total"])
        return run

    for _ in range(rounds):
        found = (table.select("vector", "apex").mapInArrow(sums(centroids), "cluster long, times long, total array<long>")
                 .select("cluster", "times", F.posexplode("total").alias("place", "total"))
                 .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("times").alias("times")).collect())
        centroids = centroids.copy()
        for row in found:
            centroids[row["cluster"], row["place"]] = row["total"] // row["times"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                cluster, distance = nearest(matrix(part.column(1), np.int64), matrix(part.column(2), float), centroids, simplex)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = materialize(table.mapInArrow(assign, f"{out}cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    ends = spark.createDataFrame([(k, n, sum(inertia.values()), centroids[k].tolist()) for k, n in inertia.items()],
                                 "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(ends), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
