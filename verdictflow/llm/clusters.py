"""K-means over embeddings, with Orchard's search for the nearest centroid.

Vectors are rounded to whole numbers, so every distance and every sum is exact
and reruns agree however Spark deals out the rows.  For each centroid the
others are listed by their distance to it.  A vector walks the list of the best
centroid so far and jumps to another list as soon as it finds a closer one.  By
the triangle inequality, it may stop at the first centroid that is more than
twice as far from the best one as the vector itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize

#: Vectors that walk the lists at the same time.
BLOCK = 2048


class Centroids(NamedTuple):
    """Centroids with the lists that the search walks."""

    points: np.ndarray
    order: np.ndarray  #: for each centroid, the others by distance
    gaps: np.ndarray  #: and their squared distances


def exact_type(largest: int, size: int) -> type:
    """The fastest number type that holds squared distances between vectors of such components exactly."""
    bound = 4 * size * max(1, largest) ** 2
    return np.float32 if 4 * bound < 1 << 24 else np.float64 if 4 * bound < 1 << 53 else object


def squared(differences: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return (differences * differences).sum(1) if differences.dtype == object else np.einsum("ij,ij->i", differences, differences)


def with_neighbours(points: np.ndarray) -> Centroids:
    """List the other centroids of each centroid, nearest first."""
    distances = np.array([squared(points - p) for p in points])
    np.fill_diagonal(distances, -1)
    order = np.argsort(distances, axis=1, kind="stable")[:, 1:]
    return Centroids(points, order, np.take_along_axis(distances, order, 1))


def nearest(vectors: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, of equally near ones the first, and its squared distance."""
    points, order, gaps = centroids
    best = np.zeros(len(vectors), np.int64)
    distance = squared(vectors - points[0])
    seen = np.zeros((len(vectors), len(points)), bool)
    seen[:, 0] = True
    walking, at = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    while True:
        walking = walking[at[walking] < len(points) - 1]
        walking = walking[gaps[best[walking], at[walking]] <= 4 * distance[walking]]
        if not len(walking):
            return best, distance
        found = order[best[walking], at[walking]]
        at[walking] += 1
        new = ~seen[walking, found]
        row, found = walking[new], found[new]
        seen[row, found] = True
        d = squared(vectors[row] - points[found])
        closer = (d < distance[row]) | ((d == distance[row]) & (found < best[row]))
        row = row[closer]
        best[row], distance[row], at[row] = found[closer], d[closer], 0


def assign(vectors: np.ndarray, points: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The centroid of each vector of whole numbers and its squared distance."""
    largest = max(int(np.abs(vectors).max(initial=0)), max((abs(x) for p in points for x in p), default=0))
    kind = exact_type(largest, vectors.shape[1])
    centroids = with_neighbours(np.array(points, object).astype(kind))
    parts = [nearest(vectors[i : i + BLOCK].astype(kind), centroids) for i in range(0, len(vectors), BLOCK)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]).astype(np.int64)


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch that has rows, with the vectors in its column ``vector`` as one matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def new_centroids(vectors: DataFrame, points: list[list[int]]) -> list[list[int]]:
    """Move each centroid to the rounded-down mean of its vectors; one without vectors stays.

    Every task adds up its own vectors, so a handful of rows leaves it.
    """
    size = len(points[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(points), np.int64), np.zeros((len(points), size), np.int64)
        for _, matrix in matrices(batches, size):
            cluster, _ = assign(matrix, points)
            counts += np.bincount(cluster, minlength=len(points))
            order = np.argsort(cluster, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(cluster[order]) > 0))
            sums[cluster[order][first]] += np.add.reduceat(matrix[order].astype(np.int64), first, axis=0)
        used = np.flatnonzero(counts)
        at, position = np.repeat(used, size), np.tile(np.arange(size), len(used))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(position), pa.array(sums[used].ravel()), pa.array(counts[at])], ["cluster", "position", "total", "n"]
        )

    parts = vectors.mapInArrow(add_up, "cluster long, position long, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    moved = [list(p) for p in points]
    for row in parts.groupBy("cluster", "position").agg(*exact).collect():  # as many rows as the centroids have components
        moved[row.cluster][row.position] = int(row.total) // int(row.n)
    return moved


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 256, clusters: int = 40, rounds: int = 5, seed: int = 2
) -> DataFrame:
    """Cluster the vectors of ``size`` finite components with k-means.

    A component x becomes floor(``scale`` * x).  The first centroids are the
    vectors whose ``seed``:key has the smallest SHA-256; fewer vectors than
    ``clusters`` make fewer centroids.  After ``rounds`` rounds each vector goes to
    its nearest centroid, of equally near ones the first.

    Returns for each vector the key, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over
    all) and ``centroid_sha256``.  Null vectors and those with a null, infinite or
    NaN component or another size are left out.  Repeated rows count again, no
    other column is read, and an empty table gives no row.  Scaled components
    must stay below 2^28, so that distances fit a long.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("int"))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = materialize(vectors.where((F.size(vector) == size) & usable).select(F.col(key).alias("key"), whole.alias("vector")))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    points = [list(r.vector) for r in rows.orderBy(name, "vector").limit(clusters).select("vector").collect()]
    for _ in range(rounds if points else 0):
        points = new_centroids(rows.select("vector"), points)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in matrices(batches, size):
            cluster, distance = assign(matrix, points)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    placed = materialize(rows.mapInArrow(place, f"key {kind}, cluster int, distance long"))
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    facts = [(i, sums[i], sum(sums.values()), hashlib.sha256(",".join(map(str, p)).encode()).hexdigest()) for i, p in enumerate(points) if i in sums]
    named = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(named), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every embedding to one of 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
