"""K-means over integer vectors, with the nearest centroid found by Orchard's search.

Each centroid keeps a list of all centroids by distance from itself.  A vector
walks down the list of the closest centroid known so far and moves to another
list as soon as it meets a closer centroid.  It stops where a list entry lies
more than twice as far from the list's owner as the vector does: by the
triangle inequality nothing from there on can be as close.

Components become integers, so sums, means and distances are exact and do not
depend on how rows are dealt out.  A round sends one row of sums per centroid
and component from each task to a common aggregate; vectors are read again in
each round and are never shuffled.

Vectors that lack components, or have null, NaN or infinite ones, are left
out.  Nulls and ties: a row with a null id takes part but is the last choice
as a starting centroid; repeated rows count each time; equally near centroids
give the smaller number; fewer vectors than centroids give fewer centroids; an
empty table gives an empty result.  Components so large that a squared
distance might not fit into 64 bits are an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Neighbour lists take the square of this many entries in every worker.
MOST_CENTROIDS = 4096


def integer_vectors(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and ``floor(scale * x)`` of their components."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    whole = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[whole] * scale)
    if np.abs(scaled).max(initial=0) > isqrt((1 << 63) // (16 * dims)):
        raise ValueError("vector components are too large for exact 64-bit distances")
    return rows[whole], scaled.astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


@dataclass
class Centroids:
    """Centroids, with every centroid's neighbours by distance and their squared distances."""

    points: np.ndarray

    def __post_init__(self):
        apart = np.stack([squared(p, self.points) for p in self.points])
        # Each centroid heads its own list, also where another one is equal to it.
        np.fill_diagonal(apart, -1)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance, for all vectors in step."""
        n, k = len(vectors), len(self.points)
        best, distance = np.zeros(n, np.int64), squared(vectors, self.points[0])
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        place, going = np.ones(n, np.int64), np.arange(n if k > 1 else 0)
        while len(going):
            owner, at = best[going], place[going]
            near = self.apart[owner, at] <= 4 * distance[going]
            going, met = going[near], self.neighbours[owner, at][near]
            place[going] += 1
            new = ~visited[going, met]
            row, met = going[new], met[new]
            visited[row, met] = True
            there = squared(vectors[row], self.points[met])
            closer = (there < distance[row]) | ((there == distance[row]) & (met < best[row]))
            row, met = row[closer], met[closer]
            best[row], distance[row], place[row] = met, there[closer], 1
            going = going[place[going] < k]
        return best, distance


def _sums(vectors: DataFrame, centroids: Centroids, scale: int) -> np.ndarray:
    """Per centroid: its vectors, their summed distance, and the sum of each component."""
    k, dims = centroids.points.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 2), np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, 4096):
                points = integer_vectors(batch.column(0).slice(i, 4096), dims, scale)[1]
                best, distance = centroids.nearest(points)
                order = np.argsort(best, kind="stable")
                there, first = np.unique(best[order], return_index=True)
                if len(there):
                    rows = np.column_stack([np.ones_like(distance), distance, points])
                    total[there] += np.add.reduceat(rows[order], first)
        cluster, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(slot), pa.array(total[cluster, slot])],
                                         ["cluster", "slot", "total"])

    sums = np.zeros((k, dims + 2), np.int64)
    for cluster, slot, total in (vectors.mapInArrow(add, "cluster long, slot long, total long")
                                 .groupBy("cluster", "slot").agg(F.sum("total")).collect()):
        sums[cluster, slot] = total
    return sums


def first_centroids(vectors: DataFrame, id_column: str, vector: str, k: int, seed: int, dims: int, scale: int) -> np.ndarray:
    """The ``k`` usable vectors whose seeded id has the smallest SHA-256, in that order."""
    x = F.col(vector)
    usable = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(usable).select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256).alias("draw"),
                                        x.alias("vector")).orderBy(F.asc_nulls_last("draw"), "vector").limit(k).collect()
    return integer_vectors(pa.array([r["vector"] for r in rows], pa.list_(pa.float64())), dims, scale)[1]


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", k: int = 8, rounds: int = 10,
                    seed: int = 3, dims: int = 64, scale: int = 1024) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Cluster the vectors of a table.

    Returns the usable rows as ``row`` (a struct of all their columns) with
    ``cluster`` and ``distance`` (squared), then the final centroids and the
    distance summed over each cluster.
    """
    if k > MOST_CENTROIDS:
        raise ValueError(f"at most {MOST_CENTROIDS} centroids")
    points = first_centroids(vectors, id_column, vector, k, seed, dims, scale)
    column = vectors.select(F.col(vector).alias("vector"))
    for _ in range(rounds if len(points) else 0):
        sums = _sums(column, Centroids(points), scale)
        filled = sums[:, 0] > 0
        moved = points.copy()
        moved[filled] = sums[filled, 2:] // sums[filled, :1]
        if (moved == points).all():
            break
        points = moved
    centroids = Centroids(points) if len(points) else None
    inertia = _sums(column, centroids, scale)[:, 1] if centroids else np.zeros(0, np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows if centroids else 0, 4096)):
                kept, found = integer_vectors(part.column(1), dims, scale)
                best, distance = centroids.nearest(found)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(kept)), pa.array(best.astype(np.int32)),
                                                  pa.array(distance)], ["row", "cluster", "distance"])

    rows = vectors.select(F.struct("*").alias("row"), F.col(vector).alias("vector"))
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(assign, f"row {row_type}, cluster int, distance long"), points, inertia


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's cluster and distance, with its cluster's and the total inertia and its centroid's checksum."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    rows, points, inertia = cluster_vectors(vectors)
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    per_cluster = spark.createDataFrame([(i, int(s), d) for i, (s, d) in enumerate(zip(inertia, digests))],
                                        "cluster int, cluster_inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(per_cluster), "cluster").select(
        F.col("row.vec_id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        F.lit(int(inertia.sum())).cast("long").alias("inertia"), "centroid_sha256")
