"""Clusters of vectors around centroids, with distances skipped by Ptolemy's inequality.

For any pivots p and q, a vector x and a centroid c satisfy

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|.

Pivots never move, so each vector's distances to them are computed once and
stored beside it. In every round a vector is compared with the centroid of the
least bound, and then only with those whose bound does not exceed that distance.
Bounds are lowered by more than their rounding error; distances are exact
integers, so skipping changes no result.

A round passes over the stored vectors once. Each task sums its vectors by
centroid, and the driver receives one sum per centroid and component, whatever
the number of vectors.

Vectors of another length, or without integer form (see ``vectors``), are left
out. Rows that share a ``vec_id`` are separate vectors. With fewer vectors than
centroids each starts one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import saved
from pricetrail.llm.vectors import integer_vectors, matrix

PIVOTS = 6
ROUNDING = 1e-13
BLOCK = 1 << 14


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two matrices, pair by pair."""
    return ((points - others) ** 2).sum(axis=-1)


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(distances(points[:, None], pivots[None]).astype(np.float64))


class PtolemaicAssigner:
    """Finds the nearest centroid, the smaller number among equally near ones."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self._centroids = centroids
        self._near = to_pivots(centroids, pivots)
        between = to_pivots(pivots, pivots)
        self._pairs = [(p, q, between[p, q]) for p in range(len(pivots)) for q in range(p) if between[p, q]]
        self.compared = 0

    def bounds(self, near: np.ndarray) -> np.ndarray:
        """Squared distances that no vector falls below, from its pivot distances."""
        least = np.zeros((len(near), len(self._centroids)))
        for p, q, apart in self._pairs:
            one, other = np.outer(near[:, p], self._near[:, q]), np.outer(near[:, q], self._near[:, p])
            np.maximum(least, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=least)
        return least ** 2 * (1 - ROUNDING)

    def nearest(self, points: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's centroid and its squared distance."""
        least = self.bounds(near)
        found = np.full(least.shape, np.iinfo(np.int64).max)
        rows, first = np.arange(len(points)), least.argmin(axis=1)
        best = found[rows, first] = distances(points, self._centroids[first])
        least[rows, first] = np.inf
        left, right = np.nonzero(least <= best[:, None])
        for at in range(0, len(left), BLOCK):
            i, c = left[at:at + BLOCK], right[at:at + BLOCK]
            found[i, c] = distances(points[i], self._centroids[c])
        self.compared += len(points) + len(left)
        cluster = found.argmin(axis=1)
        return cluster, found[rows, cluster]


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose seeded ids have the smallest SHA-256."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = vectors.orderBy(F.sha2(named, 256), "point").limit(count).select("point").collect()
    return np.array([r.point for r in rows], dtype=np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; empty ones stay."""
    count, size = centroids.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = PtolemaicAssigner(centroids, pivots)
        total = np.zeros((count, size + 1), dtype=np.int64)
        for batch in batches:
            points = matrix(batch["point"], size).astype(np.int64)
            cluster, _ = assigner.nearest(points, matrix(batch["near"], len(pivots)))
            np.add.at(total, cluster, np.column_stack([points, np.ones(len(points), np.int64)]))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"cluster": cluster, "place": place, "total": total[cluster, place]})

    found = (vectors.select("point", "near").mapInArrow(sums, "cluster long, place long, total long")
             .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    total = np.zeros((count, size + 1), dtype=np.int64)
    for r in found:
        total[r.cluster, r.place] = r.total
    filled = total[:, size] > 0
    centroids = centroids.copy()
    centroids[filled] = total[filled, :size] // total[filled, size:]
    return centroids


def cluster_vectors(table: DataFrame, size: int = 64, count: int = 40, rounds: int = 5,
                    seed: int = 2) -> DataFrame:
    """Cluster the ``embedding`` vectors with ``size`` components.

    Returns one row per vector: vec_id, cluster, distance (squared, in integer
    steps), the sums of distances over its cluster (``cluster_inertia``) and over
    all vectors (``inertia``), and ``centroid_sha256``, the SHA-256 of its
    centroid's components as decimal integers joined by commas.
    """
    spark = table.sparkSession
    vectors = integer_vectors(table).where(F.size("embedding") == size).select("vec_id", "point")
    centroids = first_centroids(vectors, count, seed).reshape(-1, size)
    pivots = centroids[:PIVOTS]

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = to_pivots(matrix(batch["point"], size).astype(np.int64), pivots)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch["vec_id"], "point": batch["point"], "near": list(near)})

    vectors = saved(vectors.mapInArrow(measured, "vec_id long, point array<int>, near array<double>"), "points")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, pivots)

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner = PtolemaicAssigner(centroids, pivots)
        for batch in batches:
            cluster, distance = assigner.nearest(matrix(batch["point"], size).astype(np.int64),
                                                 matrix(batch["near"], len(pivots)))
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": cluster.astype(np.int32),
                                              "distance": distance})

    rows = saved(vectors.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "assigned")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [(c, inertia.get(c, 0), sum(inertia.values()),
                hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for c, centroid in enumerate(centroids.tolist())]
    facts = spark.createDataFrame(
        digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
