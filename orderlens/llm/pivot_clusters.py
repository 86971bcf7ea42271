"""Centroid clustering of embeddings with a pivot table (LAESA).

Vectors become integers, so that sums, means and distances are exact.  The distances of
every vector to a few fixed pivots are worked out once and stored beside it.  In each
round only the centroids are measured against the pivots: by the triangle inequality, the
difference of two distances to one pivot is at most the distance between vector and
centroid.  A centroid whose greatest such difference exceeds the best distance found so
far is passed over; the others get their exact integer distance.

A round is one pass over the stored table.  Every task returns one row of sums for each
cluster, which Spark adds up, so the driver sees a row for each cluster only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

CLUSTERS, ROUNDS, PIVOTS = 40, 5, 16
_LARGEST = (1 << 27) - 1  # keeps squared distances of up to 64 components within 64 bits
_SLACK = 1e-5  # more than the rounding of two distances of such vectors


def _integers(vectors: pd.Series, size: int, scale: int) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64).reshape(-1, size)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(rows * scale), -_LARGEST, _LARGEST).astype(np.int64)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squares(vectors, p) for p in pivots], axis=1).astype(np.float64))


def spread_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """The first vector and then, one by one, those farthest in sum from the ones chosen before."""
    chosen, far = [0], np.zeros(len(vectors))
    while len(chosen) < min(n, len(vectors)):
        far += np.sqrt(_squares(vectors, vectors[chosen[-1]]).astype(np.float64))
        far[chosen] = -1
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroid_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; the smaller number wins a tie."""
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(to_pivots.shape[1]):
        np.maximum(least, np.abs(to_pivots[:, p, None] - centroid_pivots[None, :, p]), out=least)
    cluster = least.argmin(axis=1)
    best = _squares(vectors, centroids[cluster])
    for c in range(len(centroids)):
        rows = np.flatnonzero((least[:, c] <= np.sqrt(best.astype(np.float64)) + _SLACK) & (cluster != c))
        found = _squares(vectors[rows], centroids[c])
        better = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = c, found[better]
    return cluster, best


class _Round:
    """One pass over the pivot table with given centroids."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.centroid_pivots = centroids, _to_pivots(centroids, pivots)

    def _batches(self, batches: Iterator[pd.DataFrame]):
        for batch in batches:
            vectors = np.frombuffer(b"".join(batch["vector"]), "<i4").reshape(len(batch), -1).astype(np.int64)
            to_pivots = np.frombuffer(b"".join(batch["to_pivots"]), "<f8").reshape(len(batch), -1)
            if len(batch):
                yield batch, vectors, *nearest(vectors, to_pivots, self.centroids, self.centroid_pivots)

    def sums(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros_like(self.centroids), np.zeros(len(self.centroids), np.int64)
        for _, vectors, cluster, _ in self._batches(batches):
            np.add.at(total, cluster, vectors)
            n += np.bincount(cluster, minlength=len(n))
        if n.any():
            yield pd.DataFrame({"cluster": np.flatnonzero(n), "n": n[n > 0], "total": list(total[n > 0])})

    def assigned(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, _, cluster, distance in self._batches(batches):
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})


def _moved(table: DataFrame, step: _Round) -> np.ndarray:
    """Centroids at the floor of their vectors' exact mean; those without vectors stay."""
    sums = table.mapInPandas(step.sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(step.centroids.shape[1])]
    )
    centroids = step.centroids.copy()
    for cluster, n, *total in sums.collect():
        centroids[cluster] = [int(x) // n for x in total]
    return centroids


def centroid_clusters(embeddings: DataFrame, size: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = 256, seed: int = 2, pivots: int = PIVOTS) -> DataFrame:
    """Exact k-means over vectors of `size` components, at most 64.

    `embeddings` needs an integer `vec_id` and an array `embedding`; other columns are ignored.
    Left out are vectors of other lengths and those with null or non-finite components.  A
    component x counts as floor(scale * x), limited to 27 bits so that distances stay exact.
    The starting centroids are the vectors with the least SHA-256 of `seed:vec_id`.  Each round
    assigns every vector to the nearest centroid and moves the centroids; a last pass assigns again.

    Returns one row per vector: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all; null beyond 64 bits) and centroid_sha256.
    Repeated rows count each time, a null vec_id counts as empty text in the order of the starting
    centroids, fewer vectors than clusters give fewer clusters, and an empty table an empty result.
    """
    sound = (F.size("embedding") == size) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(F.coalesce(sound, F.lit(False)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(order, "embedding").limit(clusters).toPandas()
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if first.empty:
        return embeddings.sparkSession.createDataFrame([], result)
    centroids = _integers(first["embedding"], size, scale)
    fixed = spread_pivots(centroids, pivots)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _integers(batch["embedding"], size, scale)
            rows = zip(vectors.astype("<i4"), _to_pivots(vectors, fixed), strict=True)
            yield pd.DataFrame([(v.tobytes(), d.tobytes()) for v, d in rows], columns=["vector", "to_pivots"]).assign(vec_id=batch["vec_id"].to_numpy())

    table = stored(usable.mapInPandas(measured, "vector binary, to_pivots binary, vec_id long"))
    for _ in range(rounds):
        centroids = _moved(table, _Round(centroids, fixed))
    assigned = stored(table.mapInPandas(_Round(centroids, fixed).assigned, "vec_id long, cluster int, distance long"))
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda x: x if x < 1 << 63 else None
    rows = [(c, fits(x), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, x in inertia.items()]
    totals = embeddings.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))
