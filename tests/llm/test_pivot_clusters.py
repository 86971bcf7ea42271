"""Exact k-means against a version that compares every vector with every centroid."""

import hashlib
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderlens.llm.pivot_clusters import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, n string"


def brute_force(rows, size, clusters, rounds):
    kept = [(i, np.array(v, float)) for i, v in rows if v is not None and len(v) == size and None not in v]
    kept = [(i, [int(x) for x in np.floor(256 * v)]) for i, v in kept if np.isfinite(v).all()]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    vectors = np.array([v for _, v in kept])
    for last in [False] * rounds + [True]:
        apart = ((vectors[:, None, :] - np.array(centroids)[None]) ** 2).sum(2)
        nearest = apart.argmin(1)
        if not last:
            centroids = [[int(x) // int((nearest == c).sum()) for x in vectors[nearest == c].sum(0)] if (nearest == c).any() else old for c, old in enumerate(centroids)]
    distance = apart.min(1)
    return {
        i: (c, d, distance[nearest == c].sum(), distance.sum(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for (i, _), c, d in zip(kept, nearest, distance)
    }


def result(rows):
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in rows.collect()}


@pytest.mark.parametrize("spread", [0.01, 0.5])
def test_clusters_equal_those_of_all_distances(spark, spread):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(i % 5, spread, 4)]) for i in range(400)]
    rows += [(400 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(20)]  # equal vectors, and centroids that lose all of theirs
    odd = [(500, None), (501, [1.0]), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf"), 0.0, 0.0, 0.0]), (505, [])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd], SCHEMA)
    assert result(centroid_clusters(table, size=4, clusters=12, rounds=4, pivots=3)) == brute_force(rows, 4, 12, 4)


def test_clusters_of_the_embedding_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(f"{folder}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    assert result(centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"))) == brute_force(rows, 64, 40, 5)


def test_few_repeated_and_extreme_vectors(spark):
    assert centroid_clusters(spark.createDataFrame([], SCHEMA), size=2).count() == 0
    rows = spark.createDataFrame([(None, [1e300, 0.0], "", ""), (1, [0.0, 0.0], "", ""), (1, [0.0, 0.0], "", "")], SCHEMA)
    got = centroid_clusters(rows, size=2).collect()
    assert len(got) == 3 and {r.distance for r in got} == {0}
