"""The forest over counted cells against plain properties of its data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.forest import _bins, _cell, fit_forest, grow, shares


def test_a_tree_separates_cells_and_keeps_the_least_leaf():
    bins = np.array([[a, b] for a in range(8) for b in range(2)], np.uint8)
    counts = np.where((bins[:, :1] < 3) == [[True, False]], 1000, 0)
    *tree, importance = grow(bins, counts, np.array([8, 2]), np.ones(2), np.random.default_rng(1), 5, 30)
    assert np.allclose(shares(bins, *tree), bins[:, 0] >= 3)
    assert importance.argmax() == 0 and importance.sum() == pytest.approx(1)
    *stump, _ = grow(bins, counts, np.array([8, 2]), np.ones(2), np.random.default_rng(1), 10**6, 30)
    assert len(stump[0]) == 1


def test_cells_in_nodes_of_one_class_are_not_counted_again(monkeypatch):
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest: counted.append(len(x)) or count(x, *rest))
    bins = np.array([[a, b] for a in range(8) for b in range(8)], np.uint8)
    counts = np.where((bins[:, 1:] < 3) == [[True, False]], 1000, 0)
    grow(bins, counts, np.array([8, 8]), np.ones(2), np.random.default_rng(1), 5, 30)
    # By class: once for the root, for each of its two features, and once for its two children, which are pure.
    assert sum(counted) == 2 * 64 * (1 + 2 + 1)


def test_cells_hold_the_bins_of_every_feature(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (9.0, 1.0)], "a double, b double")
    cells = [r[0] for r in rows.select(_cell([F.col("a"), F.col("b")], [[1.0, 2.0], [0.0]])).collect()]
    assert _bins(np.array(cells), [3, 2]).tolist() == [[0, 0], [1, 1], [2, 1]]


def test_many_rows_in_few_cells_cost_few_counts(spark):
    """400 deep trees over half a million rows; the rows are counted once, not read for each level."""
    rows = spark.range(500_000).select((F.col("id") % 40).cast("double").alias("x"), (F.xxhash64("id") % 2 == 0).cast("double").alias("noise"),
                                       (F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(40)) < F.col("id") % 40).cast("int").alias("y"))
    forest = fit_forest(rows, [F.col("x"), F.col("noise")], "y", 400, 5, 30, 42)
    scored = forest.transform(rows, [F.col("x"), F.col("noise")], "p")
    assert scored.count() == 500_000
    by_x = {r["x"]: (r["p"], r["y"]) for r in scored.groupBy("x").agg(F.avg("p").alias("p"), F.avg("y").alias("y")).collect()}
    # Cells may hold two neighbouring values, and the classes are weighted alike.
    assert all(abs(p - y) < 0.05 for p, y in by_x.values())
    assert forest.featureImportances[0] > 0.9
