"""Random forest for two classes over binned features.

A split compares a feature with one of at most MAX_BINS - 1 cuts, so rows whose features
lie in the same bins go the same way in every tree.  Spark counts the rows of each such
cell by class, and the trees are grown from these counts, side by side in many tasks.
What a task holds grows with the cells that occur, not with the rows.

Nothing is lost by this: a bootstrap sample draws each row a Poisson-distributed number of
times with mean 1, and the draws of n rows together are Poisson-distributed with mean n.
The trees are kept as a table in the session's checkpoint folder; scores are taken per
cell, too, and joined to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.outputs import kept

MAX_BINS = 32
TREES_PER_TASK = 4
TREE_SCHEMA = "tree int, feature array<int>, cut array<int>, child array<int>, share array<double>, importance array<double>"


def _cuts(rows: DataFrame, features: list[Column]) -> list[list[float]]:
    """Per feature the upper bounds of all bins but the last: all values if they are few, else quantiles."""
    steps = [i / MAX_BINS for i in range(1, MAX_BINS)]
    quantiles = rows.agg(*[F.percentile_approx(f, steps).alias(f"q{i}") for i, f in enumerate(features)],
                         *[F.approx_count_distinct(f).alias(f"n{i}") for i, f in enumerate(features)]).first()
    cuts = []
    for i, f in enumerate(features):
        few = []
        if quantiles[f"n{i}"] <= 2 * MAX_BINS:  # an estimate
            few = [r[0] for r in rows.select(f.alias("x")).where("x is not null").distinct().limit(MAX_BINS + 1).collect()]
        cuts.append(sorted(few)[:-1] if 0 < len(few) <= MAX_BINS else sorted(set(quantiles[f"q{i}"] or [])))
    return cuts


def _cell(features: list[Column], cuts: list[list[float]]) -> Column:
    """Number of the cell of a row: its bins as the digits of one integer."""
    if math.prod(len(c) + 1 for c in cuts) >= 1 << 63:
        raise ValueError("too many features for cells of 64 bits")
    number = F.lit(0).cast("long")
    for feature, bounds in zip(features, cuts, strict=True):
        number = number * (len(bounds) + 1) + reduce(add, [(feature > b).cast("long") for b in bounds], F.lit(0).cast("long"))
    return number


def _bins(cells: np.ndarray, sizes: list[int]) -> np.ndarray:
    """(cells, features) bins that the numbers of cells stand for."""
    bins = np.empty((len(cells), len(sizes)), np.uint8)
    for i in range(len(sizes) - 1, -1, -1):
        cells, bins[:, i] = np.divmod(cells, sizes[i])
    return bins


def grow(bins: np.ndarray, counts: np.ndarray, sizes: np.ndarray, weights: np.ndarray, rng: np.random.Generator,
         min_leaf: int, max_depth: int) -> tuple[np.ndarray, ...]:
    """One tree on a bootstrap sample, level by level: feature, cut, first child (0 for leaves), share of class 1, importances.

    `counts` holds the rows of each cell by class.  A node tries the square root of the number of features
    and takes the split with the greatest loss of weighted Gini impurity.
    """
    drawn = rng.poisson(counts)
    cell = np.flatnonzero(drawn.any(axis=1))
    drawn, node, flat = drawn[cell].T.astype(float), np.zeros(len(cell), np.int64), bins.ravel()
    tried, importance, levels, first, n = math.ceil(math.sqrt(len(sizes))), np.zeros(len(sizes)), [], 0, 1
    for depth in range(max_depth + 1):
        total = np.stack([np.bincount(node, d, n) for d in drawn])
        mass = np.maximum(weights @ total, 1e-300)
        feature, cut, child = np.zeros((3, n), np.int64)
        levels.append((feature, cut, child, weights[1] * total[1] / mass))
        if depth == max_depth or not len(node):
            break
        # Nodes with one class, or too small for two leaves, are leaves: their cells needn't be counted again.
        stay = np.flatnonzero(((total.min(axis=0) > 0) & (total.sum(axis=0) >= 2 * min_leaf))[node])
        cell, drawn, node = cell[stay], drawn[:, stay], node[stay]
        picked = np.argpartition(rng.random((n, len(sizes))), tried - 1, axis=1)[:, :tried]
        width = sizes[picked].ravel()
        start = np.cumsum(width) - width
        below = np.zeros((2, int(width.sum())))
        for i in range(tried):
            at = start[i::tried][node] + flat[cell * len(sizes) + picked[:, i][node]]
            for part, d in zip(below, drawn, strict=True):
                part += np.bincount(at, d, len(part))
        below = below.cumsum(axis=1)
        before = np.where(start > 0, below[:, start - 1], 0)
        below -= np.repeat(before, width, axis=1)
        slots = width.reshape(n, tried).sum(axis=1)
        above = np.repeat(total, slots, axis=1) - below
        allowed = np.minimum(below.sum(axis=0), above.sum(axis=0)) >= min_leaf

        def purity(part: np.ndarray) -> np.ndarray:
            return weights**2 @ part**2 / np.maximum(weights @ part, 1e-300)

        gain = np.where(allowed, purity(below) + purity(above), -1.0)
        begin = np.cumsum(slots) - slots
        best = np.maximum.reduceat(gain, begin)
        hits = np.flatnonzero(gain == np.repeat(best, slots))
        hits = hits[np.unique(np.searchsorted(begin, hits, "right"), return_index=True)[1]]
        slot = np.searchsorted(start, hits, "right") - 1
        won = best - purity(total)
        split = won > 1e-9 * mass
        feature[:], cut[:] = picked.ravel()[slot], hits - start[slot]
        np.add.at(importance, feature[split], won[split])
        first += n
        child[split] = first + 2 * np.arange(split.sum())
        stay = np.flatnonzero(split[node])
        cell, drawn, node = cell[stay], drawn[:, stay], node[stay]
        right = flat[cell * len(sizes) + feature[node]] > cut[node]
        node, n = child[node] - first + right, 2 * int(split.sum())
        if not n:
            break
    return *(np.concatenate(x) for x in zip(*levels, strict=True)), importance / (importance.sum() or 1.0)


def shares(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Share of class 1 in the leaf that each cell comes to."""
    at, moving = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(moving := moving[child[at[moving]] > 0]):
        node = at[moving]
        at[moving] = child[node] + (bins[moving, feature[node]] > cut[node])
    return share[at]


def _grow_trees(cells: Broadcast, sizes: list[int], weights: np.ndarray, seed: int, min_leaf: int, max_depth: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, counts = cells.value
        bins = _bins(numbers, sizes)
        for batch in batches:
            for tree in batch["id"]:
                grown = grow(bins, counts, np.array(sizes), weights, np.random.default_rng([seed, tree]), min_leaf, max_depth)
                yield pd.DataFrame([(tree, *grown)], columns=["tree", "feature", "cut", "child", "share", "importance"])

    return run


def _add_shares(cells: Broadcast, sizes: list[int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins, total = _bins(cells.value, sizes), np.zeros(len(cells.value))
        for batch in batches:
            for tree in zip(*[batch[c] for c in ("feature", "cut", "child", "share")], strict=True):
                total += shares(bins, *tree)
        yield pd.DataFrame({"cell": cells.value, "total": total})

    return run


@dataclass
class Forest:
    """A fitted forest: the cuts of its features and a table of its trees."""

    cuts: list[list[float]]
    trees: DataFrame
    n_trees: int
    featureImportances: DenseVector

    def transform(self, rows: DataFrame, features: list[Column], score: str) -> DataFrame:
        """Rows with the mean share of class 1 over the leaves that they come to."""
        spark, sizes = rows.sparkSession, [len(c) + 1 for c in self.cuts]
        placed = rows.withColumn("cell", _cell(features, self.cuts))
        cells = np.sort(placed.select("cell").distinct().toPandas()["cell"].to_numpy(np.int64))
        sums = self.trees.mapInPandas(_add_shares(spark.sparkContext.broadcast(cells), sizes), "cell long, total double")
        scores = kept(sums.groupBy("cell").agg((F.sum("total") / self.n_trees).alias(score)))
        return placed.join(scores, "cell").drop("cell")


def fit_forest(rows: DataFrame, features: list[Column], label: str, trees: int, min_leaf: int, max_depth: int, seed: int) -> Forest:
    """Fit a forest with balanced classes on all rows; `label` is 0 or 1, features are numbers without nulls."""
    spark = rows.sparkSession
    cuts = _cuts(rows, features)
    sizes = [len(c) + 1 for c in cuts]
    counted = rows.groupBy(_cell(features, cuts).alias("cell")).agg(
        F.count_if(F.col(label) != 1).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")
    ).toPandas().sort_values("cell")
    counts = counted[["n0", "n1"]].to_numpy(np.int64)
    by_class = counts.sum(axis=0)
    weights = np.where(by_class > 0, by_class.sum() / (2.0 * np.maximum(by_class, 1)), 0.0)
    cells = spark.sparkContext.broadcast((counted["cell"].to_numpy(np.int64), counts))
    numbers = spark.range(0, trees, 1, math.ceil(trees / TREES_PER_TASK))
    grown = kept(numbers.mapInPandas(_grow_trees(cells, sizes, weights, seed, min_leaf, max_depth), TREE_SCHEMA))
    importance = grown.select(F.posexplode("importance").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
    total = sum(r["x"] for r in importance) or 1.0
    return Forest(cuts, grown, trees, Vectors.dense([r["x"] / total for r in sorted(importance)]))
