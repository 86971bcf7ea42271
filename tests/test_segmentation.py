"""Silhouette, k-means and segment naming against brute-force versions on small built inputs."""

import math
import os

import numpy as np
import pytest

from conftest import data_root
from orderlens.plans.rfm import Customers


def brute_silhouette(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        out[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return out


def _points(spark, x, labels):
    rows = [(f"p{i}", int(labels[i]), *map(float, x[i])) for i in range(len(x))]
    return spark.createDataFrame(rows, ["id", "cluster", "a", "b", "c"])


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def test_stored_customers_are_the_same_and_leave_the_export_alone(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "order_lines.parquet"))
    stored, plain = Customers(lines, store=True), Customers(lines)
    assert "order_lines" not in stored.features._jdf.queryExecution().toString()
    assert sorted(stored.paying.collect()) == sorted(plain.paying.collect())
