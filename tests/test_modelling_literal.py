"""The literal modelling table against the canonical one."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from orderlens import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_single_order_customers_have_the_same_features(spark, folder):
    base = os.path.join(data_root(), folder)
    canonical = Q.first_order_features(spark, base)
    literal = Q.first_order_features_literal(spark, base)
    assert literal.columns == canonical.columns
    # With one order, "earliest non-null across the orders" reads that order,
    # so single-order customers are in both tables with the same row.  Others
    # may differ, also in membership: the literal first-order total can come
    # from a later order and decide the zero-total exclusion.
    a = canonical.filter(F.col("repeat") == 0).collect()
    b = literal.filter(F.col("repeat") == 0).collect()
    assert len(a) > 0
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    labels = canonical.select("email", F.col("repeat").alias("r1")).join(
        literal.select("email", F.col("repeat").alias("r2")), on="email"
    )
    assert labels.filter(F.col("r1") != F.col("r2")).count() == 0
