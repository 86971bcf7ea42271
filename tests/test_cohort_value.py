"""Cohort revenue and lifetime value against the customer dimension."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from orderlens import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_running_totals_equal_customer_lifetime_totals(spark, folder):
    base = os.path.join(data_root(), folder)
    ltv = Q.customer_ltv_by_cohort(spark, base)
    last = ltv.groupBy("cohort_month").agg(
        F.max_by("cumulative_net_revenue", "cohort_index").alias("running_net"),
        F.max_by("cumulative_revenue", "cohort_index").alias("running_gross"),
        F.max_by("cohort_size", "cohort_index").alias("size"),
        F.sum("orders").alias("orders"),
    )
    customers = Q.dim_customers(spark, base).filter(F.col("cohort_month").isNotNull())
    dated_orders = (
        Q.fact_orders(spark, base)
        .filter(F.col("order_date_key").isNotNull() & F.col("customer_id").isNotNull())
        .join(customers.select("customer_id", "cohort_month"), on="customer_id")
        .groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").alias("gross"),
            F.sum(F.col("order_revenue") + F.col("return_amount")).alias("net"),
        )
    )
    sizes = customers.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("size"))
    expected = {r["cohort_month"]: r for r in dated_orders.join(sizes, on="cohort_month").collect()}
    got = {r["cohort_month"]: r for r in last.collect()}
    assert got.keys() == expected.keys()
    for month, r in got.items():
        e = expected[month]
        assert r["size"] == e["size"]
        assert r["orders"] == e["orders"]
        assert r["running_gross"] == e["gross"]
        assert r["running_net"] == e["net"]
