"""Discount reconciliation keeps every coded order and every report row exactly once."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from orderlens import queries as Q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_sides_are_kept_whole(spark, folder):
    base = os.path.join(data_root(), folder)
    rec = Q.discount_reconciliation(spark, base)
    totals = rec.agg(
        F.count(F.lit(1)).alias("codes"),
        F.count_distinct("code_key").alias("distinct_codes"),
        F.sum("export_orders").alias("export_orders"),
        F.sum("report_rows").alias("report_rows"),
        F.sum("report_orders").alias("report_orders"),
        F.sum("export_discount_amount").alias("export_discount"),
        F.count_if((F.col("match_status") == "export_only") & (F.col("report_rows") != 0)).alias("bad_export"),
        F.count_if((F.col("match_status") == "report_only") & (F.col("export_orders") != 0)).alias("bad_report"),
        F.count_if(F.col("orders_diff") != F.col("export_orders") - F.col("report_orders")).alias("bad_diff"),
    ).first()
    fact = Q.fact_orders(spark, base).filter(F.col("discount_code").isNotNull())
    report = Q.discount_code_sales_load(spark, base)
    assert totals["codes"] == totals["distinct_codes"]
    assert totals["export_orders"] == fact.count()
    assert totals["export_discount"] == fact.agg(F.sum("discount_amount")).first()[0]
    assert totals["report_rows"] == report.count()
    assert totals["report_orders"] == report.agg(F.sum("discounted_orders")).first()[0]
    assert totals["bad_export"] == totals["bad_report"] == totals["bad_diff"] == 0
