"""The whole warehouse build writes the same tables the standalone jobs return."""

import os

from compare import normalized
from conftest import data_root
from orderlens import queries as Q
from orderlens.plans.build import build_warehouse
from orderlens.sources.tables import Inputs

CHECKED = [
    "dim_customers", "fact_orders", "fact_orders_cohort", "dim_date", "dim_location", "dim_products",
    "order_products", "cohort_retention", "customer_ltv_by_cohort", "customer_kpis", "monthly_revenue", "geographic_performance",
    "discount_code_usage", "inventory_health", "warehouse_validation", "junk_line_names",
]


def test_build_matches_standalone_jobs(spark, scratch_dir):
    base = os.path.join(data_root(), "odd")
    i = Inputs(spark, base)
    out = os.path.join(scratch_dir, "warehouse")
    report = {r["artefact"]: r for r in
              build_warehouse(i.order_lines, i.order_returns, i.inventory_snapshot, out).collect()}
    for name in CHECKED:
        written = spark.read.parquet(report[name]["path"])
        expected = getattr(Q, name)(spark, base)
        assert written.columns == expected.columns, name
        assert normalized(written.collect()) == normalized(expected.collect()), name
        assert report[name]["rows"] == expected.count(), name
