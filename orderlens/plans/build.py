"""Build the whole warehouse: staging, star schema, derived views and checks.

Tables are written in dependency order, each one read back from its files
before the tables that depend on it are built (`Star.materialize`): the
staging order table feeds the customer dimension and the fact table, the
fact table feeds the calendar, locations, cohorts and views, and the
checks run over the written tables.  The result lists every written table
with its path and row count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from orderlens.plans import cohort, kpis, quality, star

# Tables of the schema in build order (staging first).
SCHEMA_ORDER = [
    "orders", "current_lines", "dim_customers", "fact_full", "fact_orders", "fact_orders_cohort",
    "dim_date", "dim_location", "dim_products", "order_products",
]


def build_warehouse(lines: DataFrame, returns: DataFrame, inventory: DataFrame, out_dir: str) -> DataFrame:
    s = star.Star(lines, returns)
    written: list[tuple[str, str]] = []

    def put(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        written.append((name, path))
        return df.sparkSession.read.parquet(path)

    for key in SCHEMA_ORDER:
        s.materialize(key, os.path.join(out_dir, key))
        written.append((key, os.path.join(out_dir, key)))
    put("location_shipping_zones", star.location_shipping_zones(s.dim_location))
    put("junk_line_names", star.junk_line_names(s.current_lines, s.dim_products))
    put("orders_cohort", cohort.orders_cohort(s.fact_orders, s.dim_customers))
    put("cohort_retention", cohort.cohort_retention(s.fact_orders_cohort))
    put("cohort_retention_mod12", cohort.cohort_retention_mod12(s.fact_orders_cohort))
    put("customer_ltv_by_cohort", cohort.customer_ltv_by_cohort(s.fact_orders_cohort, s.dim_customers))
    put("customer_kpis", kpis.customer_kpis(s.dim_customers))
    put("monthly_revenue", kpis.monthly_revenue(s.fact_orders))
    put("order_behavior_metrics", kpis.order_behavior_metrics(s.fact_orders))
    put("geographic_performance", kpis.geographic_performance(s.fact_orders))
    put("discount_code_usage", kpis.discount_code_usage(s.fact_orders))
    put("inventory_health", kpis.inventory_health(inventory, s.dim_products))
    put("warehouse_validation", quality.warehouse_validation(s.fact_orders, s.dim_customers, s.dim_date, s.lines))
    spark = lines.sparkSession
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(rows, "artefact string, path string, rows bigint")
