"""Data-quality checks of the built warehouse.

Each check is a small aggregate over the fact or a dimension and returns a
DataFrame; `warehouse_validation` unions them into one report row per check
so a build can fail on any violation with a single action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse


# What the checks read of the fact table.
CHECKED_COLUMNS = ["order_id", "customer_id", "order_date_key", "order_revenue"]


def grain_check(fact: DataFrame) -> DataFrame:
    per_order = row_counts(fact, "order_id")  # the same shuffle as in `duplicate_fact_orders`
    agg = per_order.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total_rows"), F.count("order_id").alias("distinct_orders"))
    return agg.select("total_rows", "distinct_orders",
                      (F.col("total_rows") - F.col("distinct_orders")).alias("extra_rows"))


def orders_without_customer(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("customer_id").isNull()).alias("orders"))


def orders_outside_calendar(fact: DataFrame, dates: DataFrame) -> DataFrame:
    keys = dates.select(F.col("date_key").alias("order_date_key")).distinct()
    missing = fact.select("order_date_key").join(keys, on="order_date_key", how="left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orders"))


def row_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values occurring on two or more rows, with their row counts."""
    return row_counts(df, key).filter(F.col("n_rows") >= 2)


def duplicate_customer_keys(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, "customer_id")


def duplicate_date_keys(dates: DataFrame) -> DataFrame:
    return duplicate_keys(dates, "date_key")


def duplicate_fact_orders(fact: DataFrame) -> DataFrame:
    return duplicate_keys(fact, "order_id")


def orphan_customer_keys(fact: DataFrame, customers: DataFrame) -> DataFrame:
    keys = customers.select("customer_id").distinct()
    missing = fact.select("customer_id").join(keys, on="customer_id", how="left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orders"))


def revenue_reconciliation(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact revenue against the sum of every exported total (re-exports included)."""
    zero = F.lit(0).cast("decimal(18,2)")
    fact_rev = fact.agg(F.sum("order_revenue").alias("v")).scalar()
    raw_rev = lines.agg(F.sum(parse.parse_money("total")).alias("v")).scalar()
    one = fact.sparkSession.range(1)
    return one.select(
        F.coalesce(fact_rev, zero).cast("decimal(18,2)").alias("fact_revenue"),
        F.coalesce(raw_rev, zero).cast("decimal(18,2)").alias("raw_revenue"),
    ).select(
        "fact_revenue", "raw_revenue",
        (F.col("raw_revenue") - F.col("fact_revenue")).cast("decimal(18,2)").alias("difference"),
    )


def warehouse_validation(
    fact: DataFrame, customers: DataFrame, dates: DataFrame, lines: DataFrame
) -> DataFrame:
    """All checks in one report: check_name, violations, passed."""
    def row(name: str, df: DataFrame, value) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), value.cast("bigint").alias("violations"))

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        return row(name, df.agg(F.count(F.lit(1)).alias("n")), F.col("n"))

    parts = [
        row("grain", grain_check(fact), F.col("extra_rows")),
        row("orders_without_customer", orders_without_customer(fact), F.col("orders")),
        row("orders_outside_calendar", orders_outside_calendar(fact, dates), F.col("orders")),
        count_rows("duplicate_customer_ids", duplicate_customer_keys(customers)),
        count_rows("duplicate_date_keys", duplicate_date_keys(dates)),
        row("orphan_customer_ids", orphan_customer_keys(fact, customers), F.col("orders")),
        count_rows("duplicate_orders", duplicate_fact_orders(fact)),
        row("revenue_mismatch", revenue_reconciliation(fact, lines),
            F.when(F.col("difference") != 0, 1).otherwise(0)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)
