"""Acquisition cohorts and retention.

Two month offsets exist and both are kept:

* `orders_cohort.cohort_index` is day-precise: whole months elapsed from the
  customer's first order date (2024-01-31 to 2024-02-29 is 0 months);
* the fact's `cohort_index` compares month-truncated dates (true elapsed
  calendar months), with `cohort_index_mod12` folding it modulo 12 as the
  original retention view reported it.

Retention counts distinct customers per cell.  Rather than two COUNT
DISTINCT aggregates over the fact, the (cohort, offset, customer) triples
are de-duplicated once (map-side combined) and then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ratios import rate, ratio


def day_precise_months(start: Column, end: Column) -> Column:
    """Whole months from `start` to `end`: a month counts once its day of month is reached."""
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return months - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)


def orders_cohort(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Order month, acquisition month and day-precise offset per fact order.

    A customer's first date is the customer dimension's first order date.
    Orders without a customer form one shared group whose first date is a
    single scalar aggregate.
    """
    firsts = customers.select("customer_id", F.col("first_order_date").alias("_first"))
    anonymous_first = (
        fact.filter(F.col("customer_id").isNull()).agg(F.min("order_date_key")).scalar()
    )
    joined = fact.select("order_id", "customer_id", "order_date_key").join(
        firsts, on="customer_id", how="left"
    )
    first = F.when(F.col("customer_id").isNull(), anonymous_first).otherwise(F.col("_first"))
    d = F.col("order_date_key")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date_key",
        F.trunc(d, "MM").alias("order_month"),
        F.when(d.isNotNull(), F.trunc(first, "MM")).alias("cohort_month"),
        day_precise_months(first, d).cast("int").alias("cohort_index"),
    )


def _retention(cells: DataFrame) -> DataFrame:
    """cells: distinct (cohort_month, cohort_index, customer_id)."""
    counts = cells.groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("retained_customers")
    )
    sizes = counts.filter(F.col("cohort_index") == 0).select(
        "cohort_month", F.col("retained_customers").alias("total_customers")
    )
    return counts.join(sizes, on="cohort_month", how="left").select(
        "cohort_month",
        "cohort_index",
        "retained_customers",
        "total_customers",
        rate(F.col("retained_customers"), F.col("total_customers"), 3).alias("retention_rate"),
    )


def cohort_retention(fact_cohort: DataFrame) -> DataFrame:
    """Retention by cohort month and true elapsed month offset."""
    cells = (
        fact_cohort.filter(F.col("cohort_month").isNotNull())
        .select("cohort_month", "cohort_index", "customer_id")
        .distinct()
    )
    return _retention(cells)


def cohort_retention_mod12(fact_cohort: DataFrame) -> DataFrame:
    """Retention with the offset folded modulo 12 (months 2, 14, 26 share a cell)."""
    cells = (
        fact_cohort.filter(F.col("cohort_month").isNotNull())
        .select("cohort_month", F.col("cohort_index_mod12").alias("cohort_index"), "customer_id")
        .distinct()
    )
    return _retention(cells)


def customer_ltv_by_cohort(fact_cohort: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per acquisition cohort and elapsed month, running totals and LTV.

    Each cell (cohort month, true elapsed month offset) holds the cohort's
    orders, buying customers, revenue and net revenue (after returns) in that
    offset.  The cumulative columns run over the offsets in order, and
    cumulative net revenue divided by the cohort's size is the average
    lifetime value the cohort has reached by that month.  Offsets in which no
    cohort customer ordered have no row; the running totals do not change
    there.

    Revenue is summed per (cohort, offset, customer) first, a map-side
    combined aggregation, so buying customers are counted without a separate
    COUNT DISTINCT pass.  Cohort sizes come from the customer dimension (one
    row per customer).  The running window is partitioned by cohort and runs
    over the aggregated cells (cohorts x offsets), never over orders.
    """
    net = F.col("order_revenue") + F.col("return_amount")
    per_customer = (
        fact_cohort.filter(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", "cohort_index", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum("order_revenue").alias("_revenue"),
            F.sum(net).alias("_net"),
        )
    )
    cells = per_customer.groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_orders").alias("orders"),
        F.sum("_revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("_net").cast("decimal(18,2)").alias("net_revenue"),
    )
    sizes = (
        customers.filter(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    running = (
        Window.partitionBy("cohort_month")
        .orderBy("cohort_index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_totals = cells.join(sizes, on="cohort_month", how="left").select(
        "cohort_month",
        "cohort_index",
        "cohort_size",
        "active_customers",
        "orders",
        "revenue",
        "net_revenue",
        F.sum("revenue").over(running).alias("_cum_revenue"),
        F.sum("net_revenue").over(running).alias("_cum_net"),
    )
    return with_totals.select(
        "cohort_month",
        "cohort_index",
        "cohort_size",
        "active_customers",
        "orders",
        "revenue",
        "net_revenue",
        F.col("_cum_revenue").cast("decimal(18,2)").alias("cumulative_revenue"),
        F.col("_cum_net").cast("decimal(18,2)").alias("cumulative_net_revenue"),
        ratio(F.col("_cum_net"), F.col("cohort_size"), 2).alias("cumulative_ltv"),
    )
