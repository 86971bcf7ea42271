"""KPI views over the star schema and the inventory report.

All averages and rates are exact decimal ratios rounded half away from zero
(`operators.ratios`); sums skip nulls as SQL sums do.  Distinct-customer
counts use Spark's two-phase distinct aggregation, which combines map-side
and so tolerates a state or month that holds a large share of the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse
from orderlens.operators.ratios import rate, ratio


def customer_kpis(customers: DataFrame) -> DataFrame:
    """One-row summary of the customer base."""
    agg = customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("repeat_customer")).alias("repeat_customers"),
        F.sum("net_lifetime_revenue").alias("_net"),
        F.count("net_lifetime_revenue").alias("_net_n"),
        F.sum("num_orders").alias("_orders"),
        F.sum("lifetime_returns").alias("_returns"),
    )
    return agg.select(
        "total_customers",
        "repeat_customers",
        ratio(F.col("_net"), F.col("_net_n"), 2).alias("avg_lifetime_value"),
        ratio(F.col("_net"), F.col("_orders"), 2).alias("avg_order_value"),
        rate(F.col("repeat_customers"), F.col("total_customers"), 3).alias("repeat_rate"),
        ratio(F.col("_orders"), F.col("total_customers"), 2).alias("avg_num_orders"),
        F.col("_net").cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("_returns").cast("decimal(18,2)").alias("total_returns"),
    )


def _behaviour_aggs():
    """Shared order-behaviour aggregates (sums and counts, ratios later)."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum("product_count").alias("_products"),
        F.count("product_count").alias("_products_n"),
        F.sum("sample_count").alias("_samples"),
        F.count("sample_count").alias("_samples_n"),
        F.count_if(F.col("discount_flag")).alias("_discount"),
        F.count_if(F.col("package_protection_flag")).alias("_protected"),
        F.count_if(F.col("return_flag")).alias("_returned"),
        F.sum("order_revenue").alias("_revenue"),
        F.count("order_revenue").alias("_revenue_n"),
    ]


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and order behaviour per calendar month of the order date."""
    d = F.col("order_date_key")
    both = F.col("order_revenue").isNotNull() & F.col("return_amount").isNotNull()
    dated = fact.filter(d.isNotNull()).withColumn("year", F.year(d)).withColumn("month", F.month(d))
    agg = dated.groupBy("year", "month").agg(
        *_behaviour_aggs(),
        F.min(F.rpad(F.date_format(d, "MMMM"), 9, " ")).alias("month_name"),
        F.sum(F.when(both, F.col("order_revenue") + F.col("return_amount"))).alias("_net"),
    )
    return agg.select(
        "year",
        "month",
        "month_name",
        F.col("_n").alias("total_orders"),
        ratio(F.col("_revenue"), F.col("_n"), 2).alias("avg_order_value"),
        F.round("_net", 2).cast("decimal(18,2)").alias("net_revenue"),
        ratio(F.col("_products"), F.col("_products_n"), 2).alias("avg_products_per_order"),
        ratio(F.col("_samples"), F.col("_samples_n"), 2).alias("avg_samples_per_order"),
        rate(F.col("_discount"), F.col("_n")).alias("discount_usage_rate"),
        rate(F.col("_protected"), F.col("_n")).alias("package_protection_rate"),
    )


def order_behavior_metrics(fact: DataFrame) -> DataFrame:
    """One-row summary of order behaviour over all fact orders."""
    agg = fact.agg(*_behaviour_aggs())
    return agg.select(
        ratio(F.col("_products"), F.col("_products_n"), 2).alias("avg_products_per_order"),
        ratio(F.col("_samples"), F.col("_samples_n"), 2).alias("avg_samples_per_order"),
        rate(F.col("_discount"), F.col("_n")).alias("discount_usage_rate"),
        rate(F.col("_protected"), F.col("_n")).alias("package_protection_rate"),
        rate(F.col("_returned"), F.col("_n")).alias("returns_rate"),
        ratio(F.col("_revenue"), F.col("_revenue_n"), 2).alias("avg_order_revenue"),
    )


def _with_state(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("state").isNotNull() & (F.col("state") != ""))


def geographic_performance(fact: DataFrame) -> DataFrame:
    """Order behaviour per shipping state (exact text)."""
    agg = _with_state(fact).groupBy("state").agg(
        F.count_distinct("customer_id").alias("total_customers"), *_behaviour_aggs()
    )
    return agg.select(
        "state",
        "total_customers",
        F.col("_n").alias("num_orders"),
        ratio(F.col("_products"), F.col("_products_n"), 2).alias("avg_products_per_order"),
        ratio(F.col("_samples"), F.col("_samples_n"), 2).alias("avg_samples_per_order"),
        ratio(F.col("_revenue"), F.col("_revenue_n"), 2).alias("avg_order_revenue"),
        rate(F.col("_discount"), F.col("_n")).alias("discount_usage_rate"),
        rate(F.col("_protected"), F.col("_n")).alias("package_protection_rate"),
        rate(F.col("_returned"), F.col("_n")).alias("returns_rate"),
    )


# Relative standard error target of the approximate distinct counts.
APPROX_RSD = 0.02


def monthly_active_customers_approx(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct buying customers (HyperLogLog++) and exact orders per month."""
    known = fact.filter(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
    return known.groupBy(F.trunc("order_date_key", "MM").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def state_customers_approx(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct customers and exact orders per shipping state."""
    return _with_state(fact).groupBy("state").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.count(F.lit(1)).alias("num_orders"),
    )


def discount_code_usage(fact: DataFrame) -> DataFrame:
    """Orders, customers, revenue and discount per code (trimmed, case-insensitive)."""
    coded = fact.filter(F.col("discount_code").isNotNull()).withColumn(
        "code_key", F.lower(F.trim(F.col("discount_code")))
    )
    return coded.groupBy("code_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("order_revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("discount_amount").cast("decimal(18,2)").alias("discount_amount"),
    )


def discount_reconciliation(usage: DataFrame, report: DataFrame) -> DataFrame:
    """Discount-code use in the export beside the sales-by-discount-code report.

    `usage` is `discount_code_usage` of the fact table; `report` the accepted
    rows of the typed report load.  Report rows are keyed like the export
    (trimmed, lower case) and summed per key, since one code can be written
    in more than one way.  The report writes discounts as negative amounts;
    they are negated here so both sides count a discount as positive.  A code
    found on one side only is kept with zeros on the other, and `match_status`
    says which side it came from.  Both sides are aggregated to one row per
    code before the outer join, so the join never sees orders.
    """
    rep = report.groupBy(F.lower(F.trim(F.col("discount_name"))).alias("code_key")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("discounted_orders").alias("_orders"),
        (-F.sum("applied_discounts")).alias("_discount"),
        F.sum("total_sales").alias("_total_sales"),
    )
    joined = usage.withColumn("_in_export", F.lit(True)).join(rep, on="code_key", how="full")
    zero = F.lit(0).cast("decimal(18,2)")

    def money(c: str) -> Column:
        return F.coalesce(F.col(c), zero).cast("decimal(18,2)")

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    status = (
        F.when(F.col("_in_export").isNull(), "report_only")
        .when(F.col("_rows").isNull(), "export_only")
        .otherwise("both")
    )
    return joined.select(
        "code_key",
        status.alias("match_status"),
        count("orders").alias("export_orders"),
        count("customers").alias("export_customers"),
        money("revenue").alias("export_revenue"),
        money("discount_amount").alias("export_discount_amount"),
        count("_rows").alias("report_rows"),
        count("_orders").alias("report_orders"),
        money("_discount").alias("report_discount_amount"),
        money("_total_sales").alias("report_total_sales"),
        (count("orders") - count("_orders")).alias("orders_diff"),
        (money("discount_amount") - money("_discount")).cast("decimal(18,2)").alias("discount_diff"),
    )


def funnel_conversion(funnel: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly conversion funnel with stage rates, beside the export's orders of the month.

    `funnel` is the accepted rows of the typed funnel load (one row per
    month).  Stage rates are cart additions per session, checkouts reached
    per cart addition and completed checkouts per checkout reached, to 4
    places; the conversion rate is recomputed from the counts to the
    report's 8 places and shown beside the reported one.  `export_orders`
    counts fact orders dated in the funnel row's calendar month, so
    `orders_per_completed_checkout` relates the shop's own completed
    checkouts to the orders the export holds.  The fact table is reduced to
    one row per month before the join.
    """
    dated = fact.filter(F.col("order_date_key").isNotNull())
    per_month = dated.groupBy(F.trunc("order_date_key", "MM").alias("_m")).agg(
        F.count(F.lit(1)).alias("_orders")
    )
    joined = funnel.withColumn("_m", F.trunc("month", "MM")).join(per_month, on="_m", how="left")
    sessions = F.col("sessions")
    carts = F.col("sessions_cart_additions")
    reached = F.col("sessions_reached_checkout")
    completed = F.col("sessions_completed_checkout")
    orders = F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint")
    recomputed = rate(completed, sessions, 8)
    return joined.select(
        "month",
        "sessions",
        "sessions_cart_additions",
        "sessions_reached_checkout",
        "sessions_completed_checkout",
        rate(carts, sessions, 4).alias("cart_rate"),
        rate(reached, carts, 4).alias("checkout_rate"),
        rate(completed, reached, 4).alias("completion_rate"),
        recomputed.alias("conversion_rate"),
        F.col("conversion_rate").alias("reported_conversion_rate"),
        (recomputed - F.col("conversion_rate")).cast("decimal(12,8)").alias("conversion_rate_diff"),
        orders.alias("export_orders"),
        rate(orders, completed, 3).alias("orders_per_completed_checkout"),
    )


# Categories left out of the sell-through report.
INVENTORY_EXCLUDED_CATEGORIES = ["Other", "Sample", "Gift Card", "Package Protection"]


def inventory_health(inventory: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Sell-through percentage per product category."""
    start = parse.parse_int("starting_inventory_units")
    sold = parse.parse_int("inventory_units_sold")
    stocked = inventory.select("product_title", start.alias("_start"), sold.alias("_sold")).filter(
        F.col("_start") > 0
    )
    cats = product_dim.filter(~F.col("product_category").isin(INVENTORY_EXCLUDED_CATEGORIES)).select(
        F.col("raw_product_name").alias("product_title"), "product_category"
    )
    agg = stocked.join(cats, on="product_title", how="inner").groupBy("product_category").agg(
        F.sum("_sold").cast("bigint").alias("total_units_sold"),
        F.sum("_start").cast("bigint").alias("total_starting_inventory"),
    )
    return agg.select(
        "product_category",
        "total_units_sold",
        "total_starting_inventory",
        ratio(F.col("total_units_sold") * 100, F.col("total_starting_inventory"), 1, precision=10)
        .alias("sell_through_pct"),
    )
