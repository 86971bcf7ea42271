"""Star schema: orders fact, customer / date / location / product dimensions
and the line-item bridge.

Design notes:

* Orders are resolved to order grain first (`orders.order_rollup`), then the
  customer dimension is aggregated from them by email key, and only then is
  the fact keyed: no circular dependency, one row per order even when the
  email sits on the first line only or is written in several ways.
* The customer key is the dense rank of the email key.  It is computed by
  `operators.numbering.dense_number` (range partitioning + offsets), not by
  an unpartitioned window that would funnel every customer into one task.
* The fact joins the customer dimension on the email key.  One reseller
  account can own a large share of the orders; adaptive skew-join handling
  splits that key's partition.  The acquisition cohort month rides along on
  the same join (it is the dimension's first order month), so the cohort
  columns need no second pass over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import geography, parse, products
from orderlens.operators.numbering import dense_number
from orderlens.operators.ratios import ratio
from orderlens.plans.orders import current_lines, order_rollup, returns_by_order


def orders_with_returns(lines: DataFrame, returns: DataFrame, *extra: str) -> DataFrame:
    """Order-grain records with their returned amount (0 when none) and `extra` columns of the rollup."""
    r = order_rollup(lines)
    typed = r.select(
        "order_name",
        parse.email_key("email").alias("email_key"),
        parse.leading_date("paid_at").alias("order_date"),
        parse.parse_money("total").alias("total"),
        "product_count",
        "sample_count",
        "package_protection_flag",
        F.coalesce(F.col("discount_amount_sum"), F.lit(0).cast("decimal(18,2)"))
        .cast("decimal(18,2)").alias("discount_amount"),
        F.when(F.col("discount_code") != "", F.col("discount_code")).alias("discount_code"),
        F.col("shipping_province").alias("state"),
        *extra,
    )
    ret = returns_by_order(returns).select("order_name", "return_amount")
    return typed.join(ret, on="order_name", how="left").withColumn(
        "return_amount",
        F.coalesce(F.col("return_amount"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)"),
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """First order date, number of orders and lifetime sums per email key."""
    with_key = orders.filter(F.col("email_key").isNotNull())
    both = F.col("total").isNotNull() & F.col("return_amount").isNotNull()
    return with_key.groupBy("email_key").agg(
        F.min("order_date").alias("first_order_date"),
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("total").alias("lifetime_revenue"),
        F.sum("return_amount").alias("lifetime_returns"),
        F.sum(F.when(both, F.col("total") + F.col("return_amount"))).alias("net_lifetime_revenue"),
    )


def dim_customers(orders: DataFrame) -> DataFrame:
    """One row per email key with surrogate id, first order, cohort and lifetime sums."""
    return customer_columns(number_customers(customer_totals(orders)))


def number_customers(totals: DataFrame) -> DataFrame:
    """Add the customer id, the rank of the email key."""
    return dense_number(totals, ["email_key"], "customer_id")


def customer_columns(numbered: DataFrame) -> DataFrame:
    """The customer dimension from numbered totals."""
    return numbered.select(
        "customer_id",
        F.col("email_key").alias("email"),
        "first_order_date",
        F.trunc("first_order_date", "MM").alias("cohort_month"),
        (F.col("num_orders") > 1).alias("repeat_customer"),
        "num_orders",
        F.round("lifetime_revenue", 2).cast("decimal(18,2)").alias("lifetime_revenue"),
        F.round("lifetime_returns", 2).cast("decimal(18,2)").alias("lifetime_returns"),
        F.round("net_lifetime_revenue", 2).cast("decimal(18,2)").alias("net_lifetime_revenue"),
        ratio(F.col("lifetime_revenue"), F.col("num_orders"), 2).alias("avg_order_revenue"),
    )


FACT_COLUMNS = [
    "order_id", "customer_id", "order_date_key", "order_revenue", "product_count",
    "sample_count", "package_protection_flag", "discount_flag", "discount_code",
    "discount_amount", "return_flag", "return_amount", "state",
]


def fact_orders_full(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact columns plus the customer's cohort month (`_cohort_month`)."""
    keys = customers.select(
        F.col("email").alias("email_key"), "customer_id", F.col("cohort_month").alias("_cohort_month")
    )
    joined = orders.join(keys, on="email_key", how="left")
    return joined.select(
        F.col("order_name").alias("order_id"),
        "customer_id",
        F.col("order_date").alias("order_date_key"),
        F.col("total").alias("order_revenue"),
        F.col("product_count").cast("bigint").alias("product_count"),
        F.col("sample_count").cast("bigint").alias("sample_count"),
        "package_protection_flag",
        (F.col("discount_amount") > 0).alias("discount_flag"),
        "discount_code",
        "discount_amount",
        (F.col("return_amount") < 0).alias("return_flag"),
        "return_amount",
        "state",
        "_cohort_month",
    )


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return fact_orders_full(orders, customers).select(*FACT_COLUMNS)


def with_cohort_columns(fact_full: DataFrame) -> DataFrame:
    """Add cohort_month, true elapsed cohort_index and cohort_index_mod12.

    All three are null when the order has no customer or no date.
    """
    known = F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull()
    cohort = F.when(known, F.col("_cohort_month"))
    d = F.col("order_date_key")
    index = (F.year(d) - F.year(cohort)) * 12 + (F.month(d) - F.month(cohort))
    return fact_full.select(
        *FACT_COLUMNS,
        cohort.alias("cohort_month"),
        index.cast("int").alias("cohort_index"),
        F.pmod(index, F.lit(12)).cast("int").alias("cohort_index_mod12"),
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """Every day from the first to the last order date (no rows when there are none)."""
    bounds = fact.agg(F.min("order_date_key").alias("lo"), F.max("order_date_key").alias("hi"))
    days = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_key")
    )
    d = F.col("date_key")
    return days.select(
        "date_key",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
    )


def dim_location(fact: DataFrame) -> DataFrame:
    """One row per distinct non-empty state text with census and market rollups.

    The state is free text in the export, so its distinct values are numbered
    like the other dimension keys (range partitions plus offsets), not by a
    single ordered window.
    """
    states = fact.filter(F.col("state").isNotNull() & (F.col("state") != "")).select("state").distinct()
    s = F.col("state")
    return dense_number(states, ["state"], "location_id").select(
        F.col("location_id").cast("bigint").alias("location_id"),
        "state",
        geography.census_division(s).alias("division"),
        geography.census_region(s).alias("region"),
        geography.market_tier(s).alias("market_tier"),
    )


def location_shipping_zones(locations: DataFrame) -> DataFrame:
    return locations.select("state", geography.shipping_zone(F.col("state")).alias("shipping_zone"))


def dim_products(current: DataFrame) -> DataFrame:
    """Distinct product names (junk lines removed), numbered in code-point order."""
    names = (
        current.select(F.col("lineitem_name").alias("raw_product_name"))
        .filter(products.is_product_name(F.col("raw_product_name")))
        .distinct()
    )
    numbered = dense_number(names, ["raw_product_name"], "product_id")
    return numbered.select(
        "product_id",
        "raw_product_name",
        products.product_category(F.col("raw_product_name")).alias("product_category"),
    )


def order_products(current: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Current lines joined to their product, package-protection lines left out."""
    kept = product_dim.filter(~F.col("product_category").ilike("%package protection%"))
    price = parse.parse_money("lineitem_price")
    qty = parse.parse_int("lineitem_quantity")
    joined = current.join(kept, current["lineitem_name"] == kept["raw_product_name"], "inner")
    return joined.select(
        "line_uid",
        F.col("name").alias("order_id"),
        "product_id",
        "raw_product_name",
        "product_category",
        price.alias("lineitem_price"),
        qty.alias("lineitem_quantity"),
        (price * qty.cast("decimal(10,0)")).cast("decimal(28,2)").alias("lineitem_revenue"),
    )


def junk_line_names(current: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Names left out of the product dimension, with line counts and quantities."""
    per_name = current.groupBy("lineitem_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(parse.parse_int("lineitem_quantity")).cast("bigint").alias("quantity"),
    )
    dim_names = product_dim.select(F.col("raw_product_name").alias("lineitem_name"))
    return per_name.join(dim_names, on="lineitem_name", how="left_anti")


class Star:
    """The star schema of one export, built lazily and shared between tables."""

    def __init__(self, lines: DataFrame, returns: DataFrame):
        self.lines = lines
        self.returns = returns
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def use(self, **tables: DataFrame) -> None:
        """Take some tables as given, e.g. from storage, instead of building them."""
        self._memo |= tables

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: orders_with_returns(self.lines, self.returns))

    @property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: dim_customers(self.orders))

    @property
    def fact_full(self) -> DataFrame:
        return self._get("fact_full", lambda: fact_orders_full(self.orders, self.dim_customers))

    @property
    def fact_orders(self) -> DataFrame:
        return self._get("fact_orders", lambda: self.fact_full.select(*FACT_COLUMNS))

    @property
    def fact_orders_cohort(self) -> DataFrame:
        return self._get("fact_orders_cohort", lambda: with_cohort_columns(self.fact_full))

    @property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dim_date(self.fact_orders))

    @property
    def dim_location(self) -> DataFrame:
        return self._get("dim_location", lambda: dim_location(self.fact_orders))

    @property
    def current_lines(self) -> DataFrame:
        return self._get("current_lines", lambda: current_lines(self.lines))

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: dim_products(self.current_lines))

    @property
    def order_products(self) -> DataFrame:
        return self._get("order_products", lambda: order_products(self.current_lines, self.dim_products))

    def materialize(self, key: str, path: str) -> DataFrame:
        """Write one table of the schema to `path` and use the written copy from then on.

        Later tables read the written copy, so their lineage starts at the
        file, and a lost executor costs a re-read instead of a rebuild.
        """
        df = getattr(self, key)
        df.write.mode("errorifexists").parquet(path)
        self._memo[key] = df.sparkSession.read.parquet(path)
        return self._memo[key]
