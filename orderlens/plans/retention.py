"""Whether, when and with what customers come back.

Every figure starts from aggregates that combine before the shuffle, so a reseller with a
large share of all orders doesn't land in one task.  What follows the aggregates is one row
per customer, category or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import products
from orderlens.functions.pseudonym import customer_hash
from orderlens.operators.ratios import rate
from orderlens.plans.rfm import base_orders

_DAY_MICROS = 86_400_000_000


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods between two instants."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(_DAY_MICROS)).cast("int")


def _first_two_orders(orders: DataFrame, *fields: str) -> DataFrame:
    """Each customer's first two orders with their place, by time, ties by order name.

    The limit on the row number is applied before the shuffle as well: two orders a customer and task travel.
    """
    base = base_orders(orders).select(F.col("email_key").alias("email"), "created_utc", "order_name", *fields)
    place = F.row_number().over(Window.partitionBy("email").orderBy("created_utc", "order_name"))
    return base.withColumn("place", place).filter(F.col("place") <= 2)


def _first_and_second(orders: DataFrame) -> DataFrame:
    """When each customer ordered first and second; `second` is null after one order."""
    return _first_two_orders(orders).groupBy("email").agg(
        F.min("created_utc").alias("first"), F.max(F.when(F.col("place") == 2, F.col("created_utc"))).alias("second")
    )


def second_order_timing(orders: DataFrame, paying: DataFrame) -> DataFrame:
    """Share of paying customers with a second order by day since the first (Kaplan-Meier).

    A customer with one order is censored: known only not to have returned by the latest order
    of all.  `repeat_share` = 1 - product of (1 - second_orders / at_risk) over the days so far.
    One row per day on which a second order was placed.
    """
    end = F.coalesce("second", base_orders(orders).agg(F.max("created_utc")).scalar())
    per_day = (
        _first_and_second(orders).join(paying.select("email"), "email", "left_semi").groupBy(whole_days(F.col("first"), end).alias("day"))
        .agg(F.count(F.lit(1)).alias("leaving"), F.count("second").alias("second_orders"))
    )
    # One row for each day since the shop's first order, so a single ordered window is enough.
    later, earlier = (Window.orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.desc("day"), F.asc("day")))
    risk = per_day.withColumn("at_risk", F.sum("leaving").over(later))
    staying = 1 - F.col("second_orders") / F.col("at_risk")
    kept = F.when(F.min(staying).over(earlier) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(staying > 0, F.ln(staying))).over(earlier)))
    return risk.withColumn("repeat_share", 1 - kept).filter("second_orders > 0").select("day", "at_risk", "second_orders", "repeat_share")


RECENT_DAYS = 90


def _month_number(at: Column) -> Column:
    """Number of the UTC calendar month since the year 0."""
    utc = F.to_utc_timestamp(at, F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def lifecycle_flow(orders: DataFrame, paying: DataFrame) -> DataFrame:
    """Paying customers by their state at the start and at the end of every month.

    A customer with one order is `recent` for RECENT_DAYS whole days and `lapsed` after that, with two
    or more orders `repeat`.  Only three months matter for a customer: those of the first order, of
    lapsing and of the second order.  Customers are counted by these before they are spread over months.
    """
    lapse = F.timestamp_micros(F.unix_micros("first") + F.lit((RECENT_DAYS + 1) * _DAY_MICROS - 1))
    alike = (
        _first_and_second(orders).join(paying.select("email"), "email", "left_semi")
        .groupBy(_month_number(F.col("first")).alias("start"), _month_number(lapse).alias("lapse"), _month_number(F.col("second")).alias("return"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    last = paying.agg(_month_number(F.max("last_order"))).scalar()
    months = alike.select("*", F.explode(F.sequence("start", last)).alias("number"))

    def state(month: Column) -> Column:
        """State at the first instant of a month, from the months before it."""
        return F.when(F.col("return") < month, "repeat").when(F.col("lapse") < month, "lapsed").when(F.col("start") < month, "recent").otherwise("none")

    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return months.groupBy(month.alias("month"), state(F.col("number")).alias("from_state"), state(F.col("number") + 1).alias("to_state")).agg(
        F.sum("customers").alias("customers")
    )


def second_order_products(orders: DataFrame, paying: DataFrame, lines: DataFrame) -> DataFrame:
    """What customers buy in their second order, by each product of their first one.

    `lines` are the current export lines.  Names that differ in case or outer white space are one product.
    `share` is the part of the first product's buyers who then buy the second one; `lift` compares it
    with the part of all returning customers who do.
    """
    returning = _first_and_second(orders).filter("second is not null").join(paying.select("email"), "email", "left_semi")
    name = F.col("lineitem_name")
    held = lines.filter(products.is_product_name(name) & ~products.product_category(name).ilike("%package protection%")).select(
        F.col("name").alias("order_name"), F.lower(F.regexp_replace(name, r"^\s+|\s+$", "")).alias("product")
    )
    bought = _first_two_orders(orders).join(returning.select("email"), "email", "left_semi").join(held, "order_name").select("email", "place", "product").distinct()
    first = bought.filter("place = 1").select("email", F.col("product").alias("first_product"))
    second = bought.filter("place = 2").select("email", F.col("product").alias("second_product"))
    pairs = first.join(second, "email").groupBy("first_product", "second_product").agg(F.count(F.lit(1)).alias("customers"))
    buyers = lambda side, product, count: side.groupBy(product).agg(F.count(F.lit(1)).alias(count))
    share = F.col("customers") / F.col("first_buyers")
    return (
        pairs.join(buyers(first, "first_product", "first_buyers"), "first_product").join(buyers(second, "second_product", "second_buyers"), "second_product")
        .select(
            "first_product", "second_product", "customers", "first_buyers", "second_buyers", share.alias("share"),
            (share / (F.col("second_buyers") / returning.agg(F.count(F.lit(1))).scalar())).alias("lift"),
        )
    )


def comp_to_paid_conversion(orders: DataFrame) -> DataFrame:
    """Customers whose first order was free, with their first paid order if there is one.

    The first order overall and the first paid one are minima over (time, order name) in one
    aggregation per customer; no order history is sorted.
    """
    free, paid = F.col("total") == 0, F.col("total") > 0
    event = F.struct("created_utc", "order_name", "total", "discount_code")
    per_customer = base_orders(orders).groupBy(F.col("email_key").alias("email")).agg(
        F.min(event).alias("first"), F.min(F.when(paid, event)).alias("paid"),
        F.count_if(free).alias("comp_orders"), F.sum(F.when(paid, F.col("total"))).alias("revenue"),
    )
    return per_customer.filter(F.col("first.total") == 0).select(
        "email", F.col("first.order_name").alias("comp_order"), products.discount_bucket(F.col("first.discount_code")).alias("bucket"), "comp_orders",
        F.col("paid").isNotNull().alias("converted"), F.col("paid.order_name").alias("paid_order"),
        whole_days(F.col("first.created_utc"), F.col("paid.created_utc")).alias("days_to_paid"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("paid_revenue"),
    )


def product_repeat_purchase(fact: DataFrame, order_products: DataFrame) -> DataFrame:
    """Buyers, rebuyers and returning starters per product category.

    Each order is reduced to its set of categories first; the number of categories is small.
    """
    held = order_products.groupBy("order_id").agg(F.collect_set("product_category").alias("categories"))
    orders = fact.filter("customer_id is not null and order_date_key is not null").select("order_id", "customer_id", "order_date_key").join(held, "order_id", "left")
    bought = orders.select("customer_id", F.explode("categories").alias("product_category")).groupBy("customer_id", "product_category").agg(F.count(F.lit(1)).alias("orders"))
    buyers = bought.groupBy("product_category").agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") > 1).alias("rebuyers"))
    customers = orders.groupBy("customer_id").agg(F.min(F.struct("order_date_key", "order_id", "categories")).alias("first"), F.count(F.lit(1)).alias("orders"))
    starters = customers.select(F.explode("first.categories").alias("product_category"), "orders").groupBy("product_category").agg(
        F.count(F.lit(1)).alias("starters"), F.count_if(F.col("orders") > 1).alias("starters_returned")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return buyers.join(starters, "product_category", "left").select("product_category", "buyers", "rebuyers", count("starters"), count("starters_returned")).select(
        "product_category", "buyers", "rebuyers", rate(F.col("rebuyers"), F.col("buyers")).alias("rebuy_rate"),
        "starters", "starters_returned", rate(F.col("starters_returned"), F.col("starters")).alias("return_rate"),
    )


POST_PURCHASE_DAYS = (31, 90)


def campaign_audiences(orders: DataFrame, paying: DataFrame) -> DataFrame:
    """Paying customers by the campaign that suits them, with their latest marketing choice.

    One-time buyers get the post-purchase sequence from day 31 to 90 and a win-back after that;
    repeat buyers are asked to stay and to refer others.
    """
    first, last = POST_PURCHASE_DAYS
    campaign = (
        F.when(F.col("frequency") >= 2, "retention_referral")
        .when(F.col("recency").between(first, last), "post_purchase").when(F.col("recency") > last, "win_back")
    )
    latest = base_orders(orders).groupBy(F.col("email_key").alias("email")).agg(F.max(F.struct("created_utc", "order_name", "accepts_marketing")).alias("latest"))
    optin = F.coalesce((F.col("latest.accepts_marketing") == "yes").cast("int"), F.lit(0))
    return paying.withColumn("campaign", campaign).filter("campaign is not null").join(latest, "email").select(
        "email", "campaign", "last_order", "recency", "frequency", "monetary", optin.alias("marketing_optin")
    )


def write_audiences(audiences: DataFrame, folder: str) -> None:
    """One CSV folder per campaign under `contacts`, and under `shareable` a copy with pseudonyms in place of the emails."""
    shareable = audiences.select(customer_hash(F.col("email")).alias("customer_hash"), *[c for c in audiences.columns if c != "email"])
    for name, rows in (("contacts", audiences), ("shareable", shareable)):
        rows.write.mode("errorifexists").option("header", True).partitionBy("campaign").csv(f"{folder}/{name}")
