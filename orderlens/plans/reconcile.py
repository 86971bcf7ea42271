"""The order export beside the storefront's own reports and its own earlier files.

Both sides of a report are reduced to one row per channel or order before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import parse
from orderlens.plans.orders import order_fields, order_upsert, order_versions, returns_by_order


def _money(amount: Column | str) -> Column:
    """An amount, 0 when there is none."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(18,2)")


def channel_reconciliation(lines: DataFrame, sources: DataFrame, report: DataFrame) -> DataFrame:
    """Orders and revenue per sales channel in the export and in the sales-by-channel report.

    `sources` names the channel of each order source; `report` holds the accepted report rows.
    Channels agree without regard to case and surrounding white space.  Orders of an unknown
    source form one row without a channel.
    """
    key = F.lower(F.regexp_replace("sales_channel", r"^\s+|\s+$", ""))
    per_source = order_fields(lines, ["source", "total"]).groupBy("source").agg(F.count(F.lit(1)).alias("orders"), F.sum(parse.parse_money("total")).alias("revenue"))
    named = per_source.join(sources.select(F.col("source_code").alias("source"), key.alias("channel_key")), "source", "left")
    export = named.groupBy("channel_key").agg(F.sum("orders").alias("export_orders"), F.sum("revenue").alias("export_revenue"))
    reported = report.groupBy(key.alias("report_key")).agg(F.count(F.lit(1)).alias("report_rows"), F.sum("orders").alias("report_orders"), F.sum("total_sales").alias("report_sales"))
    both = export.join(reported, F.col("channel_key").eqNullSafe(F.col("report_key")), "full")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return both.select(
        F.coalesce("channel_key", "report_key").alias("channel_key"), count("export_orders").alias("export_orders"), _money("export_revenue").alias("export_revenue"),
        count("report_rows").alias("report_rows"), count("report_orders").alias("report_orders"), _money("report_sales").alias("report_sales"),
        (count("export_orders") - count("report_orders")).alias("orders_difference"),
        (_money("export_revenue") - _money("report_sales")).cast("decimal(18,2)").alias("revenue_difference"),
        F.when(F.col("export_orders").isNull(), "report only").when(F.col("report_rows").isNull(), "export only").otherwise("both").alias("status"),
    )


def refund_reconciliation(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Refund per order in the export against the amount in the returns report.

    Orders without a refund and without a return have no row.
    """
    exported = order_upsert(lines).select("order_name", _money(parse.parse_money("refunded_amount")).alias("refund"))
    returned = returns_by_order(returns).select("order_name", _money(-F.col("return_amount")).alias("back"))
    both = exported.join(returned, "order_name", "full").filter("back is not null or refund <> 0")
    refund, back = _money("refund"), _money("back")
    status = (
        F.when(F.col("refund").isNull(), "unknown order").when(refund == back, "match").when(F.col("back").isNull(), "no return")
        .when(refund == 0, "no refund").otherwise("differs")
    )
    return both.select(
        "order_name", refund.alias("refunded"), back.alias("returned"),
        (refund - back).cast("decimal(18,2)").alias("difference"), status.alias("status"),
    )


def revenue_restatement(lines: DataFrame) -> DataFrame:
    """How each export file changed the orders, revenue and refunds of the months reported before.

    One row per month and file after which the month's figures differ from those before it.  Every
    version of an order takes back what the preceding one added to its month and adds its own, so
    only the few versions of one order are ever sorted together, and then the files of one month.
    """
    versions = order_versions(lines, ["paid_at", "total", "refunded_amount"]).select(
        "name", "source_file", F.struct(
            F.trunc(parse.leading_date("paid_at"), "MM").alias("month"), F.lit(1).alias("orders"),
            _money(parse.parse_money("total")).alias("revenue"), _money(parse.parse_money("refunded_amount")).alias("refunds"),
        ).alias("now"),
    )
    before = versions.withColumn("before", F.lag("now").over(Window.partitionBy("name").orderBy("source_file")))
    figures = ["orders", "revenue", "refunds"]
    signed = lambda version, sign: F.struct(F.col(f"{version}.month").alias("month"), *[(F.col(f"{version}.{f}") * sign).alias(f) for f in figures])
    changes = (
        before.select("source_file", F.inline(F.array(signed("now", 1), signed("before", -1)))).filter("month is not null")
        .groupBy("month", "source_file").agg(*[F.sum(f).alias(f) for f in figures])
        .filter("orders <> 0 or revenue <> 0 or refunds <> 0")
    )
    so_far = Window.partitionBy("month").orderBy("source_file")
    total = {f: F.sum(f).over(so_far) for f in figures}
    return changes.select(
        "month", "source_file", total["orders"].alias("orders"), _money(total["revenue"]).alias("revenue"), _money(total["refunds"]).alias("refunds"),
        _money(total["revenue"] - total["refunds"]).alias("net_revenue"), _money(F.col("revenue") - F.col("refunds")).alias("net_change"),
    )
