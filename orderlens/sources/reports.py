"""Typed loads of the storefront's summary reports, with reject side outputs.

Every loader returns `(accepted, rejected)`: accepted rows carry the typed
columns; rejected rows keep their raw text plus a `reason` naming the first
failed check.  Nothing is silently coerced: a value either parses exactly
into its target type or the whole row is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parse import parse_decimal, parse_int

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parse_date(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def _split(df: DataFrame, typed: list[Column], checks: list[tuple[str, Column]]):
    """Apply (reason, failed-condition) checks in order; split accepted and rejected."""
    reason = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    tagged = df.withColumn("_reason", reason)
    accepted = tagged.filter(F.col("_reason").isNull()).select(*typed)
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        *df.columns, F.col("_reason").alias("reason")
    )
    return accepted, rejected


FUNNEL_COUNTS = ["sessions", "sessions_cart_additions", "sessions_reached_checkout",
                 "sessions_completed_checkout"]


def load_conversion_funnel(raw: DataFrame):
    """Monthly funnel keyed by month: rows with a repeated month text are all rejected."""
    # The report has one row per month (a few dozen rows); the key check is a
    # window over the month text.
    dup = F.count(F.lit(1)).over(Window.partitionBy("month")) > 1
    typed = [
        _parse_date(F.col("month")).alias("month"),
        *[parse_int(F.col(c)).alias(c) for c in FUNNEL_COUNTS],
        parse_decimal(F.col("conversion_rate"), 10, 8).alias("conversion_rate"),
    ]
    checks = [
        ("month is null", F.col("month").isNull()),
        ("month is not a YYYY-MM-DD date", _parse_date(F.col("month")).isNull()),
        *[(f"{c} is not an integer", parse_int(F.col(c)).isNull()) for c in FUNNEL_COUNTS],
        ("conversion_rate is not decimal(10,8)",
         parse_decimal(F.col("conversion_rate"), 10, 8).isNull()),
        ("month repeated", dup),
    ]
    return _split(raw, typed, checks)


DISCOUNT_MONEY = ["applied_discounts", "gross_sales", "returns", "net_sales", "shipping_charges",
                  "taxes", "total_sales"]


def _too_long(c: str, n: int) -> tuple[str, Column]:
    return (f"{c} longer than {n} characters", F.length(F.col(c)) > n)


def load_discount_code_sales(raw: DataFrame):
    typed = [
        "discount_name", "discount_method", "discount_type", "discount_class",
        parse_decimal(F.col("applied_discounts"), 10, 2).alias("applied_discounts"),
        parse_int(F.col("discounted_orders")).alias("discounted_orders"),
        *[parse_decimal(F.col(c), 10, 2).alias(c) for c in DISCOUNT_MONEY[1:]],
    ]
    checks = [
        _too_long("discount_name", 100),
        _too_long("discount_method", 50),
        _too_long("discount_type", 50),
        _too_long("discount_class", 50),
        ("discounted_orders is not an integer", parse_int(F.col("discounted_orders")).isNull()),
        *[(f"{c} is not decimal(10,2)", parse_decimal(F.col(c), 10, 2).isNull()) for c in DISCOUNT_MONEY],
    ]
    return _split(raw, typed, checks)


CHANNEL_MONEY = ["gross_sales", "discounts", "returns", "net_sales", "shipping_charges", "taxes",
                 "total_sales"]


def load_channel_sales(raw: DataFrame):
    typed = [
        "sales_channel",
        parse_int(F.col("orders")).alias("orders"),
        *[parse_decimal(F.col(c), 10, 2).alias(c) for c in CHANNEL_MONEY],
    ]
    checks = [
        _too_long("sales_channel", 100),
        ("orders is not an integer", parse_int(F.col("orders")).isNull()),
        *[(f"{c} is not decimal(10,2)", parse_decimal(F.col(c), 10, 2).isNull()) for c in CHANNEL_MONEY],
    ]
    return _split(raw, typed, checks)


INVENTORY_UNITS = ["inventory_units_sold", "starting_inventory_units"]


def load_inventory(raw: DataFrame):
    typed = ["product_title", *[parse_int(F.col(c)).alias(c) for c in INVENTORY_UNITS]]
    checks = [(f"{c} is not an integer", parse_int(F.col(c)).isNull()) for c in INVENTORY_UNITS]
    return _split(raw, typed, checks)


def _texts(**limits: int) -> dict[str, tuple[str, Column]]:
    return {c: ("too long", F.length(F.col(c)) > n) for c, n in limits.items()}


def _numbers(parser, *columns: str) -> dict[str, tuple[str, Column]]:
    return {c: ("unparsable", parser(F.col(c)).isNull()) for c in columns}


def _money(c: Column) -> Column:
    return parse_decimal(c, 10, 2)


REPORTS = ("conversion_funnel", "discount_code_sales", "channel_sales", "inventory_snapshot")


def _value_checks(report: str) -> dict[str, tuple[str, Column]]:
    """What speaks against a value of a report, by column: the reason and its condition."""
    if report == "conversion_funnel":
        return _numbers(_parse_date, "month") | _numbers(parse_int, *FUNNEL_COUNTS) | _numbers(lambda c: parse_decimal(c, 10, 8), "conversion_rate")
    if report == "discount_code_sales":
        texts = _texts(discount_name=100, discount_method=50, discount_type=50, discount_class=50)
        return texts | _numbers(parse_int, "discounted_orders") | _numbers(_money, *DISCOUNT_MONEY)
    if report == "channel_sales":
        return _texts(sales_channel=100) | _numbers(parse_int, "orders") | _numbers(_money, *CHANNEL_MONEY)
    return _numbers(parse_int, *INVENTORY_UNITS)


def rejected_rows(report: str, raw: DataFrame) -> DataFrame:
    """Rows of a report that its load rejects: unchanged, with all problems as (field, raw_value, reason).

    Corrected rows can be loaded again once `problems` is dropped.
    """
    problems = []
    for c, (reason, failed) in _value_checks(report).items():
        blank = F.coalesce(F.col(c).rlike(r"^\s*$"), F.lit(True))
        label = F.when(blank, F.lit("empty")).otherwise(F.lit(reason)) if reason == "unparsable" else F.lit(reason)
        problems.append(F.when(F.coalesce(failed, F.lit(False)), F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value"), label.alias("reason"))))
    if report == "conversion_funnel":
        repeated = F.count(F.lit(1)).over(Window.partitionBy("month")) > 1
        problems.append(F.when(repeated, F.struct(F.lit("month").alias("field"), F.col("month").alias("raw_value"), F.lit("repeated").alias("reason"))))
    return raw.withColumn("problems", F.array_compact(F.array(*problems))).filter(F.size("problems") > 0)


def listed_problems(report: str, rejected: DataFrame) -> DataFrame:
    """One row per problem of the rejected rows: report, row_label (the row's first column), field, raw_value, reason."""
    return rejected.select(F.lit(report).alias("report"), F.col(rejected.columns[0]).alias("row_label"), F.inline("problems"))
