"""From the raw line-item export to order-grain records.

The export repeats an order when it is exported again in a later weekly file
(with a changed status or refund); the latest file holding an order is its
current state.  Order-level fields are filled on the first line of an order
only, so "the order's value" of a field is its first non-null value by
`line_uid` among the current lines.

Everything order-grain is computed by one two-level aggregation, never by a
window or a self-join over lines.  The lines, reduced to what is needed of them,
are brought together by order in one shuffle; both levels then run in place:

* level 1 groups lines by (order, file): line count, per-row sums, and for
  each order field the value at the smallest `line_uid` where it is not null
  (`min_by` with a null ordering for null values);
* level 2 groups those rows by order and keeps the latest file's values with
  `max_by(..., source_file)`.

Combining lines before the shuffle would not pay: an order has few lines, and
text values can only be combined after sorting all of a task's lines, which
spills to disk when files are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import parse, products

# Order-level fields resolved as first non-null by line_uid within an order's current lines.
ORDER_FIELDS = [
    "email", "financial_status", "paid_at", "accepts_marketing", "subtotal", "total",
    "discount_code", "discount_amount", "created_at", "shipping_province",
    "refunded_amount",
]


def _first_non_null(field: str):
    return F.min_by(F.col(field), F.when(F.col(field).isNotNull(), F.col("line_uid"))).alias(field)


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per order name with its current version's fields and line sums.

    Columns: order_name, latest_file, n_exports, n_lines, the raw
    ORDER_FIELDS, product_count, sample_count, package_protection_flag,
    discount_amount_sum.
    """
    qty = parse.parse_int(F.col("lineitem_quantity"))
    name = F.col("lineitem_name")
    needed = lines.select(
        "name", "source_file", "line_uid", *ORDER_FIELDS,
        products.counted_quantity(name, qty).alias("product_count"),
        products.sample_quantity(name, F.col("discount_code"), qty).alias("sample_count"),
        products.is_package_protection(name).alias("package_protection_flag"),
    )
    per_file = needed.repartition("name").groupBy("name", "source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[_first_non_null(f) for f in ORDER_FIELDS],
        F.sum("product_count").alias("product_count"),
        F.sum("sample_count").alias("sample_count"),
        F.bool_or("package_protection_flag").alias("package_protection_flag"),
        F.sum(parse.parse_money(F.col("discount_amount"))).alias("discount_amount_sum"),
    )
    carried = ["n_lines", *ORDER_FIELDS, "product_count", "sample_count",
               "package_protection_flag", "discount_amount_sum"]
    per_order = per_file.groupBy("name").agg(
        F.max("source_file").alias("latest_file"),
        F.count(F.lit(1)).alias("n_exports"),
        # One by one, so that fields which a job doesn't use aren't shuffled.
        *[F.max_by(c, "source_file").alias(c) for c in carried],
    )
    return per_order.select(F.col("name").alias("order_name"), "latest_file", "n_exports", *carried)


def order_versions(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Some fields of every order as each export file gave them: name, source_file and the raw texts."""
    return lines.groupBy("name", "source_file").agg(*[_first_non_null(f) for f in fields])


def order_fields(lines: DataFrame, fields: list[str]) -> DataFrame:
    """The order's value of some fields only: order_name and the raw texts.

    These are the values of `order_versions` in the latest file, found in one shuffle.
    """
    def latest(field: str):
        present = F.col(field).isNotNull() & F.col("line_uid").isNotNull() & F.col("source_file").isNotNull()
        return F.max_by(F.when(present, F.col(field)), F.struct("source_file", present, -F.col("line_uid"))).alias(field)

    return lines.groupBy(F.col("name").alias("order_name")).agg(*[latest(f) for f in fields])


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of each order's latest export file only (all export columns).

    The latest file per order is a map-side-combined aggregate; the semi-join
    back to the lines is a shuffle join on (name, file) that adaptive
    execution splits when one order is very large.
    """
    latest = lines.groupBy("name").agg(F.max("source_file").alias("source_file"))
    return lines.join(latest, on=["name", "source_file"], how="left_semi")


def newest_versions(lines: DataFrame, order: str, *within: str) -> DataFrame:
    """Lines of each order's latest export file, each `line_uid` once, by one shuffle.

    For the parts of stored tables, which may hold lines that come again.  `order` is the
    column with the order's name.  Rows are dealt out by the columns `within`, if given, which
    are the same for all lines of an order; so they can be written by part without another shuffle.
    """
    together = lines.repartition(*(within or [order])).dropDuplicates([order, *within, "line_uid"])
    latest = F.max("source_file").over(Window.partitionBy(order, *within))
    # Lines without a name belong to no order.
    return together.filter(F.col(order).isNotNull()).withColumn("_latest", latest).filter(F.col("source_file") == F.col("_latest")).drop("_latest")


def order_base(lines: DataFrame) -> DataFrame:
    """Typed order-grain record: customer key, dates, money and attributes."""
    r = order_rollup(lines)
    return r.select(
        "order_name",
        parse.email_key("email").alias("email_key"),
        parse.leading_date("paid_at").alias("order_date"),
        parse.parse_export_timestamp("created_at").alias("created_utc"),
        parse.parse_money("subtotal").alias("subtotal"),
        parse.parse_money("total").alias("total"),
        F.when(F.col("discount_code") != "", F.col("discount_code")).alias("discount_code"),
        parse.parse_money("discount_amount").alias("discount_amount"),
        F.lower("accepts_marketing").alias("accepts_marketing"),
        F.col("shipping_province").alias("state"),
        "n_lines",
    )


def order_upsert(lines: DataFrame) -> DataFrame:
    """One row per order name with the file and status of its latest export."""
    return order_rollup(lines).select(
        "order_name", "latest_file", "n_exports", "n_lines", "financial_status", "refunded_amount"
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Line fields typed, with `order_name`; no filtering of versions."""
    return lines.select(
        "line_uid",
        "source_file",
        F.col("name").alias("order_name"),
        "lineitem_name",
        "lineitem_sku",
        "vendor",
        parse.parse_int("lineitem_quantity").alias("quantity"),
        parse.parse_money("lineitem_price").alias("price"),
    )


def export_ingest(lines: DataFrame) -> DataFrame:
    """Current lines, typed, with their 1-based position within the order."""
    return number_current_lines(current_lines(lines))


def number_current_lines(current: DataFrame) -> DataFrame:
    """Type lines that are already the current version and number them within their order."""
    return number_typed_lines(typed_lines(current))


def number_typed_lines(typed: DataFrame) -> DataFrame:
    """Position of current, typed lines within their order."""
    numbered = typed.withColumn("line_pos", F.row_number().over(Window.partitionBy("order_name").orderBy("line_uid")))
    return numbered.select(
        "line_uid", "source_file", "order_name", "line_pos",
        (F.col("line_pos") == 1).alias("is_first"),
        "lineitem_name", "lineitem_sku", "vendor", "quantity", "price",
    )


# Export fields checked by the rejects report, with their parsers.
REJECT_CHECKS = [
    ("lineitem_quantity", parse.parse_int),
    ("lineitem_price", parse.parse_money),
    ("subtotal", parse.parse_money),
    ("total", parse.parse_money),
    ("discount_amount", parse.parse_money),
    ("created_at", parse.parse_export_timestamp),
    ("paid_at", parse.parse_export_timestamp),
]


def export_rejects(lines: DataFrame) -> DataFrame:
    """One row per (line_uid, field) whose value is present but does not parse.

    Covers every row of every file: it is a quarantine of the raw input.
    """
    checks = F.array(*[
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("raw_value"),
            (F.col(field).isNotNull() & (F.trim(F.col(field)) != "") & parser(F.col(field)).isNull())
            .alias("bad"),
        )
        for field, parser in REJECT_CHECKS
    ])
    return (
        lines.select("line_uid", F.inline(checks))
        .filter("bad")
        .select("line_uid", "field", "raw_value")
    )


def returns_by_order(returns: DataFrame) -> DataFrame:
    """Total returned amount and number of distinct returns per order name.

    Copies of a return (same return_id) count once.
    """
    distinct_returns = returns.groupBy("order_name", "return_id").agg(
        F.max("total_returns").alias("total_returns")
    )
    return distinct_returns.groupBy("order_name").agg(
        F.sum("total_returns").cast("decimal(18,2)").alias("return_amount"),
        F.count(F.lit(1)).alias("n_returns"),
    )


def returns_orphans(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Returns that name an order absent from the export (exact text match)."""
    names = lines.select(F.col("name").alias("order_name")).distinct()
    distinct_returns = returns.groupBy("return_id").agg(
        F.max("order_name").alias("order_name"),
        F.max("return_date").alias("return_date"),
        F.max("total_returns").alias("total_returns"),
    )
    return distinct_returns.join(names, on="order_name", how="left_anti").select(
        "return_id", "order_name", "return_date", "total_returns"
    )


def customer_pseudonyms(orders: DataFrame) -> DataFrame:
    """Stable 8-hex pseudonym per email key of `order_base`."""
    from orderlens.functions.pseudonym import customer_hash

    keys = orders.filter(F.col("email_key").isNotNull()).select("email_key").distinct()
    return keys.select("email_key", customer_hash(F.col("email_key")).alias("customer_hash"))


def customer_email_variants(lines: DataFrame) -> DataFrame:
    """Email keys whose orders carry two or more distinct raw email texts."""
    r = order_rollup(lines).select(
        parse.email_key("email").alias("email_key"), F.col("email").alias("raw_email")
    ).filter(F.col("email_key").isNotNull())
    return (
        r.groupBy("email_key")
        .agg(F.count_distinct("raw_email").alias("n_variants"), F.count(F.lit(1)).alias("n_orders"))
        .filter(F.col("n_variants") >= 2)
    )
