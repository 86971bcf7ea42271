"""Fixed schemas and readers for the raw inputs.

Nothing is inferred: every reader passes an explicit schema, so a file with a
changed header fails loudly instead of silently retyping a column.  Export
fields stay text here; typing happens in `functions.parse` so that values
that do not parse can be quarantined rather than lost.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Export header in file order, snake case (80 text columns after line_uid).
EXPORT_TEXT_COLUMNS = [
    "source_file", "name", "email", "financial_status", "paid_at",
    "fulfillment_status", "fulfilled_at", "accepts_marketing", "currency",
    "subtotal", "shipping", "taxes", "total", "discount_code", "discount_amount",
    "shipping_method", "created_at", "lineitem_quantity", "lineitem_name",
    "lineitem_price", "lineitem_compare_at_price", "lineitem_sku",
    "lineitem_requires_shipping", "lineitem_taxable", "lineitem_fulfillment_status",
    "billing_name", "billing_street", "billing_address1", "billing_address2",
    "billing_company", "billing_city", "billing_zip", "billing_province",
    "billing_country", "billing_phone", "shipping_name", "shipping_street",
    "shipping_address1", "shipping_address2", "shipping_company", "shipping_city",
    "shipping_zip", "shipping_province", "shipping_country", "shipping_phone",
    "notes", "note_attributes", "cancelled_at", "payment_method",
    "payment_reference", "refunded_amount", "vendor", "outstanding_balance",
    "employee", "location", "device_id", "id", "tags", "risk_level", "source",
    "lineitem_discount", "tax_1_name", "tax_1_value", "tax_2_name", "tax_2_value",
    "tax_3_name", "tax_3_value", "tax_4_name", "tax_4_value", "tax_5_name",
    "tax_5_value", "phone", "receipt_number", "duties", "billing_province_name",
    "shipping_province_name", "payment_id", "payment_terms_name",
    "next_payment_due_at", "payment_references",
]

ORDER_LINES_SCHEMA = T.StructType(
    [T.StructField("line_uid", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_TEXT_COLUMNS]
)

ORDER_RETURNS_SCHEMA = T.StructType([
    T.StructField("return_id", T.LongType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("return_date", T.DateType()),
    T.StructField("total_returns", T.DecimalType(18, 2)),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("product_title", "inventory_units_sold", "starting_inventory_units")
])

CONVERSION_FUNNEL_SCHEMA = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("month", "sessions", "sessions_cart_additions",
              "sessions_reached_checkout", "sessions_completed_checkout",
              "conversion_rate")
])

DISCOUNT_CODE_SALES_SCHEMA = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("discount_name", "discount_method", "discount_type", "discount_class",
              "applied_discounts", "discounted_orders", "gross_sales", "returns",
              "net_sales", "shipping_charges", "taxes", "total_sales")
])

CHANNEL_SALES_SCHEMA = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("sales_channel", "orders", "gross_sales", "discounts", "returns",
              "net_sales", "shipping_charges", "taxes", "total_sales")
])

CHANNEL_SOURCES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("source_code", "sales_channel")])

CONDITION_TYPE = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("contains", T.ArrayType(T.StringType())),
])

FAMILY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("family", T.StringType()),
    T.StructField("conditions", T.ArrayType(CONDITION_TYPE)),
])

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_returns": ORDER_RETURNS_SCHEMA,
    "inventory_snapshot": INVENTORY_SCHEMA,
    "conversion_funnel": CONVERSION_FUNNEL_SCHEMA,
    "discount_code_sales": DISCOUNT_CODE_SALES_SCHEMA,
    "channel_sales": CHANNEL_SALES_SCHEMA,
    "channel_sources": CHANNEL_SOURCES_SCHEMA,
    "family_rules": FAMILY_RULES_SCHEMA,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_export_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw export CSV files (header row, quoted multi-line notes).

    The header's names must be those of the export, in order; case, blanks and
    signs in them don't matter.  `source_file` is the file name, and `line_uid`
    orders rows by file name, then by position in the file.  `multiLine` parsing
    cannot split a file, so parallelism comes from the number of files.
    """
    columns = EXPORT_TEXT_COLUMNS[1:]
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    for path in [paths] if isinstance(paths, str) else paths:
        header = [re.sub(r"[^a-z0-9]+", "_", c.strip().lower()) for c in reader.csv(path).columns]
        if header != columns:
            raise ValueError(f"{path}: the header differs from the export's: {sorted(set(header) ^ set(columns)) or 'other order'}")
    raw = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).csv(paths)
    rows = raw.select(F.col("_metadata.file_name").alias("source_file"), F.monotonically_increasing_id().alias("_row"), *columns)
    # One name for each export file; a file lies in one partition, so the id's lower 33 bits follow its rows.
    names = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    number = F.create_map(*[F.lit(x) for pair in zip(names, range(len(names)), strict=True) for x in pair]) if names else F.create_map()
    uid = F.shiftleft(F.element_at(number, F.col("source_file")).cast("long"), 33) + F.col("_row").bitwiseAND((1 << 33) - 1)
    return rows.select(uid.alias("line_uid"), "source_file", *columns)


@dataclass
class Inputs:
    """The raw tables of one warehouse, read lazily from a folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def order_returns(self) -> DataFrame:
        return self.table("order_returns")

    @property
    def inventory_snapshot(self) -> DataFrame:
        return self.table("inventory_snapshot")

    @property
    def family_rules(self) -> DataFrame:
        return self.table("family_rules")
