"""A stored warehouse that new export files are applied to one by one.

A new file brings new orders and new versions of old ones.  Only it is read in full.  The
stored fact table changes in the parts that hold its orders, and in those with orders of
customers whose first month moved, as a late order can make a customer older.

The fact is stored with the email key instead of the customer id.  Ids are ranks of the
emails, so one new customer shifts all later ones and would rewrite every part; the id is
added when the fact is read.  The customer dimension is written anew with each file, but
only the customers that the file touches are summed up again.

Everything is worked out from the stored fact, and the fact is written last.  A run that
stopped half-way can therefore be repeated, and a file that is applied twice changes nothing
the second time.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import quality, star
from orderlens.plans.orders import newest_versions
from orderlens.session import checkpoint_dir
from orderlens.sources.outputs import kept, output_dir
from orderlens.sources.parted import ORDERS_PER_PART, PART, PartedTable, order_part
from orderlens.sources.tables import ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA

CUSTOMER_PARTS = 16
PART_SLICES = 4  # tasks that share the lines of one part
_PRODUCT_LINES = ["line_uid", "source_file", "name", "lineitem_name", "lineitem_price", "lineitem_quantity"]
_CHANGES = {"status": "financial_status", "revenue": "total", "cohort_month": "cohort_month"}


def _orders(lines: DataFrame, returns: DataFrame) -> DataFrame:
    return star.orders_with_returns(lines, returns, "latest_file", "financial_status")


def _cohort(first_month: Column) -> Column:
    """Cohort month of an order: none without a customer or a date."""
    return F.when(F.col("order_date").isNotNull(), first_month)


def _before(change: str) -> list[Column]:
    """What happens to stored orders, and their values before it."""
    return [F.lit(change).alias("change"), *[F.col(c).alias(f"old_{name}") for name, c in _CHANGES.items()]]


class StoredWarehouse:
    """The star schema in a folder: orders, current product lines and customers are stored, the rest follows from them."""

    def __init__(self, spark: SparkSession, folder: str, orders_per_part: int = ORDERS_PER_PART):
        lines, returns = spark.createDataFrame([], ORDER_LINES_SCHEMA), spark.createDataFrame([], ORDER_RETURNS_SCHEMA)
        orders = _orders(lines, returns).withColumn("cohort_month", F.lit(None).cast("date"))
        self.spark, self.span = spark, orders_per_part
        self.orders = PartedTable(spark, os.path.join(folder, "orders"), orders.schema)
        self.lines = PartedTable(spark, os.path.join(folder, "lines"), lines.select(*_PRODUCT_LINES).schema)
        customers = star.customer_totals(orders).withColumn("customer_id", F.lit(None).cast("long"))
        self.customers = PartedTable(spark, os.path.join(folder, "customers"), customers.schema)

    def _apply_lines(self, lines: DataFrame) -> None:
        new = lines.select(*_PRODUCT_LINES).withColumn(PART, order_part(F.col("name"), self.span))
        every = self.lines.read_parts_of(new).unionByName(new).withColumn("_slice", F.pmod(F.xxhash64("name"), F.lit(PART_SLICES)))
        self.lines.replace(newest_versions(every, "name", PART, "_slice"), dealt=True)

    def apply(self, lines: DataFrame, returns: DataFrame) -> DataFrame:
        """Apply the lines of new export files; returns the orders that changed.

        One row per order of the files, and per order whose cohort month moved: order_id, change
        (`added`, `replaced` or `cohort moved`) and the status, revenue and cohort month before and
        after.  An order that the warehouse has from a later file stays as it is.
        """
        checkpoint_dir(self.spark)
        held = self.orders.read()
        # New orders carry what is stored of them, so that it needn't be looked up again.
        stored = held.select("order_name", F.col("latest_file").alias("held_file"), F.col("email_key").alias("old_email"), *_before("replaced"))
        new = (
            _orders(lines, returns).join(stored, "order_name", "left").filter(F.coalesce(F.col("latest_file") >= F.col("held_file"), F.lit(True)))
            .drop("held_file").withColumn(PART, order_part(F.col("order_name"), self.span)).checkpoint()
        )
        emails = new.select("email_key").union(new.select("old_email")).filter("email_key is not null").distinct()
        # By email first: few stored orders are left for the second join.
        kept = held.join(emails, "email_key", "left_semi").join(new.select("order_name"), "order_name", "left_anti").checkpoint()
        totals = star.customer_totals(kept.unionByName(new, allowMissingColumns=True)).checkpoint()
        months = totals.select("email_key", F.trunc("first_order_date", "MM").alias("first_month"))

        moved = kept.join(months, "email_key").filter(~F.col("cohort_month").eqNullSafe(_cohort(F.col("first_month")))).select("*", *_before("cohort moved"))
        after = new.drop("old_email").join(months, "email_key", "left").unionByName(moved.drop("cohort_month"))
        after = after.withColumn("cohort_month", _cohort(F.col("first_month"))).drop("first_month").checkpoint()

        self._apply_lines(lines)
        others = self._customers().drop(PART, "customer_id").join(emails, "email_key", "left_anti")
        # Emails whose last order went to another one keep a row without orders, so that their part is replaced too.
        left = new.filter(~F.col("old_email").eqNullSafe(F.col("email_key"))).select(F.col("old_email").alias("email_key")).dropna().distinct()
        gone = left.join(totals, "email_key", "left_anti").withColumn("num_orders", F.lit(0).cast("long"))
        customers = star.number_customers(others.unionByName(totals)).unionByName(gone, allowMissingColumns=True)
        self.customers.replace(customers.withColumn(PART, F.pmod(F.xxhash64("email_key"), F.lit(CUSTOMER_PARTS)).cast("int")))
        untouched = self.orders.read_parts_of(after).join(after.select("order_name"), "order_name", "left_anti")
        self.orders.replace(untouched.unionByName(after.select(*untouched.columns)))
        return after.select(
            F.col("order_name").alias("order_id"), F.coalesce("change", F.lit("added")).alias("change"),
            *[x for name, c in _CHANGES.items() for x in (f"old_{name}", F.col(c).alias(f"new_{name}"))],
        )

    def _customers(self) -> DataFrame:
        return self.customers.read().filter("num_orders > 0")

    @property
    def dim_customers(self) -> DataFrame:
        return star.customer_columns(self._customers())

    @property
    def star(self) -> star.Star:
        """The star schema over the stored tables; its tables equal those of a full build."""
        stored = star.Star(self.lines.read().drop(PART), None)
        stored.use(orders=self.orders.read().drop(PART, "cohort_month"), dim_customers=self.dim_customers, current_lines=stored.lines)
        return stored


def refresh_warehouse(lines: DataFrame, returns: DataFrame, folder: str) -> tuple[StoredWarehouse, DataFrame, DataFrame]:
    """Store the warehouse of all export files but the newest, then apply the newest one.

    Returns the warehouse, the orders that changed, and the report of the warehouse checks.
    """
    newest = lines.agg(F.max("source_file")).first()[0]
    warehouse = StoredWarehouse(lines.sparkSession, folder)
    earlier = lines.filter(F.col("source_file") < newest)
    if not earlier.isEmpty():
        warehouse.apply(earlier, returns)
    changes = warehouse.apply(lines.filter(F.col("source_file") == newest), returns)
    tables = warehouse.star
    tables.use(fact_orders=kept(tables.fact_orders.select(*quality.CHECKED_COLUMNS)))  # nearly every check reads it
    checks = quality.warehouse_validation(tables.fact_orders, tables.dim_customers, tables.dim_date, lines)
    return warehouse, changes, checks


def warehouse_refresh(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders that the newest export file changed in the stored warehouse; writes the warehouse and its checks."""
    folder = output_dir(lines.sparkSession, "warehouse-refresh")
    _, changes, checks = refresh_warehouse(lines, returns, folder)
    checks.write.parquet(os.path.join(folder, "warehouse_validation"))
    return changes
