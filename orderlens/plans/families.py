"""Product families of export lines, and per-order basket features.

The family of a line comes from the product-family rules compiled into one
Column (`functions.families`).  Basket features of an order are computed
from its current lines with the same two-level aggregation as the order
rollup: per (order, file), then the latest file's values per order, so no
line-level join is needed to find the current lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse
from orderlens.functions.families import compile_rules, require_valid_rules
from orderlens.plans.orders import current_lines

# Families with their own has-flag in the modelling table.
FLAG_FAMILIES = ["Product A", "Product B", "Product C", "Product D", "Product E"]


def family_columns(rules: DataFrame):
    """Validated rules compiled to (excluded, family) Columns over export lines."""
    return compile_rules(require_valid_rules(rules))


def product_family_lines(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Family (or exclusion) of every current export line."""
    excluded, family = family_columns(rules)
    return current_lines(lines).select(
        "line_uid", F.col("name").alias("order_name"), excluded.alias("excluded"), family.alias("family")
    )


def order_basket_features(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Per order: distinct families, integer basket size and has-family flags.

    Only non-excluded current lines count; quantities that do not parse
    count as 0.  Orders without such lines are absent (callers fill 0).
    """
    excluded, family = family_columns(rules)
    tagged = lines.select(
        "name", "source_file",
        F.when(~excluded, family).alias("family"),
        F.coalesce(parse.parse_int("lineitem_quantity"), F.lit(0)).alias("qty"),
    )
    kept = F.col("family").isNotNull()
    per_file = tagged.groupBy("name", "source_file").agg(
        F.collect_set("family").alias("families"),
        F.sum(F.when(kept, F.col("qty")).otherwise(0)).alias("basket_size"),
        F.count_if(kept).alias("n_kept"),
    )
    per_order = per_file.groupBy("name").agg(
        F.max_by(F.struct("families", "basket_size", "n_kept"), F.col("source_file")).alias("cur")
    )
    fams = F.col("cur.families")
    return per_order.filter(F.col("cur.n_kept") > 0).select(
        F.col("name").alias("order_name"),
        F.size(fams).cast("int").alias("n_distinct_products"),
        F.col("cur.basket_size").cast("bigint").alias("basket_size"),
        *[F.array_contains(fams, f).cast("int").alias(f"has_{f.lower().replace(' ', '_')}")
          for f in FLAG_FAMILIES],
    )
