"""The data behind the management report: all views as one long, ordered table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans import cohort, kpis
from orderlens.plans.star import Star


def region_revenue(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue per census region and its share of all regions' revenue."""
    regions = fact.join(locations.select("state", "region"), "state").groupBy("region").agg(F.coalesce(F.sum("order_revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())  # a handful of regions
    return regions.withColumn("revenue_share", _share(F.col("revenue"), total))


def conversion(funnel: DataFrame) -> DataFrame:
    """Completed checkouts per session over all months of the funnel report."""
    return funnel.agg(_share(F.sum("sessions_completed_checkout"), F.sum("sessions")).alias("conversion_rate"))


def _share(part: Column, whole: Column) -> Column:
    return F.round(part.cast("decimal(20,2)") / F.when(whole != 0, whole).cast("decimal(18,2)"), 4).cast("decimal(24,4)")


def _long(view: str, rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per view row and numeric column, with the row's place in the stated order."""
    numbers = [f.name for f in rows.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    place = F.row_number().over(Window.orderBy(*order)) if keys else F.lit(1)  # views are small: months, states, cohorts, categories
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(24,4)").alias("value")) for c in numbers])
    item = F.concat_ws("/", *keys) if keys else F.lit("all")
    return rows.withColumn("_place", place).select(F.lit(view).alias("view"), F.col("_place").alias("position"), item.alias("item"), F.inline(measures))


def report_extracts(star: Star, inventory: DataFrame, funnel: DataFrame) -> DataFrame:
    """All views of the report: view, position, item, measure, value.

    `funnel` holds the accepted rows of the funnel report.
    """
    fact = star.fact_orders_cohort
    return reduce(DataFrame.union, [
        _long("customer_kpis", kpis.customer_kpis(star.dim_customers), [], []),
        _long("monthly_revenue", kpis.monthly_revenue(fact), ["year", "month"], [F.col("year"), F.col("month")]),
        _long("geographic_performance", kpis.geographic_performance(fact), ["state"], [F.col("state")]),
        _long("cohort_retention", cohort.cohort_retention(fact), ["cohort_month", "cohort_index"], [F.col("cohort_month"), F.col("cohort_index")]),
        _long("inventory_health", kpis.inventory_health(inventory, star.dim_products), ["product_category"], [F.desc_nulls_first("sell_through_pct"), F.col("product_category")]),
        _long("region_revenue", region_revenue(fact, star.dim_location), ["region"], [F.desc("revenue"), F.col("region")]),
        _long("conversion", conversion(funnel), [], []),
    ])


def write_extracts(extracts: DataFrame, folder: str) -> DataFrame:
    """Write one folder per view, its rows in their stated order, and return the table as stored."""
    extracts.repartition("view").sortWithinPartitions("view", "position", "measure").write.mode("errorifexists").partitionBy("view").parquet(folder)
    return extracts.sparkSession.read.schema(extracts.schema).parquet(folder).select(*extracts.columns)
