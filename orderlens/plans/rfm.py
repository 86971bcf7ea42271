"""Recency, frequency and monetary value per customer, the zero-spend cohort,
and the standardised features that feed segmentation.

Every per-customer figure is one map-side-combined aggregation of the
order-grain table by email key; the global snapshot and feature statistics
are scalar aggregates (`DataFrame.scalar()`), so no customer row is ever
paired with a one-row table by a cross join and no unpartitioned window is
used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from orderlens.functions import products
from orderlens.plans.orders import order_base
from orderlens.sources.outputs import kept

_DAY_MICROS = 86_400_000_000


def base_orders(orders: DataFrame) -> DataFrame:
    """Orders with a customer key and a parsed creation instant."""
    return orders.filter(F.col("email_key").isNotNull() & F.col("created_utc").isNotNull())


def customer_activity(orders: DataFrame) -> DataFrame:
    """Per customer: first/last order, frequency, monetary, orders without code,
    orders per discount bucket; plus the global snapshot as a scalar column."""
    base = base_orders(orders)
    snapshot = base.agg(F.max("created_utc")).scalar()
    bucket = products.discount_bucket(F.col("discount_code"))
    bucket_counts = [
        F.count_if(bucket == label).alias(f"_bucket_{i}")
        for i, (label, _, _) in enumerate(products.DISCOUNT_BUCKETS)
    ] + [F.count_if(bucket == products.DEFAULT_BUCKET).alias(f"_bucket_{len(products.DISCOUNT_BUCKETS)}")]
    agg = base.groupBy("email_key").agg(
        F.min("created_utc").alias("first_order"),
        F.max("created_utc").alias("last_order"),
        # order_base holds one row per order, so a row count is the distinct-order count.
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("total"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("monetary"),
        F.count_if(F.col("discount_code").isNull()).alias("orders_without_code"),
        *bucket_counts,
    )
    elapsed = F.unix_micros(snapshot) - F.unix_micros(F.col("last_order"))
    return agg.withColumn("recency", F.floor(elapsed / F.lit(_DAY_MICROS)).cast("int"))


def customer_rfm(orders: DataFrame) -> DataFrame:
    a = customer_activity(orders)
    return a.select(F.col("email_key").alias("email"), "last_order", "recency", "frequency", "monetary")


def zero_dollar_customers(orders: DataFrame) -> DataFrame:
    a = customer_activity(orders).filter(F.col("monetary") == 0)
    return a.select(F.col("email_key").alias("email"), "frequency", "first_order", "last_order")


def zero_dollar_cohort_profile(orders: DataFrame) -> DataFrame:
    a = customer_activity(orders).filter(F.col("monetary") == 0)
    return a.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("orders"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        F.coalesce(F.sum("orders_without_code"), F.lit(0)).cast("bigint").alias("orders_without_code"),
    )


def zero_cohort_discount_buckets(orders: DataFrame) -> DataFrame:
    """Orders of the zero-spend cohort per operational discount bucket (non-empty buckets)."""
    a = customer_activity(orders).filter(F.col("monetary") == 0)
    labels = [label for label, _, _ in products.DISCOUNT_BUCKETS] + [products.DEFAULT_BUCKET]
    totals = a.agg(*[F.sum(f"_bucket_{i}").alias(f"_b{i}") for i in range(len(labels))])
    rows = F.array(*[
        F.struct(F.lit(label).alias("bucket"), F.coalesce(F.col(f"_b{i}"), F.lit(0)).cast("bigint").alias("orders"))
        for i, label in enumerate(labels)
    ])
    return totals.select(F.inline(rows)).filter(F.col("orders") > 0)


def zero_cohort_top_families(orders: DataFrame, family_lines: DataFrame, k: int = 6) -> DataFrame:
    """The k most frequent families among the zero-spend cohort's non-excluded lines."""
    zero = zero_dollar_customers(orders).select(F.col("email").alias("email_key"))
    cohort_orders = base_orders(orders).join(zero, on="email_key", how="left_semi").select("order_name")
    lines = family_lines.filter(~F.col("excluded")).join(cohort_orders, on="order_name", how="left_semi")
    counts = lines.groupBy("family").agg(F.count(F.lit(1)).alias("n_lines"))
    # One row per family: the family set is bounded by the rule table.
    rank = F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("family").asc()))
    return counts.select(rank.cast("int").alias("rank"), "family", "n_lines").filter(F.col("rank") <= k)


def repeat_rate_summary(rfm: DataFrame) -> DataFrame:
    def row(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("population"),
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("frequency") >= 2).alias("repeaters"),
        )

    both = row("all", rfm).unionByName(row("paying", rfm.filter(F.col("monetary") != 0)))
    return both.withColumn(
        "repeat_rate",
        F.when(F.col("customers") > 0, F.col("repeaters") / F.col("customers")).cast("double"),
    )


def paying_customer_rfm(rfm: DataFrame) -> DataFrame:
    return rfm.filter(F.col("monetary") != 0)


def raw_features(paying: DataFrame) -> DataFrame:
    """recency, ln(1+frequency), ln(1+monetary); all null when monetary < 0."""
    valid = F.col("monetary") >= 0
    return paying.select(
        "email",
        F.when(valid, F.col("recency").cast("double")).alias("recency"),
        F.when(valid, F.log1p(F.col("frequency").cast("double"))).alias("log_frequency"),
        F.when(valid, F.log1p(F.col("monetary").cast("double"))).alias("log_monetary"),
    )


FEATURES = ["recency", "log_frequency", "log_monetary"]


def standardise(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """(x - mean) / population std per column over rows where all `cols` are
    non-null; 0 for a constant column.  Statistics are scalar aggregates."""
    valid = df.dropna(subset=cols)
    out = []
    for c in cols:
        mean = valid.agg(F.avg(c)).scalar()
        sd = valid.agg(F.stddev_pop(c)).scalar()
        z = F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0))
        out.append(F.when(F.col(c).isNotNull(), z).alias(c + suffix))
    return df.select(*[c for c in df.columns if c not in cols], *out)


def rfm_features(paying: DataFrame) -> DataFrame:
    return standardise(raw_features(paying), FEATURES)


HISTOGRAM_BINS = 40


def rfm_histograms(paying: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram rows (series, bin, bin_start, customers) of five series."""
    series = {
        "recency": F.col("recency").cast("double"),
        "frequency": F.col("frequency").cast("double"),
        "monetary": F.col("monetary").cast("double"),
        "log_frequency": F.log1p(F.col("frequency").cast("double")),
        "log_monetary": F.when(F.col("monetary") > -1, F.log1p(F.col("monetary").cast("double"))),
    }
    long = paying.select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("series"), v.alias("x")) for k, v in series.items()]))
    ).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    # One row per series (five rows): a bounded table.
    bounds = long.groupBy("series").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins))
    )
    binned = long.join(F.broadcast(bounds), on="series").select(
        "series", b.cast("int").alias("bin"), "lo", width.alias("w")
    )
    return binned.groupBy("series", "bin").agg(
        (F.first("lo") + (F.col("bin") - 1) * F.first("w")).alias("bin_start"),
        F.count(F.lit(1)).alias("customers"),
    )


class Customers:
    """Customer-level tables of one export, shared between jobs.

    Jobs that read them several times let them be stored: the export is then reduced
    to orders, and these to customers, only once.
    """

    def __init__(self, lines: DataFrame, store: bool = False):
        self.lines = lines
        self.orders = kept(order_base(lines)) if store else order_base(lines)
        self.activity = customer_activity(self.orders)
        if store:
            self.activity = kept(self.activity)
        self.rfm = self.activity.select(
            F.col("email_key").alias("email"), "last_order", "recency", "frequency", "monetary"
        )
        self.paying = paying_customer_rfm(self.rfm)
        self.features = rfm_features(self.paying)
