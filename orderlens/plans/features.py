"""Leakage-safe first-order features and the repeat-purchase label.

A customer's first order is the earliest `created_utc` (ties by order name).
It is picked with `min_by(struct, (created_utc, order_name))` in one
map-side-combined aggregation per customer, so a customer with a huge order
history (a reseller) is folded partially on every mapper instead of being
sorted in one window task.

The "literal" variant reproduces the original program, which took each
first-order field as the earliest *non-null* value over all of the
customer's orders; a later order's discount code can then leak into the
first-order features.  It is kept to measure that leak, not to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import geography, products
from orderlens.operators.evaluation import chi_square_tail
from orderlens.operators.numbering import ordinal_within_group
from orderlens.plans.families import order_basket_features
from orderlens.plans.orders import order_base
from orderlens.plans.rfm import base_orders
from orderlens.sources.outputs import kept

FEATURE_COLUMNS = [
    "email", "first_order_value", "n_distinct_products", "basket_size", "discount_used",
    "marketing_optin", "has_product_a", "has_product_b", "has_product_c", "has_product_d",
    "has_product_e", "region", "season", "repeat",
]
NUMERIC = ["first_order_value", "n_distinct_products", "basket_size"]
BINARY = ["discount_used", "marketing_optin", "has_product_a", "has_product_b",
          "has_product_c", "has_product_d", "has_product_e"]
CATEGORICAL = ["region", "season"]
FIRST_ORDER_FIELDS = ["subtotal", "total", "discount_code", "accepts_marketing", "state"]


def utc_month(ts: Column) -> Column:
    """Calendar month of an instant in UTC, whatever the session time zone."""
    return F.month(F.to_utc_timestamp(ts, F.current_timezone()))


def _first_orders(base: DataFrame, literal: bool) -> DataFrame:
    order_key = F.struct(F.col("created_utc"), F.col("order_name"))
    fields = F.struct("order_name", "created_utc", *FIRST_ORDER_FIELDS)
    aggs = [
        F.min_by(fields, order_key).alias("first"),
        F.count(F.lit(1)).alias("n_orders"),
    ]
    if literal:
        for f in FIRST_ORDER_FIELDS:
            aggs.append(F.min_by(F.col(f), F.when(F.col(f).isNotNull(), order_key)).alias(f"lit_{f}"))
    per_customer = base.groupBy("email_key").agg(*aggs)
    src = (lambda f: F.col(f"lit_{f}")) if literal else (lambda f: F.col(f"first.{f}"))
    return per_customer.select(
        F.col("email_key").alias("email"),
        F.col("first.order_name").alias("order_name"),
        F.col("first.created_utc").alias("created_utc"),
        *[src(f).alias(f) for f in FIRST_ORDER_FIELDS],
        (F.col("n_orders") >= 2).cast("int").alias("repeat"),
    )


def first_order_features(orders: DataFrame, baskets: DataFrame, literal: bool = False) -> DataFrame:
    """One row per customer whose first-order total is not 0 (null kept)."""
    firsts = _first_orders(base_orders(orders), literal)
    kept = firsts.filter(~F.coalesce(F.col("total") == 0, F.lit(False)))
    joined = kept.join(baskets, on="order_name", how="left")
    return joined.select(
        "email",
        F.coalesce(F.col("subtotal").cast("double"), F.lit(0.0)).alias("first_order_value"),
        F.coalesce(F.col("n_distinct_products"), F.lit(0)).cast("int").alias("n_distinct_products"),
        F.coalesce(F.col("basket_size"), F.lit(0)).cast("bigint").alias("basket_size"),
        F.col("discount_code").isNotNull().cast("int").alias("discount_used"),
        F.coalesce(F.col("accepts_marketing") == "yes", F.lit(False)).cast("int").alias("marketing_optin"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in BINARY[2:]],
        geography.census_region(F.upper(F.trim(F.col("state")))).alias("region"),
        products.season_of_month(utc_month(F.col("created_utc"))).alias("season"),
        "repeat",
    )


def modelling_population_counts(orders: DataFrame, features: DataFrame) -> DataFrame:
    firsts = _first_orders(base_orders(orders), literal=False)
    population = firsts.agg(
        F.count(F.lit(1)).alias("all_customers"),
        F.count_if(F.col("repeat") == 1).alias("all_repeaters"),
        F.count_if(F.col("total") == 0).alias("comp_customers"),
    )
    base = features.agg(
        F.count(F.lit(1)).alias("base_customers"),
        F.count_if(F.col("repeat") == 1).alias("base_repeaters"),
    )
    return population.select(
        "*",
        base.select("base_customers").scalar().alias("base_customers"),
        base.select("base_repeaters").scalar().alias("base_repeaters"),
    ).withColumn(
        "base_rate",
        F.when(F.col("base_customers") > 0, F.col("base_repeaters") / F.col("base_customers")),
    )


def majority_baseline(features: DataFrame) -> DataFrame:
    return features.agg(
        F.when(F.count(F.lit(1)) > 0, 1 - F.count_if(F.col("repeat") == 1) / F.count(F.lit(1)))
        .cast("double").alias("accuracy")
    )


VALUE_BAND = 50


def first_order_repeat_rates(features: DataFrame) -> DataFrame:
    """Repeat rate by each value of each first-order attribute, with a chi-square test per attribute.

    The order value counts in bands of VALUE_BAND, named by their lower bound.  The test asks whether
    customers with different values come back at different rates; it is null when all customers
    behave alike or have the same value.
    """
    text = {c: F.col(c).cast("string") for c in features.columns if c not in ("email", "repeat")}
    text["first_order_value"] = (F.floor(F.col("first_order_value") / VALUE_BAND) * VALUE_BAND).cast("string")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("attribute"), v.alias("value")) for c, v in text.items()]))
    counts = features.select("repeat", values).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("repeat") == 1).alias("repeaters")
    )
    # From here on one row for each value of an attribute.
    alike = Window.partitionBy("attribute")
    overall = F.sum("repeaters").over(alike) / F.sum("customers").over(alike)
    expected = F.col("customers") * F.col("overall")
    # Both outcomes of a value miss their expectation by the same number of customers.
    missed = (F.col("repeaters") - expected) ** 2 / (expected * (1 - F.col("overall")))
    tested = (F.col("overall") > 0) & (F.col("overall") < 1) & (F.col("degrees") > 0)
    rated = counts.withColumns({"overall": overall, "degrees": (F.count(F.lit(1)).over(alike) - 1).cast("int")})
    scored = rated.withColumn("chi_square", F.sum(F.when(tested, missed)).over(alike))
    return scored.select(
        "attribute", "value", "customers", "repeaters", (F.col("repeaters") / F.col("customers")).alias("repeat_rate"),
        F.round("chi_square", 6).alias("chi_square"), "degrees", chi_square_tail("chi_square", "degrees").cast("decimal(5,4)").alias("p_value"),
    )


SPLIT_SEED = 42
N_FOLDS = 5


def _seeded_order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("email"))


def split_positions(features: DataFrame, seed: int = SPLIT_SEED, label: str = "repeat") -> DataFrame:
    """email, label, position within its label class in seeded pseudo-random order, class size.

    The position is a distributed ordinal (range partitions + offsets): the
    label has only two values, so a window partitioned by it would put half
    of all customers into each of two tasks.
    """
    keyed = features.select("email", label, _seeded_order(seed).alias("_h"))
    numbered = ordinal_within_group(keyed, [label], ["_h", "email"], "_pos")
    # One row per label value: bounded.
    sizes = features.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return numbered.join(F.broadcast(sizes), on=label).select("email", label, "_pos", "_n")


def stratified_split(features: DataFrame, seed: int = SPLIT_SEED, label: str = "repeat") -> DataFrame:
    """Exactly round(n/4) (halves up) of each label class go to 'test', chosen by a seeded hash."""
    pos = split_positions(features, seed, label)
    n_test = F.floor((F.col("_n") + 2) / 4)
    return pos.select(
        "email", label, F.when(F.col("_pos") <= n_test, "test").otherwise("train").alias("part")
    )


def stratified_folds(features: DataFrame, seed: int = SPLIT_SEED, label: str = "repeat",
                     n_folds: int = N_FOLDS) -> DataFrame:
    """Five folds over the training part; per-label fold sizes differ by at most one."""
    pos = split_positions(features, seed, label)
    n_test = F.floor((F.col("_n") + 2) / 4)
    train = pos.filter(F.col("_pos") > n_test)
    return train.select(
        "email", label, F.pmod(F.col("_pos") - n_test - 1, F.lit(n_folds)).cast("int").alias("fold")
    )


def whole_table_folds(features: DataFrame, seed: int = SPLIT_SEED, label: str = "repeat",
                      n_folds: int = N_FOLDS) -> DataFrame:
    """Stratified folds over every row (for out-of-fold predictions)."""
    pos = split_positions(features, seed, label)
    return pos.select("email", label, F.pmod(F.col("_pos") - 1, F.lit(n_folds)).cast("int").alias("fold"))


def class_weights(split: DataFrame, label: str = "repeat") -> DataFrame:
    """Balanced weights n_train / (2 n_class) from the training part."""
    train = split.filter(F.col("part") == "train")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).select(
        label, "n", (n_train / (F.col("n") * 2)).cast("double").alias("weight")
    )


class Modelling:
    """The modelling table and its split for one export and rule set.

    Jobs that read the orders several times let them be stored.
    """

    def __init__(self, lines: DataFrame, rules: DataFrame, literal: bool = False, store: bool = False):
        self.orders = kept(order_base(lines)) if store else order_base(lines)
        self.baskets = order_basket_features(lines, rules)
        self.features = first_order_features(self.orders, self.baskets, literal)
