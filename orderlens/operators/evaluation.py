"""Binary-classification metrics as distributed aggregates.

Scores are first collapsed to one row per distinct score (map-side
combined), which is all any of these metrics needs.  Cumulative counts over
the scores in descending order come from `running_totals`: the distinct
scores are range-partitioned, each partition's totals become start offsets
(one small row per partition), and a per-partition running sum adds the
offset.  No unpartitioned window is used, so the number of distinct scores
may grow with the data.

Definitions:
* ROC AUC: probability that a random positive scores above a random negative,
  ties counting one half; null without both classes.
* Average precision: sum over distinct thresholds (descending) of
  (recall - previous recall) x precision, not interpolated.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import checkpoint_dir


def score_counts(df: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score: positives and negatives at that score."""
    return df.filter(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )


def running_totals(df: DataFrame, order_col: str, cols: list[str], descending: bool = True,
                   num_partitions: int | None = None) -> DataFrame:
    """Add `cum_<c>` = sum of `c` over rows at or before each row in `order_col` order.

    `order_col` must be unique.
    """
    checkpoint_dir(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranged = (
        df.repartitionByRange(n, key)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table.
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    within = Window.partitionBy("_pid").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), on="_pid").select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"cum_{c}") for c in cols],
    )
    return out


def curve_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score (descending): tp, fp at or above it, and class totals as scalars."""
    counts = score_counts(df, score, label)
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    return cum.select("score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))


def roc_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    counts = score_counts(df, score, label)
    cum = running_totals(counts, "score", ["neg"], descending=False)
    # negatives strictly below each score, plus half of the tied ones
    credit = F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)
    agg = cum.agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    p = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    q = F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint")
    return agg.select(
        F.when((p > 0) & (q > 0), F.col("_credit") / (p.cast("double") * q.cast("double"))).cast("double").alias("auc"),
        p.alias("positives"),
        q.alias("negatives"),
    )


def average_precision(df: DataFrame, score: str, label: str) -> DataFrame:
    pts = curve_points(df, score, label)
    agg = pts.agg(
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"),
        F.sum("pos").alias("_p"),
    )
    return agg.select(F.when(F.col("_p") > 0, F.col("_s") / F.col("_p")).cast("double").alias("ap"))


def roc_pr_curves(df: DataFrame, score: str, label: str) -> DataFrame:
    pts = curve_points(df, score, label)
    positives = df.agg(F.count_if(F.col(label) == 1)).scalar()
    negatives = df.agg(F.count_if(F.col(label) != 1)).scalar()
    rows = df.agg(F.count(F.lit(1))).scalar()

    def safe(num, den):
        return F.when(den != 0, num / den).cast("double")

    return pts.select(
        F.col("score").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        safe(F.col("tp"), positives).alias("tpr"),
        safe(F.col("fp"), negatives).alias("fpr"),
        safe(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe(F.col("tp"), positives).alias("recall"),
        safe(positives, rows).alias("base_rate"),
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Four rows (actual, predicted, count) over {0,1}², zero cells included."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = df.agg(*[
        F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"c{a}{p}") for a, p in cells
    ])
    rows = F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("count"))
        for a, p in cells
    ])
    return agg.select(F.inline(rows))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    c = {
        (a, p): F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count")).otherwise(0))
        for a in (0, 1) for p in (0, 1)
    }
    agg = confusion.agg(*[v.alias(f"c{a}{p}") for (a, p), v in c.items()])

    def div(num, den):
        return F.when(den != 0, num / den).otherwise(F.lit(0.0))

    def cell(a, p):
        return F.col(f"c{a}{p}")

    stats = {}
    for k in (0, 1):
        o = 1 - k
        prec = div(cell(k, k), cell(k, k) + cell(o, k))
        rec = div(cell(k, k), cell(k, k) + cell(k, o))
        f1 = div(2 * prec * rec, prec + rec)
        support = cell(k, k) + cell(k, o)
        stats[k] = (prec, rec, f1, support)
    total = cell(0, 0) + cell(0, 1) + cell(1, 0) + cell(1, 1)
    acc = div(cell(0, 0) + cell(1, 1), total)

    def weighted(i):
        return div(stats[0][i] * stats[0][3] + stats[1][i] * stats[1][3], total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", *stats[0]),
        row("1", *stats[1]),
        row("accuracy", null, null, acc, total),
        row("macro avg", *[(stats[0][i] + stats[1][i]) / 2 for i in range(3)], total),
        row("weighted avg", weighted(0), weighted(1), weighted(2), total),
    )
    return agg.select(F.inline(rows))


def _tail(x: float, degrees: int) -> float:
    """Probability that a chi-square variable is at least x, by its finite series for whole degrees of freedom."""
    half, odd = x / 2, degrees % 2 / 2
    if half <= 0:
        return 1.0
    terms = (math.exp((j + odd) * math.log(half) - half - math.lgamma(j + odd + 1)) for j in range(degrees // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


@F.pandas_udf(T.DoubleType())
def chi_square_tail(x: pd.Series, degrees: pd.Series) -> pd.Series:
    """Significance of chi-square statistics, for small tables of results; null for a null statistic."""
    return pd.Series([None if pd.isna(a) else _tail(a, int(d)) for a, d in zip(x, degrees, strict=True)], dtype="float64")
