"""Dense ordinal numbering without a single-partition window.

`ROW_NUMBER() OVER (ORDER BY key)` with no PARTITION BY moves every row into
one task.  For dimension keys (customers, products) that grow with the data
this does not scale, so numbering is done in two distributed passes:

1. range-partition by the key, sort within partitions and tag each row with
   `monotonically_increasing_id()` (partition index in the upper bits, row
   position within the partition in the lower 33 bits);
2. count rows per partition (one small row per partition), turn the counts
   into start offsets and add them back.

The range boundaries come from sampling, so the tagged frame is written as a
reliable checkpoint between the passes: both passes then see exactly the
same partitions.  The per-partition counts are bounded by the partition
count, not by the data.

`ordinal_within_group` does the same per group (e.g. line position within an
order), so one huge group is spread over many range partitions instead of
one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _tagged(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(_num_partitions(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def dense_number(
    df: DataFrame,
    order_by: list[str],
    id_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `id_col` = 1..N following `order_by` ascending (code-point order for text).

    Rows must be unique on `order_by`; the result is then the dense rank.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    tagged = _tagged(df, keys, num_partitions)
    pid = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per partition: a bounded table, safe to broadcast.
    offsets = counts.select("_pid", F.coalesce(before, F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), pid == F.col("_pid"), "inner").withColumn(
        id_col, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_MASK)) + 1).cast("bigint")
    )
    return out.drop("_mid", "_pid", "_offset")


def ordinal_within_group(
    df: DataFrame,
    group_by: list[str],
    order_by: str | list[str],
    ordinal_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `ordinal_col` = 1-based position of each row within its group by `order_by`.

    `order_by` (one or more columns) must be unique within a group.  A group larger than a range
    partition is split across partitions; its per-partition offsets come
    from a table with one row per (group, partition).
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = [F.col(c).asc_nulls_first() for c in [*group_by, *order_cols]]
    tagged = _tagged(df, keys, num_partitions).withColumn(
        "_pid", F.shiftright(F.col("_mid"), _LOW_BITS)
    )
    stats = tagged.groupBy(*group_by, "_pid").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n")
    )
    before = F.sum("_n").over(
        Window.partitionBy(*group_by)
        .orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = stats.select(*group_by, "_pid", "_first_mid", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = tagged.join(stats, on=[*group_by, "_pid"], how="inner")
    return joined.withColumn(
        ordinal_col,
        (F.col("_mid") - F.col("_first_mid") + F.col("_before") + 1).cast("int"),
    ).drop("_mid", "_pid", "_first_mid", "_before")
