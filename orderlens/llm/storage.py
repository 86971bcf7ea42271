"""Intermediate tables and fixed-size key filters of the operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

BATCH_ROWS, BATCH_BYTES = 1000, 1 << 22
READ_ROWS = 512  # texts that a task decodes from Parquet at a time
ROW_GROUP_BYTES = 1 << 25  # each task that writes texts holds a row group in memory
FILTER_SLOTS = 1 << 17  # 64 bits each: one megabyte of bits, whatever the input


def small_batches(spark: SparkSession) -> None:
    """Let the session read texts and hand them to Python in small batches, and write them in small row groups.

    Texts may be long; Spark's own limits allow tens of megabytes a batch, of which a task
    holds several copies.  Smaller limits that are set already stay, and so does any size of
    row groups.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{BATCH_BYTES}b")
    if int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) > READ_ROWS:
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(READ_ROWS))
    if not spark.conf.get("parquet.block.size", None):
        spark.conf.set("parquet.block.size", str(ROW_GROUP_BYTES))


def stored(rows: DataFrame) -> DataFrame:
    """Write a table under the session's shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the rows once and
    lets later steps read single columns.
    """
    small_batches(rows.sparkSession)
    path = f"{checkpoint_dir(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def key_filter(keys: DataFrame, h: Column) -> DataFrame:
    """Bit table (slot, bits) of a column of 64-bit hashes; at most FILTER_SLOTS rows."""
    return (
        keys.select(h.bitwiseAND(FILTER_SLOTS - 1).alias("slot"), F.shiftrightunsigned(h, 58).cast("int").alias("bit"))
        .groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )


class HashFilter:
    """The bit table of some hashes as an array, for tests inside Python tasks."""

    def __init__(self, keys: DataFrame, h: Column):
        table = key_filter(keys.filter(h.isNotNull()), h).toPandas()
        self.bits = np.zeros(FILTER_SLOTS, np.uint64)
        self.bits[table["slot"]] = table["bits"].to_numpy(np.int64).view(np.uint64)

    def __call__(self, h: np.ndarray) -> np.ndarray:
        """Whether each hash may be among the keys; always true for the keys themselves."""
        return (self.bits[h & np.uint64(FILTER_SLOTS - 1)] >> (h >> np.uint64(58))) & np.uint64(1) == 1


def split_by_keys(rows: DataFrame, key: str, keys: DataFrame, keys_key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is among `keys`, with a few others, and the remaining rows.

    A reduction to run before an exact join: `rows` is not shuffled and only the
    fixed-size bit table is broadcast.  Rows with a null key are in the second part.
    """
    bits = F.broadcast(key_filter(keys, F.xxhash64(keys_key)))
    h = F.xxhash64(key)
    found = F.coalesce(F.getbit(bits["bits"], F.shiftrightunsigned(h, 58).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull()
    own = [rows[c] for c in rows.columns]
    slot = h.bitwiseAND(FILTER_SLOTS - 1) == bits["slot"]
    return rows.join(bits, slot).filter(found).select(*own), rows.join(bits, slot, "left").filter(~found).select(*own)


def with_keys(rows: DataFrame, key: str, keys: DataFrame, keys_key: str) -> DataFrame:
    """The first part of `split_by_keys`."""
    return split_by_keys(rows, key, keys, keys_key)[0]


def without_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows whose key is not in the column of that name in `keys`; rows with a null key stay."""
    some, rest = split_by_keys(rows, key, keys, key)
    return some.join(keys.select(key), key, "left_anti").select(*rows.columns).union(rest)
