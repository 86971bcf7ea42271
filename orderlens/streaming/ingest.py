"""Incremental ingest of order export files with Structured Streaming.

Export files land in a folder as the storefront produces them; a re-export
repeats orders that were already ingested.  The stream reads the landing
folder as Parquet with the fixed export schema (never inferred) and merges
every micro-batch into one table of current lines, typed and numbered exactly
as the batch ingest does: after each batch the table on disk holds each
order's lines from its latest export file and nothing else.  A late file
holding an order replaces all of that order's earlier rows; orders it does not
hold are untouched, and so are the parts of the table without such orders.

Exactly once: the file source records the files of each batch in the
checkpoint before the batch runs, and merging lines that are already in the
table changes nothing, as they count once by line_uid.  A batch that is
replayed after a stop or a lost executor therefore leaves the table as it is,
also if the first try had replaced some parts already.  An order whose lines
arrive in several batches is put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.plans.orders import newest_versions, number_typed_lines, typed_lines
from orderlens.sources.parted import PART, PartedTable, order_part
from orderlens.sources.tables import SCHEMAS

LINES_SCHEMA = T.StructType([
    T.StructField(name, kind) for name, kind in [
        ("line_uid", T.LongType()), ("source_file", T.StringType()), ("order_name", T.StringType()),
        ("line_pos", T.IntegerType()), ("is_first", T.BooleanType()), ("lineitem_name", T.StringType()),
        ("lineitem_sku", T.StringType()), ("vendor", T.StringType()), ("quantity", T.IntegerType()),
        ("price", T.DecimalType(18, 2)),
    ]
])
# What the table is made from.  A batch can't leave out columns that its stream has read.
EXPORT_COLUMNS = ["line_uid", "source_file", "name", "lineitem_name", "lineitem_sku", "vendor", "lineitem_quantity", "lineitem_price"]


def line_table(spark: SparkSession, table_dir: str) -> PartedTable:
    return PartedTable(spark, table_dir, LINES_SCHEMA)


def merge_batch(batch: DataFrame, table_dir: str) -> None:
    """Bring the table up to date with one micro-batch of export lines (idempotent)."""
    table = line_table(batch.sparkSession, table_dir)
    new = typed_lines(batch).withColumn(PART, order_part(F.col("order_name")))
    every = table.read_parts_of(new).drop("line_pos", "is_first").unionByName(new)
    current = newest_versions(every, "order_name").drop(PART)
    table.replace(number_typed_lines(current).withColumn(PART, order_part(F.col("order_name"))))


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from `landing_dir` into the table at `table_dir`.

    With `available_now` the query ingests every file present and stops;
    otherwise it keeps watching the folder.
    """
    reader = spark.readStream.schema(SCHEMAS["order_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir).select(*EXPORT_COLUMNS)
    writer = (
        lines.writeStream.foreachBatch(lambda batch, _: merge_batch(batch, table_dir))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as stored: current lines of every order seen so far, typed and numbered."""
    return line_table(spark, table_dir).read().drop(PART)


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every file now in `landing_dir`, then return the current table."""
    query = start_ingest(spark, landing_dir, table_dir, checkpoint_location, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(spark, table_dir)
