"""Raw export files: CSV reading, and streaming of files that arrive in pieces."""

import csv
import os

from compare import normalized
from orderlens.plans.orders import export_ingest
from orderlens.sources.tables import EXPORT_TEXT_COLUMNS, SCHEMAS, read_export_csv
from orderlens.streaming import ingest
from orderlens.streaming.ingest import ingest_available


def _line(uid, file, order, item, **more):
    """A made-up export row; fields not named are null."""
    values = {"line_uid": uid, "source_file": file, "name": order, "lineitem_name": item, "lineitem_quantity": "1", "lineitem_price": "2.00"} | more
    return tuple(values.get(f.name) for f in SCHEMAS["order_lines"].fields)


def test_one_file_in_two_batches_with_a_restart_keeps_all_lines(spark, scratch_dir):
    landing, table, state = (os.path.join(scratch_dir, x) for x in ("landing", "table", "state"))
    old = [_line(1, "orders_1.csv", "#1", "cap"), _line(2, "orders_1.csv", "#2", "mug")]
    new = [_line(10 + i, "orders_2.csv", "#1", f"item {i}") for i in range(4)]
    for part in (old, new[:2], new[2:], new[2:]):
        spark.createDataFrame(part, SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(landing)
        got = ingest_available(spark, landing, table, state)
    assert normalized(got.collect()) == normalized(export_ingest(spark.createDataFrame(old + new, SCHEMAS["order_lines"])).collect())
    assert got.count() == 5


def test_a_batch_reads_only_the_columns_that_the_table_is_made_from(spark, scratch_dir, monkeypatch):
    landing, table, state = (os.path.join(scratch_dir, x) for x in ("landing", "table", "state"))
    spark.createDataFrame([_line(1, "orders_1.csv", "#1", "cap")], SCHEMAS["order_lines"]).write.parquet(landing)
    read, merge = [], ingest.merge_batch
    monkeypatch.setattr(ingest, "merge_batch", lambda batch, to: (read.extend(batch.columns), merge(batch, to)))
    assert ingest_available(spark, landing, table, state).count() == 1
    assert len(read) == 8


def test_csv_files_with_the_export_header_read_like_the_same_rows(spark, scratch_dir):
    rows = [
        _line(0, "orders_a.csv", "#1", "cap", notes='two lines,\nand "quotes"'), _line(1, "orders_a.csv", "#1", "mug"),
        _line(1 << 33, "orders_b.csv", "#2", "bag"),
    ]
    header = [c.replace("_", " ").capitalize() for c in EXPORT_TEXT_COLUMNS[1:]]
    for name in ("orders_a.csv", "orders_b.csv"):
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            csv.writer(file).writerows([header, *(["" if v is None else v for v in r[2:]] for r in rows if r[1] == name)])
    got = read_export_csv(spark, [os.path.join(scratch_dir, x) for x in ("orders_b.csv", "orders_a.csv")])
    assert got.filter("notes is not null").first()["notes"] == 'two lines,\nand "quotes"'
    assert sorted(map(tuple, export_ingest(got).collect()), key=str) == sorted(
        map(tuple, export_ingest(spark.createDataFrame(rows, SCHEMAS["order_lines"])).collect()), key=str
    )
