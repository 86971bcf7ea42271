"""Parts of stored tables are replaced one by one, and late or replayed export lines merge."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import normalized
from conftest import data_root
from orderlens.plans.orders import export_ingest
from orderlens.sources.parted import PartedTable, order_part
from orderlens.sources.tables import Inputs
from orderlens.streaming.ingest import current_table, merge_batch


def test_only_named_parts_change_and_a_stopped_update_is_finished(spark, scratch_dir):
    schema = spark.createDataFrame([], "k int, v string").schema
    table = PartedTable(spark, f"{scratch_dir}/t", schema)
    rows = lambda *r: spark.createDataFrame(r, "k int, v string, part int")
    assert table.read().count() == 0
    table.replace(rows((1, "a", 0), (2, "b", 0), (3, "c", 1)))
    table.replace(rows((2, "B", 0)))
    assert sorted(tuple(r) for r in table.read().collect()) == [(2, "B", 0), (3, "c", 1)]
    # An update that was written whole, but stopped before the table took it over.
    rows((4, "d", 1)).write.parquet(f"{table.staged}/stopped")
    assert sorted(tuple(r) for r in table.read([1]).collect()) == [(4, "d", 1)]
    table.replace(rows((5, "e", 1)))
    assert sorted(tuple(r) for r in table.read([1]).collect()) == [(5, "e", 1)]


def test_rows_are_written_once_and_those_replaced_stay_beside_the_table(spark, scratch_dir):
    table = PartedTable(spark, f"{scratch_dir}/t", spark.createDataFrame([], "k int").schema)
    for k in (1, 2):
        table.replace(spark.createDataFrame([(k, 0)], "k int, part int"))
    held, beside = ({f.name for f in Path(top).rglob("part-*.parquet")} for top in (table.path, table.staged))
    assert len(held) == len(beside) == 1 and not held & beside
    assert [r.k for r in spark.read.parquet(table.path).collect()] == [2]


@pytest.mark.parametrize("step", ["old files move out", "new files move in"])
def test_an_update_stopped_while_its_files_move_is_finished(spark, scratch_dir, step):
    class Stopped(PartedTable):
        def _move(self, found, to):
            stops = (to == self.path) == (step == "new files move in")
            super()._move(found[:1] if stops else found, to)
            if stops:
                raise KeyboardInterrupt

    schema = spark.createDataFrame([], "k int").schema
    rows = lambda *r: spark.createDataFrame(r, "k int, part int")
    PartedTable(spark, f"{scratch_dir}/t", schema).replace(rows((1, 0), (2, 1), (3, 2)))
    with pytest.raises(KeyboardInterrupt):
        Stopped(spark, f"{scratch_dir}/t", schema).replace(rows((10, 0), (20, 1)))
    table = PartedTable(spark, f"{scratch_dir}/t", schema)
    assert sorted(r.k for r in table.read().collect()) == [3, 10, 20]
    assert table.read_parts_of(rows((0, 2))).collect() == [(3, 2)]


def test_orders_without_a_number_have_parts_of_their_own(spark):
    names = spark.createDataFrame([("#5",), ("#250000",), ("x",), ("#",), ("#12a",)], "name string")
    parts = [r[0] for r in names.select(order_part(F.col("name"))).collect()]
    assert parts[:2] == [0, 2] and all(p < 0 for p in parts[2:])


def test_merged_batches_hold_the_current_lines_after_each_one(spark, scratch_dir):
    lines = Inputs(spark, os.path.join(data_root(), "odd")).order_lines
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    third = len(files) // 3
    # Newest files first, then older ones, then the newest again; one batch ends within a file.
    batches = [lines.filter(F.col("source_file").isin(files[third:])), lines.filter(F.col("source_file").isin(files[:third]) & (F.col("line_uid") % 2 == 0)),
               lines.filter(F.col("source_file").isin(files[:third]) & (F.col("line_uid") % 2 == 1)), lines.filter(F.col("source_file").isin(files[third:]))]
    seen = None
    for batch in batches:
        merge_batch(batch, f"{scratch_dir}/lines")
        seen = batch if seen is None else seen.union(batch).dropDuplicates(["line_uid"])
        got, expected = current_table(spark, f"{scratch_dir}/lines"), export_ingest(seen)
        assert got.columns == expected.columns and normalized(got.collect()) == normalized(expected.collect())
