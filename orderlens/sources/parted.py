"""Stored tables that are kept up to date by replacing some of their parts.

A parted table is a Parquet folder partitioned by an integer column `part`.  An update
reads the parts it touches, works out their new rows and replaces just these parts; the
files of all others stay.

The new rows are written once, whole, beside the table.  Then the files of the parts that they
replace move out of the table into the update's folder, and the new files move in.  An update
that was stopped in between is finished by the next use of the table, so a part is never lost.
The files moved out stay beside the table; they can be deleted at any time while no update runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
ORDERS_PER_PART = 100_000
_OTHER_PARTS = 64  # for names without a number


def order_part(name: Column, span: int = ORDERS_PER_PART) -> Column:
    """Part of an order: orders of neighbouring numbers share one.

    A new export file mostly holds the newest orders, so it touches few parts.  Names that
    aren't `#<number>` are spread over negative part numbers.
    """
    number = F.regexp_extract(name, r"^#(\d{1,18})$", 1).try_cast("long")
    return F.coalesce(F.floor(number / span), -1 - F.pmod(F.xxhash64(name), F.lit(_OTHER_PARTS))).cast("int")


class PartedTable:
    """One parted table; `schema` names its columns without `part`."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.staged = spark, path, f"{path}_updates"
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema if f.name != PART] + [T.StructField(PART, T.IntegerType())])

    def _files(self, path: str):
        """Hadoop's view of a path: works for every store that Spark can write to."""
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def _exists(self, path: str) -> bool:
        files, target = self._files(path)
        return files.exists(target)

    def _part_files(self, path: str) -> list:
        """The data files in a folder's parts."""
        files, top = self._files(path)
        parts = [s.getPath() for s in files.listStatus(top) if s.getPath().getName().startswith(f"{PART}=")] if files.exists(top) else []
        return [s.getPath() for part in parts for s in files.listStatus(part)]

    def _move(self, found: list, to: str) -> None:
        """Move data files to the same parts of another folder."""
        files, _ = self._files(to)
        for file in found:
            _, part = self._files(os.path.join(to, file.getParent().getName()))
            files.mkdirs(part)
            if not files.rename(file, self._files(f"{part.toString()}/{file.getName()}")[1]):
                raise OSError(f"{file.toString()} can't be moved to {part.toString()}")

    def _mark(self, update: str, step: str) -> None:
        files, mark = self._files(os.path.join(update, step))
        files.create(mark).close()

    def _finish(self, update: str) -> None:
        """Put a written update in place; each step can be repeated after a stop."""
        new = self._part_files(update)
        if not self._exists(f"{update}/_CLEARED"):
            parts = {file.getParent().getName() for file in new}
            self._move([file for file in self._part_files(self.path) if file.getParent().getName() in parts], f"{update}/_replaced")
            self._mark(update, "_CLEARED")
        self._move(new, self.path)
        self._mark(update, "_DONE")

    def recover(self) -> None:
        """Finish an update that was written whole but not put in place."""
        if self._exists(self.staged):
            files, staged = self._files(self.staged)
            for status in files.listStatus(staged):
                update = status.getPath().toString()
                if self._exists(f"{update}/_SUCCESS") and not self._exists(f"{update}/_DONE"):
                    if self._exists(f"{update}/_CLEARED") or self._part_files(update):
                        self._finish(update)
                    else:  # rows that aren't in folders of their parts
                        self.replace(self.spark.read.schema(self.schema).parquet(update))
                        self._mark(update, "_DONE")

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table, or some parts of it only, with the column `part`."""
        self.recover()
        if not self._exists(self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)  # known to be empty when a plan is made
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows if parts is None else rows.filter(F.col(PART).isin(parts))

    def read_parts_of(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all parts that `rows` name; looks through `rows` only if anything is stored."""
        self.recover()
        return self.read([r[0] for r in rows.select(PART).distinct().collect()] if self._exists(self.path) else None)

    def replace(self, rows: DataFrame, dealt: bool = False) -> None:
        """Put `rows`, all rows of the parts that they name, in place of what these parts hold.

        A part that no row names stays as it is; it can't be emptied.  With `dealt`, each part's
        rows already lie in few partitions and aren't shuffled.
        """
        update = os.path.join(self.staged, uuid.uuid4().hex)
        rows = rows.select(*self.schema.fieldNames())
        (rows if dealt else rows.repartition(PART)).write.partitionBy(PART).parquet(update)
        self._finish(update)
