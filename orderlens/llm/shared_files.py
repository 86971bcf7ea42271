"""Files in shared storage that tasks read or write as streams."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.storage import small_batches
from orderlens.session import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """Path of a folder, not made yet, that all executors can reach."""
    return f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system of a path or URI (as Spark writes them) and the path in it."""
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def write_by_part(rows: DataFrame) -> str:
    """Write a table with a column `part`, the number of the partition that needs each row; returns the folder."""
    small_batches(rows.sparkSession)
    folder = new_folder(rows.sparkSession)
    rows.repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def read_part(folder: str, part: int, columns: dict[str, pa.DataType]) -> pa.Table:
    """The rows for one partition, read inside its task; empty if there are none."""
    system, path = file_system(f"{folder}/part={part}")
    if system.get_file_info(path).type != fs.FileType.Directory:
        return pa.table({name: pa.array([], kind) for name, kind in columns.items()})
    return parquet.read_table(path, columns=list(columns), filesystem=system, partitioning=None)
