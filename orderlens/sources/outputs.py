"""Folders and files that jobs write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import checkpoint_dir


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's files: under `orderlens.output.dir` when set,
    else under the shared checkpoint folder."""
    root = spark.conf.get("orderlens.output.dir", None) or os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def saved(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet to `folder`/`name` and return it as read from there."""
    path = os.path.join(folder, name)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept(rows: DataFrame) -> DataFrame:
    """An intermediate table, computed once and read back from the shared checkpoint folder."""
    return saved(rows, checkpoint_dir(rows.sparkSession), f"kept-{uuid.uuid4().hex}")


def saved_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write a table as CSV with a header, for people and other programs."""
    rows.write.mode("errorifexists").option("header", True).csv(os.path.join(folder, name))
