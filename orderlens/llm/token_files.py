"""Token counts of the documents in flat token files without an index.

A flat file holds the ids of all documents one after the other, each document closed by
an end-of-document id.  Files are cut into blocks that tasks read side by side; each block
is searched for the end id as an array.  A prefix scan over the blocks of a file then tells
each one how many documents ended before it and where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.shared_files import file_system
from orderlens.llm.storage import stored

BLOCK_TOKENS = 1 << 22


def _ends(end_id: int, kind: str, block_tokens: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = np.dtype(kind).itemsize
        for batch in batches:
            for path, block in zip(batch["path"], batch["block"], strict=True):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    file.seek(block * block_tokens * width)
                    tokens = np.frombuffer(file.read(block_tokens * width), kind)
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [np.flatnonzero(tokens == end_id) + block * block_tokens]})

    return run


def count_tokens(files: DataFrame, end_id: int, kind: str = "<u4", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of flat token files.

    `files` has a row for each file: path and bytes.  `kind` is the numpy type of an id.
    Returns path, document (from 0, in file order), first_token, n_tokens (without the end id)
    and closed.  Two end ids in a row are an empty document.  Tokens after the last end id are
    a document that isn't closed.  An empty file has no documents.
    """
    width = np.dtype(kind).itemsize
    sized = files.select("path", F.floor(F.col("bytes") / width).cast("long").alias("tokens")).filter("tokens > 0")
    blocks = sized.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens))).alias("block"))
    found = stored(blocks.repartition(max(1, blocks.count())).mapInPandas(_ends(end_id, kind, block_tokens), "path string, block long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select(
        "path", "block",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last_end"),
    )
    closed = (
        found.join(scan, ["path", "block"])
        .select("path", "documents", F.posexplode(F.arrays_zip("ends", F.concat(F.array("last_end"), F.col("ends")).alias("previous"))).alias("i", "x"))
        .filter("x.ends is not null")
        .select("path", (F.col("documents") + F.col("i")).alias("document"), (F.col("x.previous") + 1).alias("first_token"),
                (F.col("x.ends") - F.col("x.previous") - 1).alias("n_tokens"), F.lit(True).alias("closed"))
    )
    last = found.groupBy("path").agg(F.sum(F.size("ends")).alias("document"), (F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))), F.lit(-1)) + 1).alias("first_token"))
    rest = last.join(sized, "path").select("path", "document", "first_token", (F.col("tokens") - F.col("first_token")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.union(rest.filter("n_tokens > 0"))
