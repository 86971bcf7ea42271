"""Near-duplicate embeddings by an exact metric range join over pivots.

The angle between vectors is a metric.  Every vector belongs to the cell of its nearest
pivot.  By the triangle inequality, a vector within `r` of one in a cell is at most 2r
farther from that cell's pivot than from its own, and within r of the cell's radius; it
is copied to all such cells.  So each cell finds all links of its own vectors by itself.
Cells are compared in blocks of bounded size.  Equal vectors count once, with a weight.

In data without clusters all distances are alike and most vectors are copied to most
cells: the result stays exact, the work then is that of comparing all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.storage import stored

PIVOTS = 16
OWN_BLOCK, OTHER_BLOCK = 4096, 16384  # vectors of a cell compared in one task
_CLOSE = 1e-4  # single-precision results this near to the threshold are computed again


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors at length 1, filled up with zeros to one width; that changes no angle between equally long ones."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors, strict=True):
        row[: len(v) // 8] = np.frombuffer(v, "<f8")
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as bytes; those without a direction are left out."""
    for batch in batches:
        rows = [None if v is None else np.asarray(v, np.float64) for v in batch["embedding"]]
        good = np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in rows], bool)
        yield pd.DataFrame({"vec_id": batch["vec_id"][good], "vector": [(v + 0.0).tobytes() for v, ok in zip(rows, good, strict=True) if ok]})


def _distances(pivots: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                angle = np.arccos(np.clip(_unit(batch["vector"], pivots.shape[1]) @ pivots.T, -1, 1))
                yield batch.assign(cell=angle.argmin(axis=1), angles=list(angle))

    return run


def _links(least: float, width: int):
    def run(_, rows: pd.DataFrame) -> pd.DataFrame:
        """Links of a block of a cell's own vectors: how many each has, and its class within the block."""
        rows = rows.reset_index(drop=True)
        own, other = rows.index[rows["own"]].to_numpy(), rows.index[~rows["own"]].to_numpy()
        if not len(own) or not len(other):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}).astype("int64")
        unit, ids, copies = _unit(rows["vector"], width), rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        short, links = unit[other].astype(np.float32), np.zeros(len(rows), np.int64)
        size = rows["vector"].map(len).to_numpy()
        order, root = np.argsort(ids, kind="stable"), np.empty(len(rows), np.int64)
        root[order] = ids[order]
        for at in range(0, len(own), 256):
            part = own[at : at + 256]
            near = unit[part].astype(np.float32) @ short.T
            linked = near >= least
            i, j = np.nonzero(np.abs(near - np.float32(least)) < _CLOSE)
            linked[i, j] = np.einsum("ij,ij->i", unit[part[i]], unit[other[j]]) >= least
            linked &= (ids[part][:, None] != ids[other][None, :]) & (size[part][:, None] == size[other][None, :])
            links[part] = linked @ copies[other]
            for k in np.flatnonzero(links[part]):
                joined = np.isin(root, np.append(root[other[linked[k]]], root[part[k]]))
                root[joined] = root[joined].min()
        found = pd.DataFrame({"vec_id": ids, "links": links, "root": root})
        return found[(found["links"] > 0) | (found["root"] != found["vec_id"])]

    return run


def embedding_links(embeddings: DataFrame, least_cosine: float = 0.9, pivots: int = PIVOTS) -> DataFrame:
    """Classes of near-duplicate vectors by cosine similarity, in double precision.

    `embeddings` needs an integer `vec_id` and an array `embedding`; other columns are ignored.
    Returns one row per row: vec_id, n_links (other vectors within `least_cosine`), component_id
    (the least vec_id reachable over links, itself included) and kept (vec_id = component_id).
    Null, empty and zero vectors, and vectors with null or non-finite components, link with
    nothing.  Vectors of different lengths don't link with each other.  Equal vectors link.  An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    embeddings = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = stored(embeddings.filter("vec_id is not null and embedding is not null and not exists(embedding, x -> x is null)").mapInPandas(_usable, "vec_id long, vector binary"))
    equal = usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    points = stored(equal.select(F.col("first_id").alias("vec_id"), "vector", "copies"))
    chosen = points.orderBy(F.xxhash64("vector"), "vec_id").limit(pivots).toPandas()
    if chosen.empty:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    radius = float(np.arccos(least_cosine)) + 1e-6
    width = points.agg(F.max(F.length("vector"))).first()[0] // 8
    near = stored(points.mapInPandas(_distances(_unit(chosen["vector"], width)), "vec_id long, vector binary, copies long, cell int, angles array<double>"))
    cells = near.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max(F.get("angles", F.col("cell"))).alias("reach")).collect()
    total = near.count()
    plan = spark.createDataFrame(
        [(c["cell"], c["reach"], -(-c["size"] // OWN_BLOCK), -(-total // OTHER_BLOCK)) for c in cells],
        "to int, reach double, own_blocks int, other_blocks int",
    )
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    kept = ["vec_id", "vector", "copies"]
    home = near.join(F.broadcast(plan), F.col("cell") == F.col("to")).select(
        "to", block("own_blocks").alias("a"), F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("b"), *kept, F.lit(True).alias("own")
    )
    angle = F.get("angles", F.col("to"))
    reached = near.join(
        F.broadcast(plan), (angle <= F.get("angles", F.col("cell")) + 2 * radius) & (angle <= F.col("reach") + radius)
    ).select("to", F.explode(F.sequence(F.lit(0), F.col("own_blocks") - 1)).alias("a"), block("other_blocks").alias("b"), *kept, F.lit(False).alias("own"))
    found = stored(home.union(reached).groupBy("to", "a", "b").applyInPandas(_links(least_cosine, width), "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select("vec_id", "root"))
    result = stored(
        points.join(links, "vec_id", "left").join(classes, F.col("vec_id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    by_id = usable.join(result, "vector").select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"])
    return embeddings.select("vec_id").join(by_id, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of all embeddings at a cosine of 0.9."""
    return embedding_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
