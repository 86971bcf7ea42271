"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the node's least neighbour.

    With `smaller_only` a node passes on its smaller neighbours and itself,
    otherwise its larger neighbours.  Both keep the components as they are.
    """
    near = edges if smaller_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    linked = near.join(least, "a")
    if smaller_only:
        moved = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    else:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    `links` has two integer columns, one row per link, in any direction, with
    repeats, nulls and self-links allowed (the latter two are ignored).
    Returns (node, component): the least node reachable, for every node that
    has a link to another one.  Each pass shortens the paths to the least
    node and is written to the session's checkpoint folder, so a lost
    executor costs one pass at most.
    """
    a, b = links.columns[:2]
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("apart"))
        .filter("apart").select("a", "b").distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = stored(_stars(_stars(edges, smaller_only=False), smaller_only=True))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
