"""Groups of members that are linked by shared values, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir


def _followed(parents: DataFrame) -> DataFrame:
    """Point every group at the end of its chain of parents; each pass halves the chains."""
    while True:
        above = parents.select(F.col("group").alias("parent"), F.col("parent").alias("grandparent"))
        longer = parents.join(above, "parent").select("group", F.col("grandparent").alias("parent"), (F.col("grandparent") < F.col("parent")).alias("moved")).checkpoint()
        parents = longer.select("group", "parent")
        if longer.filter("moved").isEmpty():
            return parents


def linked_groups(pairs: DataFrame, member: str, shared: str) -> DataFrame:
    """The least member of everybody's group: columns `member` and `group`.

    `pairs` says which members have which values, without nulls; members with a value in common are in
    one group, and so are those linked over others.  In each pass every group joins the least one that
    it shares a value with, so chains of any length take few passes.  A value that very many members
    have is reduced before the shuffle.  Passes are reliable checkpoints.
    """
    checkpoint_dir(pairs.sparkSession)
    links = pairs.select(F.col(member).alias("group"), F.col(shared).alias("value")).distinct().checkpoint()
    groups = links.select(F.col("group").alias("member"), "group").distinct()
    while True:
        least = links.groupBy("value").agg(F.min("group").alias("least"))
        parents = links.join(least, "value").groupBy("group").agg(F.min("least").alias("parent")).checkpoint()
        if parents.filter(F.col("parent") < F.col("group")).isEmpty():
            return groups
        parents = _followed(parents)
        groups = groups.join(parents, "group").select("member", F.col("parent").alias("group")).checkpoint()
        links = links.join(parents, "group").select(F.col("parent").alias("group"), "value").distinct().checkpoint()
