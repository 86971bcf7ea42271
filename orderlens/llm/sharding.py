"""Balanced shards of a corpus by minimax contiguous partition.

Documents are ordered by a digest of their text, so equal texts stand together as one
group that is never split, and neighbours in the corpus are spread.  A running sum of
bytes turns every group into its end on one long line.  The smallest capacity with which
the line fits into the shards is found by bisection with a greedy check, and the line is
cut there.  A group larger than the capacity stands alone in its shard.

The ends aren't brought to the driver.  It sees the first and last end of a few thousand
equal stretches of the line.  That brackets the capacity; only the stretches in which the
bracket leaves a cut open are looked at again, 64 times as finely, until one capacity remains.

All work on rows is DataFrame expressions, and no group lies in one task: the order
continues by doc_id inside a group.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

_PART_BITS = 33  # monotonically_increasing_id() has the partition above these bits
_FIRST_BITS, _FINER_BITS = 12, 6  # stretches of the first look; bits that each later look adds


def _placed(documents: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Documents in order, with the end of each in bytes, its position, and whether it closes its group."""
    text = F.coalesce("text", F.lit(""))
    sizes = stored(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), *([F.struct(*keep).alias("document")] if keep else []),
    ))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        sizes.repartitionByRange(parts, "digest", "doc_id").sortWithinPartitions("digest", "doc_id")
        .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", _PART_BITS))
    )
    # One row for each partition: small enough for one ordered window and a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), F.min("digest").alias("first"))
        .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows"), F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes"),
                F.lead("first").over(Window.orderBy("part")).alias("next"))
    )
    running = Window.partitionBy("part").orderBy("place")
    following = F.coalesce(F.lead("digest").over(running), F.col("next"))
    return stored(ordered.join(F.broadcast(starts), "part").select(
        "doc_id", "size", "text_crc32", *(["document"] if keep else []),
        (F.col("bytes") + F.sum("size").over(running)).alias("end"),
        (F.col("rows") + F.col("place").bitwiseAND((1 << _PART_BITS) - 1)).alias("position"),
        (following.isNull() | (following != F.col("digest"))).alias("closes"),
    ))


class _Line:
    """What is known of the group ends: stretches (first end, last end) that may hold more between them."""

    def __init__(self, stretches: list[tuple[int, int]], shards: int):
        self.stretches, self.shards = sorted(stretches), shards
        self.lows = [low for low, _ in self.stretches]
        self.total = self.stretches[-1][1]

    def fill(self, start: int, capacity: int, sure: bool) -> int:
        """Where a shard from `start` ends at least (sure) or at most."""
        i = bisect_right(self.lows, start + capacity) - 1
        low, high = self.stretches[i]
        end = low if sure and high > start + capacity else high
        if end > start:
            return end
        return start if high > start or i + 1 == len(self.lows) else self.lows[i + 1]

    def cuts(self, capacity: int, sure: bool) -> list[int]:
        ends = [0]
        for _ in range(self.shards):
            ends.append(self.fill(ends[-1], capacity, sure))
        return ends

    def least_capacity(self, sure: bool) -> int:
        return bisect_left(range(self.total), True, lo=1, key=lambda c: self.cuts(c, sure)[-1] >= self.total)

    def evened(self, capacity: int) -> list[int]:
        """Greedy cuts within the capacity, moved towards equal shares between groups that stand alone."""
        greedy = self.cuts(capacity, sure=True)
        alone = [b - a > capacity for a, b in zip(greedy, greedy[1:])]
        known = sorted({end for stretch in self.stretches for end in stretch})
        ends = [*greedy[:-1], self.total]
        for k in range(self.shards - 1, 0, -1):
            if not alone[k] and not alone[k - 1]:
                first = max((j + 1 for j in range(k) if alone[j]), default=0)
                share = -(-(ends[k + 1] - greedy[first]) // (k + 1 - first))
                ends[k] = min(greedy[k], known[bisect_left(known, ends[k + 1] - min(share, capacity))])
        return ends[1:]


def _cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """End of every shard on the line, given the ends of all groups."""
    bits, stretches, wanted = max(0, total.bit_length() - _FIRST_BITS), [(0, 0)], [(1, total)]
    while True:
        inside = F.lit(False)
        for low, high in wanted:
            inside |= F.col("end").between(low, high)
        for r in ends.filter(inside).groupBy(F.shiftright("end", bits)).agg(F.min("end").alias("low"), F.max("end").alias("high"), F.count(F.lit(1)).alias("n")).collect():
            stretches += [(r.low, r.high)] if r.n > 2 else {(r.low, r.low), (r.high, r.high)}
        line = _Line(stretches, shards)
        low, high = line.least_capacity(sure=False), line.least_capacity(sure=True)
        if low == high or not bits:
            return line.evened(high)
        limits = [(a + low, b + high) for a, b in zip(line.cuts(low, sure=True), line.cuts(high, sure=False), strict=True)]
        open_ones = [s for s in line.stretches if s[0] < s[1] and any(s[0] <= b and a <= s[1] for a, b in limits)]
        stretches = [s for s in line.stretches if s not in set(open_ones)]
        wanted = []
        for a, b in open_ones:  # neighbours in one condition
            wanted = [*wanted[:-1], (wanted[-1][0], b)] if wanted and not any(wanted[-1][1] < s[0] < a for s in stretches) else [*wanted, (a, b)]
        bits = max(0, bits - _FINER_BITS)


def balanced_shards(documents: DataFrame, shards: int = 16, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shard and slot of every document, so that the largest shard is as small as possible.

    `documents` needs `doc_id` and `text`; a document's size is its text in UTF-8 bytes plus 1.
    Equal texts share a shard; a null text counts as an empty one.  Returns one row per row:
    doc_id, size, text_crc32, shard and slot (0, 1, ... within the shard), and with `keep` those
    columns as the struct `document`.  Repeated rows get slots of their own, a null doc_id comes
    first in its group, and an empty table gives an empty result.  With fewer groups than
    shards, some shards stay empty.
    """
    placed = _placed(documents, keep)
    total = placed.agg(F.max("end")).first()[0]
    ends = _cuts(placed.filter("closes"), total, shards) if total else [0] * shards
    shard = F.lit(0)
    for end in ends[:-1]:
        shard += (F.col("end") > end).cast("int")
    sharded = placed.withColumn("shard", shard)
    first = {r.shard: r.first for r in sharded.groupBy("shard").agg(F.min("position").alias("first")).collect()}
    start = F.lit(0).cast("long")
    for k, position in first.items():
        start = F.when(F.col("shard") == k, position).otherwise(start)
    return sharded.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - start).alias("slot"), *(["document"] if keep else []))


def write_shards(documents: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents as Parquet, one folder `shard=N` each: `slot` and the whole row as `document`."""
    rows = balanced_shards(documents, shards, tuple(documents.columns))
    rows.select("shard", "slot", "document").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, as reported for the law of equal bytes."""
    return balanced_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
