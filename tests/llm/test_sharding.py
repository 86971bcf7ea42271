"""Balanced shards: equal texts together, slots without gaps, and the least possible largest shard."""

import hashlib
import zlib
from itertools import groupby

import pytest

from orderlens.llm.sharding import balanced_shards, write_shards

SCHEMA = "doc_id long, text string, shard string, size string"


def least_largest(sizes, shards):
    """Smallest largest shard of a contiguous partition, by trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 0, 0
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity


@pytest.mark.parametrize("texts, shards", [
    ([f"t{i}" * (i * 7 % 40 + 1) for i in range(200)] + ["copy " * 20] * 30 + [None, "", "é", None], 7),
    (["same"] * 50, 4),
    ([f"{i:03}" for i in range(17)], 16),
    (["x" * 5000, *(f"small {i}" for i in range(40))], 5),
    ([None], 3),
])
def test_shards_are_as_even_as_whole_groups_allow(spark, texts, shards):
    rows = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA)
    got = balanced_shards(rows, shards).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    data = [(t or "").encode() for t in texts]
    assert all((r["size"], r.text_crc32) == (len(data[r.doc_id]) + 1, zlib.crc32(data[r.doc_id])) for r in got)
    by_text, by_shard = {}, {}
    for r in got:
        by_text.setdefault(data[r.doc_id], set()).add(r.shard)
        by_shard.setdefault(r.shard, []).append(r)
    assert all(len(s) == 1 for s in by_text.values()) and set(by_shard) <= set(range(shards))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    ordered = sorted(data, key=lambda t: hashlib.sha256(t).digest())
    sizes = [sum(len(t) + 1 for t in group) for _, group in groupby(ordered)]
    assert max(sum(r["size"] for r in s) for s in by_shard.values()) == least_largest(sizes, shards)
    assert len(by_shard) == min(shards, len(sizes))


def test_a_large_text_leaves_the_other_shards_even(spark):
    rows = spark.createDataFrame([(0, "x" * 100_000, "", "")] + [(i, f"text {i:04}", "", "") for i in range(1, 1001)], SCHEMA)
    *others, largest = sorted(r["sum(size)"] for r in balanced_shards(rows, 9).groupBy("shard").sum("size").collect())
    even = 10_000 / 8
    assert largest == 100_001 and len(others) == 8 and all(even / 2 < size < even * 2 for size in others)


def test_written_shards_hold_whole_rows(spark, scratch_dir):
    # Repeated rows, null ids, and columns named like those of the result.
    rows = spark.createDataFrame([(1, "a", "s", "t"), (1, "a", "s", "t"), (None, "b", None, None), (None, None, "u", "v")], SCHEMA)
    write_shards(rows, f"{scratch_dir}/shards", 2)
    got = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(map(str, got.select("document.*").collect())) == sorted(map(str, rows.collect()))
    assert {r.shard for r in got.collect()} == {0, 1}


def test_no_documents_give_no_shards(spark):
    assert balanced_shards(spark.createDataFrame([], SCHEMA)).count() == 0
