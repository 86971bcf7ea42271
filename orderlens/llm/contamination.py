"""Benchmark decontamination by winnowing.

The fingerprint of a window of 13 words is the least hash of the 8-word grams in
it.  Neighbouring windows mostly share their fingerprint, so a text has few of
them, yet two texts that share 13 consecutive words always share the fingerprint
of that window: no shared span of that length can be missed.  Document
fingerprints are joined with those of the benchmark items, and each hit is
extended to the whole window by the hash of all its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import HashFilter, stored
from orderlens.llm.words import NOT_ALPHANUMERIC, HashedTexts, WordHasher

GRAM = 8


def _windows(hashed: HashedTexts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, fingerprint and hash of every run of `length` words inside one text."""
    whole = hashed.runs(length)
    owner = np.repeat(np.arange(len(hashed)), np.diff(hashed.offsets))[: len(whole)]
    start = np.arange(len(whole)) - hashed.offsets[:-1][owner]
    inside = start + length <= np.diff(hashed.offsets)[owner]
    grams = hashed.runs(min(GRAM, length))
    least = grams[: len(whole)].copy()
    for i in range(1, length - min(GRAM, length) + 1):
        np.minimum(least, grams[i : i + len(whole)], out=least)
    return owner[inside], start[inside], least[inside], whole[inside]


def _item_windows(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            ids = batch["item_id"].to_numpy()
            for hashed in hasher.texts(batch["text"]):
                words = np.diff(hashed.offsets)
                for n in np.unique(np.minimum(words, length)):
                    if n:
                        owner, _, least, whole = _windows(hashed, int(n))
                        own = np.minimum(words, length)[owner] == n
                        yield pd.DataFrame({
                            "fingerprint": least[own].view(np.int64), "window": whole[own].view(np.int64),
                            "item_id": ids[hashed.first + owner[own]], "length": int(n),
                        })

    return run


def _document_hits(lengths: list[int], known: HashFilter):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in batches:
            for hashed in hasher.texts(batch["text"]):
                found = [[] for _ in range(len(hashed))]
                for n in lengths:
                    owner, start, least, whole = _windows(hashed, n)
                    hit = known(least)
                    for i, s, f, w in zip(owner[hit], start[hit], least[hit].view(np.int64), whole[hit].view(np.int64), strict=True):
                        found[i].append({"fingerprint": f, "window": w, "start": s})
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy()[hashed.first : hashed.first + len(hashed)],
                    "doc_id": batch["doc_id"].array[hashed.first : hashed.first + len(hashed)],
                    "n_words": np.diff(hashed.offsets), "hits": found,
                })

    return run


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 13, percent: int = 5) -> DataFrame:
    """How much of each document occurs in benchmark items.

    `documents` needs `doc_id` and `text`, `benchmark` needs `item_id` and `text`; other
    columns are ignored.  Words are runs of a-z (A-Z counts as such), 0-9 and characters
    beyond ASCII.  A window is `window_words` consecutive words of an item; an item with
    fewer words is one window.  A document word inside any occurrence of a window is hit.

    Returns one row per document row: doc_id, n_words, n_hit (hit words), n_items (items
    with a window in the document), items_sha256 (of their ids as text, sorted and joined
    by commas) and contaminated (hit words reach `percent` of all words).  Null or empty
    texts have no words and are never hit; repeated documents and items count each by
    itself; items without an id hit words but are not counted; empty tables give no hits.
    """
    items = stored(
        benchmark.select("text", F.col("item_id").cast("string")).mapInPandas(
            _item_windows(window_words), "fingerprint long, window long, item_id string, length int"
        ).distinct()
    )
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    known = HashFilter(items, F.col("fingerprint"))
    hits = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        _document_hits(lengths, known),
        f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "hits array<struct<fingerprint:long,window:long,start:int>>",
    )
    place = F.when(F.col("length").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    covered = F.aggregate(
        F.array_sort("places"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, x: F.struct(
            F.greatest(done["end"], x["end"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["start"]))).alias("words"),
        ),
        lambda done: done["words"],
    )
    return (
        hits.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit"))
        .select("row", "doc_id", "n_words", "hit.*").join(items, ["fingerprint", "window"], "left")
        .groupBy("row").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.collect_set(place).alias("places"), F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .select(
            "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that the benchmark items contain, in windows of 13 words."""
    return contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
