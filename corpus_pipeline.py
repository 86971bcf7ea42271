"""Cleaning of a text corpus for language-model training, from raw documents to token ids.

STAGES lists the stages in order.  Each is a function (spark, docs, folder) of the
documents that its predecessor kept and of the folder with the side tables (labels,
benchmark).  `run` applies them in turn and writes what each one keeps, so a stage can
be run again from its predecessor's files.

Toxicity is judged row by row.  The next two stages tell documents apart by doc_id: they keep those without
an id, and keep or remove together the rows that share one.  Null and empty texts are judged as texts
without words.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.byte_bpe import RANKS, decode, encode
from orderlens.llm.contamination import contamination
from orderlens.llm.personal_data import sanitise
from orderlens.llm.shingle_join import shingle_components
from orderlens.llm.storage import stored, without_keys
from orderlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from the labelled ones, lets pass."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the least doc_id."""
    classes = shingle_components(docs)
    return without_keys(docs, "doc_id", stored(classes.filter("component_id <> doc_id").select("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    hits = contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without_keys(docs, "doc_id", stored(hits.filter("contaminated").select("doc_id")))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents, with personal data generalised or removed."""
    return sanitise(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    tokens = decode(encode(docs, ranks, keep=("doc_id", "lang", "source", "n_chars")), ranks)
    return tokens.select(
        "doc_id", F.col("decoded").cast("string").alias("text"), "lang", "source", "n_chars",
        (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of `folder` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
