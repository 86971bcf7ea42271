"""The product-family rules as the JSON document that users edit."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_DOCUMENT, EXAMPLE_DOCUMENT = "product_mappings.json", "product_mappings.example.json"
OTHER_FAMILY = "Other"
_CONDITIONS = "array<struct<field:string,contains:array<string>>>"
_DOCUMENT = f"exclude array<struct<conditions:{_CONDITIONS}>>, families array<struct<family:string,conditions:{_CONDITIONS}>>, fallback_family string"


def find_rule_document(spark: SparkSession, folder: str, named: str | None = None) -> DataFrame:
    """Text of the rule document: the one that the user named, else the one in `folder`, else the example there.

    A named document that doesn't exist is an error; the others don't stand in for it.
    """
    if named:
        return spark.read.text(named, wholetext=True)
    try:
        return spark.read.text(os.path.join(folder, RULE_DOCUMENT), wholetext=True)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.text(os.path.join(folder, EXAMPLE_DOCUMENT), wholetext=True)


def rules_of_document(text: DataFrame) -> DataFrame:
    """Rules of a JSON document in their order, and one row for the fallback family.

    Columns: rule_kind (exclude, family, fallback), priority (from 1 in each list), family and
    conditions.  Unknown keys are ignored, a missing list counts as empty, and a missing
    fallback family is `Other`.  Text that isn't JSON is an error.
    """
    document = text.select(F.from_json("value", _DOCUMENT, {"mode": "FAILFAST"}).alias("d"))
    none = F.lit(None).cast("string")
    empty = F.array().cast(_CONDITIONS)
    listed = lambda kind, rules, family: document.select(F.lit(kind).alias("rule_kind"), F.posexplode(rules).alias("at", "rule")).select(
        "rule_kind", (F.col("at") + 1).alias("priority"), family.alias("family"), F.coalesce("rule.conditions", empty).alias("conditions")
    )
    fallback = document.select(F.lit("fallback"), F.lit(1), F.coalesce("d.fallback_family", F.lit(OTHER_FAMILY)), empty)
    return listed("exclude", "d.exclude", none).union(listed("family", "d.families", F.col("rule.family"))).union(fallback)


def load_rule_document(spark: SparkSession, folder: str, named: str | None = None) -> DataFrame:
    """Rules of the document that `find_rule_document` chooses."""
    return rules_of_document(find_rule_document(spark, folder, named))
