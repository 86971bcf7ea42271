"""Rule checks and evaluation order of the product-family rules."""

import os

from conftest import data_root
from orderlens import queries as Q
from orderlens.functions.families import validate_rules
from orderlens.sources.tables import FAMILY_RULES_SCHEMA


def _rules(spark, rows):
    return spark.createDataFrame(rows, FAMILY_RULES_SCHEMA)


def test_each_problem_is_named_and_rules_are_ordered_by_kind_then_priority(spark):
    # Made-up rule set for the test: one rule per problem, plus valid ones.
    rows = [
        (1, "fallback", 1, "Other", []),
        (2, "family", 2, "B", [{"field": "name", "contains": ["b"]}]),
        (3, "family", 1, "A", [{"field": "sku", "contains": ["a"]}]),
        (4, "exclude", 5, None, [{"field": "vendor", "contains": ["x"]}]),
        (5, "family", 3, None, [{"field": "name", "contains": ["c"]}]),
        (6, "family", 4, "D", [{"field": "colour", "contains": ["d"]}]),
        (7, "exclude", 6, None, []),
        (8, "exclude", 7, None, [{"field": "name", "contains": []}]),
        (9, "promote", 1, "E", [{"field": "name", "contains": ["e"]}]),
    ]
    got = {r["rule_id"]: r for r in validate_rules(_rules(spark, rows)).collect()}
    assert {i for i, r in got.items() if r["valid"]} == {1, 2, 3, 4}
    assert got[5]["problem"] == "family rule without family"
    assert got[6]["problem"] == "unknown condition field"
    assert got[7]["problem"] == got[8]["problem"] == "rule without conditions or with an empty substring list"
    assert got[9]["problem"] == "unknown rule kind"
    order = [i for i, _ in sorted(got.items(), key=lambda kv: kv[1]["eval_order"])]
    assert order == [4, 7, 8, 3, 2, 5, 6, 1, 9]


def test_a_set_without_exactly_one_fallback_is_invalid(spark):
    rows = [
        (1, "fallback", 1, "Other", []),
        (2, "fallback", 2, "Misc", []),
        (3, "family", 1, "A", [{"field": "name", "contains": ["a"]}]),
    ]
    got = validate_rules(_rules(spark, rows)).collect()
    assert all(not r["valid"] and r["problem"] == "not exactly one fallback rule" for r in got)


def test_shipped_rules_are_valid(spark):
    for folder in ("sf0.01", "odd"):
        rules = Q.family_rules_load(spark, os.path.join(data_root(), folder)).collect()
        assert rules and all(r["valid"] for r in rules)
        assert sorted(r["eval_order"] for r in rules) == list(range(1, len(rules) + 1))
