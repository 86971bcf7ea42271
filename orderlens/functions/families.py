"""Rule-driven product families, compiled to a single Column expression.

A rule holds when all of its conditions hold; a condition holds when the
line's field (name, sku or vendor; null read as empty text) contains any of
its substrings, compared after Unicode upper-casing on both sides.  Exclude
rules mark a line as not a product; otherwise the first holding family rule
by priority names the family, else the fallback family.

The rule table is configuration (a handful of rows).  It is read to the
driver once and turned into a nested CASE
expression that runs inside whole-stage code generation; no Python runs per
line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule fields and the export columns they read.
RULE_FIELDS = {"name": "lineitem_name", "sku": "lineitem_sku", "vendor": "vendor"}
RULE_KINDS = ("exclude", "family", "fallback")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    kind: str
    priority: int
    family: str | None
    conditions: tuple[tuple[str, tuple[str, ...]], ...]


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Read the (small) rule table to the driver in evaluation order."""
    out = []
    for r in rules.collect():
        conds = tuple(
            (c["field"], tuple(c["contains"] or ())) for c in (r["conditions"] or [])
        )
        out.append(Rule(r["rule_id"], r["rule_kind"], r["priority"], r["family"], conds))
    kind_order = {k: i for i, k in enumerate(RULE_KINDS)}
    out.sort(key=lambda x: (kind_order.get(x.kind, len(RULE_KINDS)), x.priority, x.rule_id))
    return out


def _field_text(field: str) -> Column:
    return F.upper(F.coalesce(F.col(RULE_FIELDS[field]), F.lit("")))


def _rule_holds(rule: Rule) -> Column:
    cond = F.lit(True)
    for field, substrings in rule.conditions:
        text = _field_text(field)
        any_sub = F.lit(False)
        for s in substrings:
            any_sub = any_sub | text.contains(F.upper(F.lit(s)))
        cond = cond & any_sub
    return cond


def compile_rules(rules: list[Rule]) -> tuple[Column, Column]:
    """Return (excluded, family) Columns over the export's line fields."""
    excludes = [r for r in rules if r.kind == "exclude"]
    families = [r for r in rules if r.kind == "family"]
    fallbacks = [r for r in rules if r.kind == "fallback"]
    if len(fallbacks) != 1:
        raise ValueError(f"expected exactly one fallback rule, found {len(fallbacks)}")
    excluded = F.lit(False)
    for r in excludes:
        excluded = excluded | _rule_holds(r)
    family = F.lit(fallbacks[0].family)
    for r in reversed(families):
        family = F.when(_rule_holds(r), F.lit(r.family)).otherwise(family)
    return excluded, F.when(~excluded, family)


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per rule in evaluation order with its validity and first problem.

    Checks, in this order: every condition's field is name, sku or vendor; a
    non-fallback rule has at least one condition and no empty substring list;
    a family rule names a family; the kind is known; and the set holds
    exactly one fallback rule.
    """
    known_fields = F.array(*[F.lit(f) for f in RULE_FIELDS])
    conds = F.coalesce(F.col("conditions"), F.array())
    bad_field = F.exists(conds, lambda c: ~F.coalesce(F.array_contains(known_fields, c["field"]), F.lit(False)))
    empty = (F.col("rule_kind") != "fallback") & (
        (F.size(conds) == 0)
        | F.exists(conds, lambda c: F.coalesce(F.size(c["contains"]), F.lit(-1)) <= 0)
    )
    no_family = (F.col("rule_kind") == "family") & F.col("family").isNull()
    unknown_kind = ~F.coalesce(F.col("rule_kind").isin(list(RULE_KINDS)), F.lit(False))
    fallback_count = rules.agg(
        F.count_if(F.col("rule_kind") == "fallback").alias("n")
    ).scalar()
    problem = (
        F.when(bad_field, F.lit("unknown condition field"))
        .when(empty, F.lit("rule without conditions or with an empty substring list"))
        .when(no_family, F.lit("family rule without family"))
        .when(unknown_kind, F.lit("unknown rule kind"))
        .when(fallback_count != 1, F.lit("not exactly one fallback rule"))
    )
    kind_rank = (
        F.when(F.col("rule_kind") == "exclude", 0)
        .when(F.col("rule_kind") == "family", 1)
        .when(F.col("rule_kind") == "fallback", 2)
        .otherwise(3)
    )
    from pyspark.sql import Window

    # The rule table is configuration-sized, so a single ordered window is fine.
    order = Window.orderBy(kind_rank, F.col("priority"), F.col("rule_id"))
    return rules.select(
        "rule_id",
        "rule_kind",
        F.row_number().over(order).cast("int").alias("eval_order"),
        "family",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )


def require_valid_rules(rules: DataFrame) -> list[Rule]:
    """Fail when any rule is invalid; return the rules in evaluation order."""
    bad = validate_rules(rules).filter(~F.col("valid")).collect()
    if bad:
        detail = "; ".join(f"rule {r['rule_id']}: {r['problem']}" for r in bad)
        raise ValueError(f"invalid product-family rules: {detail}")
    return collect_rules(rules)
