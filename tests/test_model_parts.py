"""Split, folds, class weights, classification report and approximate counts
against exact recomputation from their inputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from orderlens import queries as Q


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_split_is_stratified_exact_and_seeded(spark, base):
    rows = Q.stratified_split(spark, base).collect()
    emails = [r["email"] for r in rows]
    assert len(emails) == len(set(emails)) == Q.first_order_features(spark, base).count()
    for label in {r["repeat"] for r in rows}:
        parts = [r["part"] for r in rows if r["repeat"] == label]
        # round(n / 4), halves up, of every class is held out.
        assert parts.count("test") == (len(parts) + 2) // 4
    again = {r["email"]: r["part"] for r in Q.stratified_split(spark, base).collect()}
    assert again == {r["email"]: r["part"] for r in rows}


def test_folds_cover_the_training_part_evenly(spark, base):
    split = Q.stratified_split(spark, base).collect()
    folds = Q.stratified_folds(spark, base).collect()
    assert sorted(r["email"] for r in folds) == sorted(r["email"] for r in split if r["part"] == "train")
    for label in {r["repeat"] for r in folds}:
        sizes = [sum(1 for r in folds if r["repeat"] == label and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_class_weights_balance_the_training_part(spark, base):
    train = [r for r in Q.stratified_split(spark, base).collect() if r["part"] == "train"]
    weights = Q.class_weights(spark, base).collect()
    assert {r["repeat"] for r in weights} == {r["repeat"] for r in train}
    for w in weights:
        k = sum(1 for r in train if r["repeat"] == w["repeat"])
        assert w["n"] == k
        assert math.isclose(w["weight"], len(train) / (2 * k))
    totals = [w["n"] * w["weight"] for w in weights]
    assert all(math.isclose(t, totals[0]) for t in totals)


def test_classification_report_from_confusion_counts(spark, base):
    cm = {(r["actual"], r["predicted"]): r["count"] for r in Q.confusion_matrix(spark, base).collect()}
    report = {str(r["label"]): r for r in Q.classification_report(spark, base).collect()}
    total = sum(cm.values())
    scores = {}
    for c in (0, 1):
        tp, fp, fn = cm.get((c, c), 0), cm.get((1 - c, c), 0), cm.get((c, 1 - c), 0)
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f = 2 * p * r / (p + r) if p + r else 0.0
        scores[c] = (p, r, f, tp + fn)
        row = report[str(c)]
        assert math.isclose(row["precision"], p)
        assert math.isclose(row["recall"], r)
        assert math.isclose(row["f1"], f)
        assert row["support"] == tp + fn
    assert math.isclose(report["accuracy"]["f1"], (cm.get((0, 0), 0) + cm.get((1, 1), 0)) / total)
    averaged = [row for key, row in report.items() if key not in ("0", "1", "accuracy")]
    assert len(averaged) == 2
    macro = [sum(s[i] for s in scores.values()) / 2 for i in range(3)]
    weighted = [sum(s[i] * s[3] for s in scores.values()) / total for i in range(3)]
    got = sorted([(row["precision"], row["recall"], row["f1"]) for row in averaged])
    want = sorted([tuple(macro), tuple(weighted)])
    for g, w in zip(got, want):
        assert all(math.isclose(a, b) for a, b in zip(g, w))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_customers_stay_near_exact(spark, folder):
    base = os.path.join(data_root(), folder)
    fact = Q.fact_orders(spark, base)
    dated = fact.filter(F.col("customer_id").isNotNull() & F.col("order_date_key").isNotNull())
    exact = {
        r["m"]: (r["c"], r["n"])
        for r in dated.groupBy(F.trunc("order_date_key", "MM").alias("m"))
        .agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    approx = {r["order_month"]: r for r in Q.monthly_active_customers_approx(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for month, r in approx.items():
        c, n = exact[month]
        assert r["orders"] == n
        # Relative standard deviation 0.02: five deviations, at least 2 customers.
        assert abs(r["active_customers"] - c) <= max(2, 0.1 * c)
    with_state = fact.filter(F.col("state").isNotNull() & (F.col("state") != ""))
    exact_states = {
        r["state"]: (r["c"], r["n"])
        for r in with_state.groupBy("state")
        .agg(F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    states = {r["state"]: r for r in Q.state_customers_approx(spark, base).collect()}
    assert states.keys() == exact_states.keys()
    for state, r in states.items():
        c, n = exact_states[state]
        assert r["num_orders"] == n
        assert abs(r["customers"] - c) <= max(2, 0.1 * c)
