"""Repeat-purchase models on a small built modelling table."""

from types import SimpleNamespace

import numpy as np
import pytest

from orderlens.plans.classifier import FOREST, LOGREG, LR_C, Encoder, RepeatClassifier, each_fold, fit, score
from orderlens.plans.features import BINARY, CATEGORICAL, N_FOLDS, NUMERIC

REGIONS = ["Midwest", "Northeast", "South", "West"]
SEASONS = ["Fall", "Spring", "Summer", "Winter"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        value = float(rng.gamma(2.0, 40.0))
        flags = [int(v) for v in rng.integers(0, 2, len(BINARY))]
        region = REGIONS[i % 4] if i % 17 else None  # some customers without a region
        season = SEASONS[(i // 3) % 4]
        logit = -1.8 + 0.01 * value + 0.8 * flags[0] - 0.5 * flags[1]
        repeat = int(rng.random() < 1 / (1 + np.exp(-logit)))
        rows.append((f"c{i}@example.test", value, int(rng.integers(1, 6)), int(rng.integers(1, 9)),
                     *flags, region, season, repeat))
    cols = ["email", *NUMERIC, *BINARY, *CATEGORICAL, "repeat"]
    return spark.createDataFrame(rows, cols)


def _design(encoder, df, scale):
    rows = encoder.transform(df, scale).select("features", "repeat").collect()
    return np.array([r["features"].toArray() for r in rows]), np.array([r["repeat"] for r in rows])


def test_logistic_model_solves_the_balanced_l2_objective(table):
    encoder, model = fit(LOGREG, table)
    x, y = _design(encoder, table, scale=True)
    n1 = y.sum()
    w = np.where(y == 1, len(y) / (2.0 * n1), len(y) / (2.0 * (len(y) - n1)))
    beta = model.coefficients.toArray()
    p = 1 / (1 + np.exp(-(x @ beta + model.intercept)))
    # Gradient of C * sum(w * log-loss) + |beta|^2 / 2, intercept unpenalised.
    g_beta = LR_C * x.T @ (w * (p - y)) + beta
    g_b = LR_C * (w * (p - y)).sum()
    assert np.abs(g_beta).max() < 1e-3 * len(y)
    assert abs(g_b) < 1e-3 * len(y)


def test_encoding_standardises_on_fit_rows_and_zeroes_unseen_levels(spark, table):
    encoder = Encoder(table)
    assert encoder.levels["region"] == REGIONS
    assert encoder.feature_names[:3] == NUMERIC
    assert encoder.feature_names[-4:] == [f"season_{s}" for s in SEASONS]
    x, _ = _design(encoder, table, scale=True)
    assert np.allclose(x[:, :3].mean(axis=0), 0, atol=1e-9)
    assert np.allclose(x[:, :3].std(axis=0), 1, atol=1e-9)
    odd = spark.createDataFrame(
        [("new@example.test", 10.0, 1, 1, *[0] * len(BINARY), "Atlantis", None, 0)], table.schema
    )
    onehot = _design(encoder, odd, scale=True)[0][0, len(NUMERIC) + len(BINARY):]
    assert (onehot == 0).all()


def test_forest_probabilities_and_importances(table):
    encoder, model = fit(FOREST, table)
    probs = [r["prob"] for r in score(FOREST, encoder, model, table).collect()]
    assert len(probs) == table.count()
    assert all(0.0 <= p <= 1.0 for p in probs)
    imp = model.featureImportances.toArray()
    assert len(imp) == len(encoder.feature_names)
    assert abs(imp.sum() - 1.0) < 1e-9


def test_folds_worked_on_side_by_side_come_back_in_order(spark):
    assert each_fold(lambda fold: spark.range(fold + 1).count(), spark) == list(range(1, N_FOLDS + 1))
    with pytest.raises(ZeroDivisionError):
        each_fold(lambda fold: 1 // fold, spark)


def test_held_out_customers_are_scored_once_for_all_reports(table):
    run = RepeatClassifier(SimpleNamespace(features=table))
    scores = run.test_scores(FOREST)
    assert run.test_scores(FOREST) is scores
    assert scores.count() == run.test.count()
