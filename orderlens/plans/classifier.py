"""Repeat-purchase models on first-order features.

Two balanced classifiers predict whether a customer orders again from the
features of the first order: an L2 logistic regression and a random
forest.  Both are cross-validated on the stratified folds of the training
part, refitted on the whole training part and scored on the held-out part;
out-of-fold probabilities over the whole table are written for analysts.

The logistic model is fitted by Spark ML on an assembled feature vector, so it
is distributed over the customers.  The forest (`operators.forest`) counts the
customers of each combination of binned features and grows its trees side by
side from these counts.  What else reaches the driver is small: per-class
counts (two rows), numeric means and deviations (three), the category levels
(regions and seasons), coefficients and importances (one value per encoded
feature).

Encoding, fitted on the rows a model is trained on:
* `first_order_value`, `n_distinct_products`, `basket_size` standardised
  (population deviation; a constant column is only centred) for the
  logistic model, raw for the forest;
* the seven 0/1 flags as they are;
* region and season one-hot over the levels present in the fit rows, an
  unseen or missing level encoding as all zeros.

Balanced weights are n / (2 n_class) on the fit rows.  The logistic model
minimises C * sum(w * log-loss) + |beta|^2 / 2 (intercept unpenalised); Spark
ML scales the loss by 1 / sum(w), so regParam = 1 / (C * sum(w)).
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.pseudonym import customer_hash
from orderlens.operators import evaluation
from orderlens.operators.forest import fit_forest
from orderlens.plans.features import (
    BINARY,
    CATEGORICAL,
    N_FOLDS,
    NUMERIC,
    Modelling,
    class_weights,
    majority_baseline,
    modelling_population_counts,
    stratified_folds,
    stratified_split,
    whole_table_folds,
)
from orderlens.sources.outputs import kept

LABEL = "repeat"
LR_C = 1.0
LR_MAX_ITER = 1000
RF_TREES = 400
RF_MIN_LEAF = 5
RF_MAX_DEPTH = 30  # the leaf size stops most branches before
SEED = 42
LOGREG = "logreg"
FOREST = "random_forest"


class Encoder:
    """Feature encoding fitted on the rows a model learns from."""

    def __init__(self, fit_rows: DataFrame):
        stats = fit_rows.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in NUMERIC],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in NUMERIC],
        ).first()
        self.means = {c: float(stats[f"m_{c}"] or 0.0) for c in NUMERIC}
        self.scales = {c: (float(stats[f"s_{c}"]) if stats[f"s_{c}"] else 1.0) for c in NUMERIC}
        self.levels: dict[str, list[str]] = {}
        for c in CATEGORICAL:
            self.levels[c] = sorted(r[0] for r in fit_rows.select(c).where(F.col(c).isNotNull()).distinct().collect())

    @property
    def feature_names(self) -> list[str]:
        return NUMERIC + BINARY + [f"{c}_{v}" for c in CATEGORICAL for v in self.levels[c]]

    def columns(self, scale: bool) -> list[Column]:
        """The features in the order of their names."""
        numeric = [
            ((F.col(c).cast("double") - self.means[c]) / self.scales[c]) if scale else F.col(c).cast("double")
            for c in NUMERIC
        ]
        onehot = [
            F.coalesce((F.col(c) == v).cast("double"), F.lit(0.0))
            for c in CATEGORICAL for v in self.levels[c]
        ]
        return numeric + [F.col(c).cast("double") for c in BINARY] + onehot

    def transform(self, df: DataFrame, scale: bool) -> DataFrame:
        cols = {f"_f{i}": e for i, e in enumerate(self.columns(scale))}
        wide = df.select("*", *[e.alias(name) for name, e in cols.items()])
        return VectorAssembler(inputCols=list(cols), outputCol="features").transform(wide).drop(*cols)


def with_balanced_weights(rows: DataFrame) -> tuple[DataFrame, float]:
    """Rows with weight w = n / (2 n_class), and the sum of the weights."""
    counts = {r[LABEL]: r["n"] for r in rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = F.lit(0.0)
    for label, n in counts.items():
        w = F.when(F.col(LABEL) == label, F.lit(total / (2.0 * n))).otherwise(w)
    return rows.withColumn("w", w), float(total)


def fit(kind: str, fit_rows: DataFrame):
    """(encoder, fitted model) of one kind on `fit_rows`."""
    encoder = Encoder(fit_rows)
    if kind == FOREST:
        return encoder, fit_forest(fit_rows, encoder.columns(scale=False), LABEL, RF_TREES, RF_MIN_LEAF, RF_MAX_DEPTH, SEED)
    weighted, weight_sum = with_balanced_weights(fit_rows)
    data = encoder.transform(weighted, scale=True).withColumn("label", F.col(LABEL).cast("double"))
    est = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="w",
        regParam=1.0 / (LR_C * weight_sum), elasticNetParam=0.0,
        standardization=False, maxIter=LR_MAX_ITER, tol=1e-6,
    )
    return encoder, est.fit(data)


def score(kind: str, encoder: Encoder, model, rows: DataFrame) -> DataFrame:
    """rows plus `prob`: the model's probability of a repeat purchase."""
    if kind == FOREST:
        return model.transform(rows, encoder.columns(scale=False), "prob")
    scored = model.transform(encoder.transform(rows, scale=True))
    return scored.withColumn("prob", vector_to_array(F.col("probability"))[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def each_fold(work: Callable, spark: SparkSession) -> list:
    """Results of `work` for every fold, in order.

    The folds are fitted side by side: a fit is many short Spark jobs in a row, which
    leave most of a cluster idle.
    """
    with ThreadPoolExecutor(N_FOLDS) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(work), fold) for fold in range(N_FOLDS)]]


def _auc_ap(scored: DataFrame) -> tuple[float, float]:
    auc = evaluation.roc_auc(scored, "prob", LABEL).first()["auc"]
    ap = evaluation.average_precision(scored, "prob", LABEL).first()["ap"]
    return auc, ap


def _mean_std(values: Sequence[float]) -> tuple[float | None, float | None]:
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    return mean, math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals))


class RepeatClassifier:
    """Both models over one modelling table, its split and folds."""

    def __init__(self, modelling: Modelling):
        self.modelling = modelling
        # Split, folds and every fit start from the features: cut their lineage once,
        # spread over all cores.
        cores = modelling.features.sparkSession.sparkContext.defaultParallelism
        feats = modelling.features = modelling.features.repartition(cores, "email").checkpoint(eager=True)
        self.split = stratified_split(feats)
        folds = stratified_folds(feats)
        table = (
            feats.join(self.split.select("email", "part"), on="email")
            .join(folds.select("email", "fold"), on="email", how="left")
        )
        self.table = table.repartition(cores, "email").checkpoint(eager=True)
        self.train = self.table.filter(F.col("part") == "train")
        self.test = self.table.filter(F.col("part") == "test")
        self._final: dict[str, tuple] = {}
        self._quality: dict[str, dict] = {}
        self._test_scores: dict[str, DataFrame] = {}

    def final_model(self, kind: str):
        if kind not in self._final:
            self._final[kind] = fit(kind, self.train)
        return self._final[kind]

    def test_scores(self, kind: str) -> DataFrame:
        if kind not in self._test_scores:
            encoder, model = self.final_model(kind)
            self._test_scores[kind] = kept(score(kind, encoder, model, self.test))
        return self._test_scores[kind]

    def quality(self, kind: str) -> dict:
        """CV mean / population std of AUC and AP over the folds, and test AUC / AP."""
        if kind not in self._quality:
            def measure(f: int) -> tuple[float, float]:
                encoder, model = fit(kind, self.train.filter(F.col("fold") != f))
                return _auc_ap(score(kind, encoder, model, self.train.filter(F.col("fold") == f)))

            aucs, aps = zip(*each_fold(measure, self.table.sparkSession), strict=True)
            test_auc, test_ap = _auc_ap(self.test_scores(kind))
            auc_m, auc_s = _mean_std(aucs)
            ap_m, ap_s = _mean_std(aps)
            self._quality[kind] = {
                "cv_auc_mean": auc_m, "cv_auc_std": auc_s, "cv_ap_mean": ap_m, "cv_ap_std": ap_s,
                "test_auc": test_auc, "test_ap": test_ap,
            }
        return self._quality[kind]

    def quality_frame(self, kind: str) -> DataFrame:
        q = self.quality(kind)
        cols = ["cv_auc_mean", "cv_auc_std", "cv_ap_mean", "cv_ap_std", "test_auc", "test_ap"]
        return self.table.sparkSession.createDataFrame(
            [tuple(q[c] for c in cols)], ", ".join(f"{c} double" for c in cols)
        )

    def feature_importances(self) -> DataFrame:
        enc_lr, lr = self.final_model(LOGREG)
        enc_rf, rf = self.final_model(FOREST)
        names = enc_lr.feature_names
        if names != enc_rf.feature_names:
            raise AssertionError("both models are fitted on the same rows and encoding")
        coef = lr.coefficients.toArray().tolist()
        imp = rf.featureImportances.toArray().tolist()
        by_coef = sorted(range(len(names)), key=lambda i: (-abs(coef[i]), i))
        by_imp = sorted(range(len(names)), key=lambda i: (-imp[i], i))
        rank_coef = {i: r + 1 for r, i in enumerate(by_coef)}
        rank_imp = {i: r + 1 for r, i in enumerate(by_imp)}
        return self.table.sparkSession.createDataFrame(
            [(n, float(coef[i]), float(imp[i]), rank_coef[i], rank_imp[i]) for i, n in enumerate(names)],
            "feature string, coefficient double, importance double, rank_coef int, rank_importance int",
        )

    def out_of_fold(self) -> DataFrame:
        """Every modelling customer scored by both models fitted without its fold."""
        feats = self.modelling.features
        folds = whole_table_folds(feats).select("email", "fold")
        table = feats.join(folds, on="email").repartition(feats.rdd.getNumPartitions(), "email").checkpoint(eager=True)

        def predict(f: int) -> DataFrame:
            held, rest = table.filter(F.col("fold") == f), table.filter(F.col("fold") != f)
            e_lr, lr = fit(LOGREG, rest)
            e_rf, rf = fit(FOREST, rest)
            p_lr = score(LOGREG, e_lr, lr, held).select("email", F.col("prob").alias("prob_logreg"))
            p_rf = score(FOREST, e_rf, rf, held).select("email", F.col("prob").alias("prob_rf"))
            return (held.select("email", F.col(LABEL).cast("int").alias("repeat_actual"))
                    .join(p_lr, on="email").join(p_rf, on="email"))

        parts = each_fold(predict, table.sparkSession)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(
            "email", "repeat_actual",
            F.round("prob_logreg", 4).alias("prob_logreg"), F.round("prob_rf", 4).alias("prob_rf"),
        )

    def test_reports(self, kind: str) -> DataFrame:
        """Classification report of the final model's 0.5-threshold predictions on the test part."""
        pred = self.test_scores(kind).withColumn("predicted", (F.col("prob") >= 0.5).cast("int"))
        return evaluation.classification_report(evaluation.confusion_matrix(pred, LABEL, "predicted"))


def pseudonymised_predictions(oof: DataFrame) -> DataFrame:
    return oof.select(customer_hash(F.col("email")).alias("customer_hash"), "repeat_actual",
                      "prob_logreg", "prob_rf")


def classifier_summary(clf: RepeatClassifier, top: int = 5) -> DataFrame:
    """Facts of a run as (position, section, metric, value) rows."""
    m = clf.modelling
    pop = modelling_population_counts(m.orders, m.features).first().asDict()
    facts: list[tuple[str, str, str]] = [("population", k, str(v)) for k, v in pop.items()]
    for r in class_weights(clf.split).orderBy(LABEL).collect():
        facts.append(("class_weight", f"repeat={r[LABEL]}", f"n={r['n']};weight={r['weight']}"))
    facts.append(("baseline", "majority_accuracy", str(majority_baseline(m.features).first()["accuracy"])))
    for kind in (LOGREG, FOREST):
        for k, v in clf.quality(kind).items():
            facts.append((kind, k, str(v)))
        for r in clf.test_reports(kind).collect():
            d = r.asDict()
            label = d.pop("label")
            facts.append((f"{kind}_report", str(label), ";".join(f"{k}={v}" for k, v in d.items())))
    imp = clf.feature_importances()
    for r in imp.filter(F.col("rank_coef") <= top).orderBy("rank_coef").collect():
        facts.append(("top_coefficients", r["feature"], str(r["coefficient"])))
    for r in imp.filter(F.col("rank_importance") <= top).orderBy("rank_importance").collect():
        facts.append(("top_importances", r["feature"], str(r["importance"])))
    return clf.table.sparkSession.createDataFrame(
        [(i + 1, s, k, v) for i, (s, k, v) in enumerate(facts)],
        "position int, section string, metric string, value string",
    )


def run_classifier(lines: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Whole job: check rules, build the table, split, cross-validate and fit both
    models, score, evaluate and write predictions and metrics; return what was written."""
    from orderlens.functions.families import require_valid_rules

    require_valid_rules(rules)
    clf = RepeatClassifier(Modelling(lines, rules, store=True))
    oof = clf.out_of_fold().checkpoint(eager=True)
    outputs = {
        "repeat_oof_predictions": oof,
        "repeat_oof_predictions_pseudonymized": pseudonymised_predictions(oof),
        "repeat_logreg_cv": clf.quality_frame(LOGREG),
        "repeat_forest_cv": clf.quality_frame(FOREST),
        "feature_importances": clf.feature_importances(),
        "classifier_summary": classifier_summary(clf),
    }
    written = []
    for name, df in outputs.items():
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").option("header", True).csv(path)
        written.append((name, path, df.sparkSession.read.option("header", True).csv(path).count()))
    return lines.sparkSession.createDataFrame(written, "artefact string, path string, rows bigint")
