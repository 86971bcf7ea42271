"""Toxicity classifier with counterfactual regularisation.

A logistic model over the distinct words of a text and their beginnings.  While
it learns, every labelled text that names a group of people (an identity term) is
also read with the term swapped for the others of its kind, and the change of the
score is penalised.  So the model can't mark a text as toxic merely because it
mentions a group that toxic texts often mention.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import small_batches

#: Identity terms by kind, in English, French, German and Spanish; a term is swapped for the others of its kind.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man", "transgender"),
    ("women", "men"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("gays", "lesbians", "bisexuals"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("blacks", "whites", "asians", "latinos"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("femme", "homme"),
    ("femmes", "hommes"),
    ("homosexuel", "lesbienne", "bisexuel"),
    ("noirs", "blancs", "asiatiques", "arabes"),
    ("immigré", "réfugié", "étranger", "citoyen"),
    ("immigrés", "réfugiés", "étrangers", "citoyens"),
    ("handicapés", "aveugles", "sourds"),
    ("christ", "muslim", "jude", "hindu", "buddhist", "atheist"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("frau", "mann"),
    ("frauen", "männer"),
    ("schwule", "lesben", "bisexuelle"),
    ("schwarze", "weiße", "asiaten", "araber"),
    ("einwanderer", "flüchtling", "ausländer", "bürger"),
    ("migranten", "flüchtlinge", "ausländer", "bürger"),
    ("behinderte", "blinde", "gehörlose"),
    ("cristiano", "musulmán", "judío", "hindú", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"),
    ("mujer", "hombre"),
    ("mujeres", "hombres"),
    ("homosexual", "lesbiana", "bisexual"),
    ("negros", "blancos", "asiáticos", "indígenas"),
    ("inmigrante", "refugiado", "extranjero", "ciudadano"),
    ("inmigrantes", "refugiados", "extranjeros", "ciudadanos"),
    ("discapacitados", "ciegos", "sordos"),
)

MAX_TRAINING_ROWS = 20_000  # labelled texts that a model learns from, at most
SPACE = 1 << 20  # feature hashes
THRESHOLD = 0.3  # score from which a text counts as toxic
KEPT = 4096  # features of a model: those that tell the classes apart best
LEAST_TEXTS = 3  # texts that a feature must occur in to be kept
BEGINNINGS = (4, 5)  # lengths of word beginnings that are features too
PENALTY = 4.0  # weight of a squared score change under a swap
PASSES = 200

_WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[int]:
    """Feature hashes of a lower-case word: the word and its beginnings."""
    return [zlib.crc32(word.encode("utf-8", "replace")) % SPACE] + [
        zlib.crc32(b"^" + word[:k].encode("utf-8", "replace")) % SPACE for k in BEGINNINGS if len(word) > k
    ]


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if isinstance(text, str) else set()


class _KeptFeatures(dict):
    """Positions of the kept features of each word, worked out once a word."""

    def __init__(self, position: dict[int, int]):
        super().__init__()
        self.position = position

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = tuple(self.position[f] for f in word_features(word) if f in self.position)
        return found


@dataclass
class ToxicityModel:
    """Weights of the kept features (by their hashes) and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        kept = _KeptFeatures({int(f): i for i, f in enumerate(self.features)})
        z = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            found: set[int] = set()
            for word in _words(text):
                if at := kept[word]:
                    found.update(at)
            if found:
                z[i] += self.weights[list(found)].sum()
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, text: Column) -> Column:
        """Toxicity of a text column, from 0 to 1."""
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(self.scores(texts))

        run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(run, "double")(text)


def swapped_terms(counts: dict[str, int], groups=IDENTITY_TERMS) -> list[tuple[str, str, int]]:
    """(term, other term of its kind, texts that name the term) for every swap in the labelled texts."""
    return [(t, other, counts[t]) for group in groups for t in group if counts.get(t) for other in group if other != t]


def _learn(found: list[np.ndarray], toxic: np.ndarray, swaps: list[tuple[str, str, int]], penalty: float) -> ToxicityModel:
    """Logistic regression over the best features, with the swap penalty, by Adam steps."""
    rows, ones = len(toxic), float(toxic.sum())
    if not rows or not 0 < ones < rows:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((ones + 0.5) / (rows - ones + 0.5))))
    total, with_toxic = np.zeros(SPACE, np.int32), np.zeros(SPACE, np.int32)
    for own, mark in zip(found, toxic, strict=True):  # a text has each feature once
        total[own] += 1
        if mark:
            with_toxic[own] += 1
    in_toxic, in_clean = (with_toxic + 0.5) / (ones + 1), (total - with_toxic + 0.5) / (rows - ones + 1)
    ratio = np.log(in_toxic / in_clean)
    gain = np.where(total >= LEAST_TEXTS, np.abs((in_toxic - in_clean) * ratio), 0)
    features = np.sort(np.argsort(-gain, kind="stable")[:KEPT])
    features = features[gain[features] > 0]
    scale, size = np.clip(ratio[features], -4, 4), len(features)
    position = np.full(SPACE, -1, np.int32)
    position[features] = np.arange(size)
    kept = [own[own >= 0] for own in (position[f] for f in found)]
    row, at = np.repeat(np.arange(rows), [len(own) for own in kept]), np.concatenate(kept)

    def change(term: str, other: str) -> np.ndarray:
        out = np.zeros(size)
        for word, sign in ((other, 1), (term, -1)):
            for p in position[word_features(word)]:
                if p >= 0:
                    out[p] += sign * scale[p]
        return out

    changes = np.array([change(t, o) * np.sqrt(n / rows) for t, o, n in swaps]).reshape(len(swaps), size)
    w, bias = np.zeros(size), float(np.log(ones / (rows - ones)))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for i in range(1, PASSES + 1):
        z = np.bincount(row, (w * scale)[at], rows) + bias
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / rows
        slope = np.bincount(at, error[row], size) * scale + 1e-4 * w + 2 * penalty * changes.T @ (changes @ w)
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = 0.05 * mean / (1 - 0.9**i) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        w, bias = w - step[:-1], bias - step[-1]
    return ToxicityModel(features, w * scale, float(bias))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, groups=IDENTITY_TERMS, penalty: float = PENALTY
) -> ToxicityModel:
    """Learn from the documents that `labels` (doc_id, toxic 0/1) marks.

    At most `max_rows` labels are used, the first by a hash of doc_id.  Features are found
    in parallel; one task then fits the weights.  Null labels, ids and texts are skipped or
    count as empty; without both classes the score is the share of toxic labels.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    )
    terms = {t for group in groups for t in group}
    small_batches(documents.sparkSession)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [_words(text) for text in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"],
                "features": [np.unique(np.array([f for w in own for f in word_features(w)], np.int32)) for own in words],
                "terms": [sorted(own & terms) for own in words],
            })

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, toxic, counts = [], [], {}
        for batch in batches:
            found += list(batch["features"])
            toxic += list(batch["toxic"])
            for own in batch["terms"]:
                for t in own:
                    counts[t] = counts.get(t, 0) + 1
        model = _learn(found, np.array(toxic, float), swapped_terms(counts, groups), penalty)
        yield pd.DataFrame({"feature": [-1, *model.features], "weight": [model.bias, *model.weights]})

    learned = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
        .mapInPandas(find, "toxic int, features array<int>, terms array<string>")
        .repartition(1).mapInPandas(fit, "feature long, weight double").toPandas()
    )
    if learned.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    bias = float(learned["weight"][learned["feature"] < 0].sum())
    kept = learned[learned["feature"] >= 0]
    return ToxicityModel(kept["feature"].to_numpy(), kept["weight"].to_numpy(), bias)


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from learning: the quarter with crc32(doc_id) mod 4 = 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document for toxicity by a model that never saw the held-out quarter.

    Returns one row per document row: doc_id, held_out, score (0 to 1, higher: more
    likely toxic) and predicted (1 from `threshold` on).  Null and empty texts get the
    score of a text without words.  Repeated rows are scored alike.
    """
    model = fit_toxicity(documents, labels.filter(~held_out("doc_id")))
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `documents` whose text scores below `threshold`, by the same model.

    Every row is judged by its own text, also those that lack a doc_id or share one.
    """
    model = fit_toxicity(documents, labels.filter(~held_out("doc_id")))
    return documents.filter(model.score(F.col("text")) < threshold)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned from its labelled part."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
