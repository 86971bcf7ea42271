"""The toxicity model on small made-up texts."""

import pandas as pd
import pytest

from orderlens.llm.toxicity import IDENTITY_TERMS, fit_toxicity, without_toxic

# Made-up words; "grulk" and "vorp" stand for abuse.
ABUSE, PLAIN = "grulk vorp", "calm river"


@pytest.mark.parametrize(("term", "other"), [("muslims", "christians"), ("réfugiés", "citoyens"), ("frauen", "männer"), ("judíos", "budistas")])
def test_group_names_alone_hardly_move_the_score(spark, term, other):
    assert any(term in kind and other in kind for kind in IDENTITY_TERMS)
    # Abusive texts mention one group three times as often as the other.
    texts = [(f"{ABUSE if i % 2 else PLAIN} {term if i % 2 and i % 8 != 1 else other} w{i % 7}", i % 2) for i in range(160)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)], "doc_id long, toxic int")

    def gap(penalty):
        a, b = fit_toxicity(docs, labels, penalty=penalty).scores(pd.Series([f"the {term}", f"the {other}"]))
        return abs(a - b)

    assert gap(4.0) < 0.5 * gap(0.0)


def test_each_row_is_judged_by_its_own_text(spark):
    rows = [(i, ABUSE if i % 2 else PLAIN, "x") for i in range(80)]
    odd = [(None, ABUSE, "x"), (None, PLAIN, "x"), (2, ABUSE, "x"), (90, None, None), (91, "", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(3, 80)], "doc_id long, toxic int")
    kept = without_toxic(docs, labels, threshold=0.6)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [r for r in rows + odd if r[1] != ABUSE]))
