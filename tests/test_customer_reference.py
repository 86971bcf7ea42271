"""Customer-level jobs against their DuckDB reference SQL (sf0.01 and odd tables)."""

import os

import pytest

from compare import assert_same
from conftest import data_root
from orderlens import queries as Q
from orderlens.plans import customers_sql as C

CASES = [
    ("customer_rfm", C.CUSTOMER_RFM_SQL),
    ("zero_dollar_customers", C.ZERO_DOLLAR_CUSTOMERS_SQL),
    ("zero_dollar_cohort_profile", C.ZERO_DOLLAR_COHORT_PROFILE_SQL),
    ("zero_cohort_discount_buckets", C.ZERO_COHORT_DISCOUNT_BUCKETS_SQL),
    ("zero_cohort_top_families", C.ZERO_COHORT_TOP_FAMILIES_SQL),
    ("repeat_rate_summary", C.REPEAT_RATE_SUMMARY_SQL),
    ("paying_customer_rfm", C.PAYING_CUSTOMER_RFM_SQL),
    ("rfm_features", C.RFM_FEATURES_SQL),
    ("rfm_histograms", C.RFM_HISTOGRAMS_SQL),
    ("product_family_lines", C.PRODUCT_FAMILY_LINES_SQL),
    ("first_order_features", C.FIRST_ORDER_FEATURES_SQL),
    ("modelling_population_counts", C.MODELLING_POPULATION_COUNTS_SQL),
    ("majority_baseline", C.MAJORITY_BASELINE_SQL),
    ("roc_auc", C.ROC_AUC_SQL),
    ("average_precision", C.AVERAGE_PRECISION_SQL),
    ("roc_pr_curves", C.ROC_PR_CURVES_SQL),
    ("confusion_matrix", C.CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(Q, name)(spark, base)
    assert_same(df, sql, base)
