"""Warehouse tables, views and checks against their DuckDB reference SQL.

Runs over the regular sf0.01 tables and over the `odd` copy, which carries
nulls, repeated rows and repeated keys.
"""

import os

import pytest

from compare import assert_same
from conftest import data_root
from orderlens import queries as Q
from orderlens.plans import warehouse_sql as W

CASES = [
    ("order_base", W.ORDER_BASE_SQL),
    ("order_upsert", W.ORDER_UPSERT_SQL),
    ("export_ingest", W.EXPORT_INGEST_SQL),
    ("export_rejects", W.EXPORT_REJECTS_SQL),
    ("returns_by_order", W.RETURNS_BY_ORDER_SQL),
    ("returns_orphans", W.RETURNS_ORPHANS_SQL),
    ("customer_pseudonyms", W.CUSTOMER_PSEUDONYMS_SQL),
    ("customer_email_variants", W.CUSTOMER_EMAIL_VARIANTS_SQL),
    ("fact_orders", W.FACT_ORDERS_SQL),
    ("dim_customers", W.DIM_CUSTOMERS_SQL),
    ("dim_date", W.DIM_DATE_SQL),
    ("dim_location", W.DIM_LOCATION_SQL),
    ("location_shipping_zones", W.LOCATION_SHIPPING_ZONES_SQL),
    ("dim_products", W.DIM_PRODUCTS_SQL),
    ("order_products", W.ORDER_PRODUCTS_SQL),
    ("junk_line_names", W.JUNK_LINE_NAMES_SQL),
    ("orders_cohort", W.ORDERS_COHORT_SQL),
    ("fact_orders_cohort", W.FACT_ORDERS_COHORT_SQL),
    ("cohort_retention", W.COHORT_RETENTION_SQL),
    ("cohort_retention_mod12", W.COHORT_RETENTION_MOD12_SQL),
    ("customer_kpis", W.CUSTOMER_KPIS_SQL),
    ("monthly_revenue", W.MONTHLY_REVENUE_SQL),
    ("order_behavior_metrics", W.ORDER_BEHAVIOR_METRICS_SQL),
    ("geographic_performance", W.GEOGRAPHIC_PERFORMANCE_SQL),
    ("discount_code_usage", W.DISCOUNT_CODE_USAGE_SQL),
    ("discount_reconciliation", W.DISCOUNT_RECONCILIATION_SQL),
    ("customer_ltv_by_cohort", W.CUSTOMER_LTV_BY_COHORT_SQL),
    ("funnel_conversion", W.FUNNEL_CONVERSION_SQL),
    ("inventory_health", W.INVENTORY_HEALTH_SQL),
    ("grain_check", W.GRAIN_CHECK_SQL),
    ("orders_without_customer", W.ORDERS_WITHOUT_CUSTOMER_SQL),
    ("orders_outside_calendar", W.ORDERS_OUTSIDE_CALENDAR_SQL),
    ("duplicate_customer_keys", W.DUPLICATE_CUSTOMER_KEYS_SQL),
    ("duplicate_date_keys", W.DUPLICATE_DATE_KEYS_SQL),
    ("orphan_customer_keys", W.ORPHAN_CUSTOMER_KEYS_SQL),
    ("revenue_reconciliation", W.REVENUE_RECONCILIATION_SQL),
    ("duplicate_fact_orders", W.DUPLICATE_FACT_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    base = os.path.join(data_root(), folder)
    df = getattr(Q, name)(spark, base)
    assert_same(df, sql, base)
