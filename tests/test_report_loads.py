"""Typed report loads: accepted rows against reference SQL, and reject reasons."""

import os

import pytest

from compare import assert_same
from conftest import data_root
from orderlens import queries as Q
from orderlens.sources import reports
from orderlens.sources import reports_sql as R

CASES = [
    ("conversion_funnel_load", R.CONVERSION_FUNNEL_LOAD_SQL),
    ("discount_code_sales_load", R.DISCOUNT_CODE_SALES_LOAD_SQL),
    ("channel_sales_load", R.CHANNEL_SALES_LOAD_SQL),
    ("inventory_load", R.INVENTORY_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_accepted_rows_match_reference(spark, name, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same(getattr(Q, name)(spark, base), sql, base)


def test_funnel_rejects_carry_reasons(spark):
    rows = [
        ("2024-01-01", "10", "5", "3", "1", "0.10000000"),
        ("2024-02-01", "10", "5", "3", "1", "0.1"),
        ("2024-02-01", "11", "5", "3", "1", "0.1"),   # repeated month: both rejected
        ("2024-13-01", "10", "5", "3", "1", "0.1"),   # impossible month
        ("", "10", "5", "3", "1", "0.1"),             # empty month
        ("2024-03-01", "1,200", "5", "3", "1", "0.1"),  # thousands comma
        ("2024-04-01", " 7 ", "+5", "-3", "1", "0.123456789"),  # rate beyond scale
        ("2024-05-01", " 7 ", "+5", "-3", "1", " 0.5 "),
    ]
    raw = spark.createDataFrame(rows, ["month", *reports.FUNNEL_COUNTS, "conversion_rate"])
    accepted, rejected = reports.load_conversion_funnel(raw)
    got = sorted(str(r["month"]) for r in accepted.collect())
    assert got == ["2024-01-01", "2024-05-01"]
    reasons = {(r["month"], r["sessions"]): r["reason"] for r in rejected.collect()}
    assert reasons[("2024-02-01", "10")] == "month repeated"
    assert reasons[("2024-02-01", "11")] == "month repeated"
    assert reasons[("2024-13-01", "10")] == "month is not a YYYY-MM-DD date"
    assert reasons[("", "10")] == "month is not a YYYY-MM-DD date"
    assert reasons[("2024-03-01", "1,200")] == "sessions is not an integer"
    assert reasons[("2024-04-01", " 7 ")] == "conversion_rate is not decimal(10,8)"
    row = accepted.filter("month = '2024-05-01'").first()
    assert (row["sessions"], row["sessions_cart_additions"], row["sessions_reached_checkout"]) == (7, 5, -3)


def test_channel_and_discount_length_checks(spark):
    money = ["1.00"] * 7
    channels = spark.createDataFrame(
        [("x" * 100, "1", *money), ("y" * 101, "1", *money), ("z", "", *money)],
        ["sales_channel", "orders", *reports.CHANNEL_MONEY],
    )
    accepted, rejected = reports.load_channel_sales(channels)
    assert [r["sales_channel"] for r in accepted.collect()] == ["x" * 100]
    assert {r["reason"] for r in rejected.collect()} == {
        "sales_channel longer than 100 characters", "orders is not an integer"}
