"""Applying export files to the stored warehouse gives the warehouse of a full build."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from conftest import data_root
from orderlens.plans.refresh import StoredWarehouse, refresh_warehouse
from orderlens.plans.star import Star
from orderlens.sources.parted import PartedTable
from orderlens.sources.tables import ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA, Inputs

TABLES = ["fact_orders_cohort", "dim_customers", "dim_date", "dim_location", "dim_products", "order_products"]


def assert_equal_tables(got, expected):
    for name in TABLES:
        a, b = getattr(got, name), getattr(expected, name)
        assert a.columns == b.columns and normalized(a.collect()) == normalized(b.collect()), name


def test_refreshed_tables_equal_a_full_build(spark, scratch_dir):
    i = Inputs(spark, os.path.join(data_root(), "odd"))
    warehouse, changes, checks = refresh_warehouse(i.order_lines, i.order_returns, f"{scratch_dir}/w")
    assert_equal_tables(warehouse.star, Star(i.order_lines, i.order_returns))
    newest = i.order_lines.agg(F.max("source_file")).first()[0]
    in_file = {r[0] for r in i.order_lines.filter(F.col("source_file") == newest).select("name").collect()}
    changes = changes.collect()
    assert in_file == {r.order_id for r in changes if r.change != "cohort moved"} and len({r.order_id for r in changes}) == len(changes)
    assert checks.count() > 0


@pytest.fixture
def export(spark):
    # Made-up orders: (file, order, email, paid, total, status, product).
    def lines(*orders):
        rows = []
        for file, order, email, paid, total, status, product in orders:
            row = dict.fromkeys(ORDER_LINES_SCHEMA.fieldNames())
            row |= {"line_uid": int(file) * 1000 + int(order[1:]), "source_file": f"orders_export_{file}.csv", "name": order, "email": email,
                    "paid_at": paid and f"{paid} 10:00:00 +0000", "total": total, "financial_status": status, "lineitem_name": product,
                    "lineitem_price": "1.00", "lineitem_quantity": "1"}
            rows.append(tuple(row.values()))
        return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)

    return lines


def test_first_build_shuffles_its_lines_once_to_store_them(spark, export, scratch_dir, monkeypatch):
    plans, replace = {}, PartedTable.replace

    def planned(table, rows, dealt=False):
        plans[os.path.basename(table.path)] = (dealt, rows._jdf.queryExecution().executedPlan().toString())
        replace(table, rows, dealt)

    monkeypatch.setattr(PartedTable, "replace", planned)
    lines = export(("1", "#1", "b@x.org", "2024-03-05", "10.00", "paid", "Soap"), ("1", "#2", None, None, "5.00", "pending", "Towel"))
    StoredWarehouse(spark, f"{scratch_dir}/w").apply(lines, spark.createDataFrame([], ORDER_RETURNS_SCHEMA))
    dealt, plan = plans["lines"]
    assert dealt and plan.count("Exchange") == 1
    assert "Join" not in plans["orders"][1]  # nothing is stored yet


def test_late_orders_move_cohorts_and_a_second_run_changes_nothing(spark, export, scratch_dir):
    returns = spark.createDataFrame([], ORDER_RETURNS_SCHEMA)
    first = export(("1", "#1", "b@x.org", "2024-03-05", "10.00", "paid", "Soap"), ("1", "#2", "c@x.org", "2024-03-06", "5.00", "pending", "Towel"),
                   ("1", "#3", "b@x.org", None, "7.00", "pending", "Soap"))
    second = export(("2", "#2", "a@x.org", "2024-03-06", "5.00", "paid", "Brush"), ("2", "#4", "b@x.org", "2024-01-02", "1.00", "paid", "Soap"))
    warehouse = StoredWarehouse(spark, f"{scratch_dir}/w", orders_per_part=2)
    assert {r.change for r in warehouse.apply(first, returns).collect()} == {"added"}
    march, january = dt.date(2024, 3, 1), dt.date(2024, 1, 1)
    money = lambda x: None if x is None else float(x)
    got = {r.order_id: (r.change, r.old_status, r.new_status, money(r.old_revenue), money(r.new_revenue), r.old_cohort_month, r.new_cohort_month)
           for r in warehouse.apply(second, returns).collect()}
    assert got == {
        "#1": ("cohort moved", "paid", "paid", 10.0, 10.0, march, january),
        "#2": ("replaced", "pending", "paid", 5.0, 5.0, march, march),
        "#4": ("added", None, "paid", None, 1.0, None, january),
    }
    full = Star(first.union(second), returns)
    assert_equal_tables(warehouse.star, full)
    assert [r.email for r in warehouse.dim_customers.orderBy("customer_id").collect()] == ["a@x.org", "b@x.org"]
    again = warehouse.apply(second, returns).collect()
    assert {(r.order_id, r.change, r.old_cohort_month == r.new_cohort_month) for r in again} == {("#2", "replaced", True), ("#4", "replaced", True)}
    assert_equal_tables(warehouse.star, full)
    assert warehouse.apply(first.filter("name = '#2'"), returns).count() == 0  # an older file doesn't undo a newer one
    assert_equal_tables(warehouse.star, full)
