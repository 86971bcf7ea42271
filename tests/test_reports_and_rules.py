"""Rejected report rows, the report's data, reconciliations and the rule document, on small made-up rows."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from orderlens.functions.families import validate_rules
from orderlens.plans import extracts, reconcile
from orderlens.sources import reports
from orderlens.sources.rules import load_rule_document
from orderlens.sources.tables import CHANNEL_SALES_SCHEMA, CONVERSION_FUNNEL_SCHEMA, ORDER_LINES_SCHEMA, ORDER_RETURNS_SCHEMA


def test_all_reasons_against_a_row_are_listed_and_corrected_rows_load(spark):
    good = ("5", "4", "3", "2", "0.5")
    rows = [("2024-01-01", *good), ("2024-02-01", *good), ("2024-02-01", "x", *good[1:]), (" ", "", *good[1:4], None), ("2024-13-01", "99999999999", *good[1:])]
    raw = spark.createDataFrame(rows, CONVERSION_FUNNEL_SCHEMA)
    rejected = reports.rejected_rows("conversion_funnel", raw)
    got = sorted(map(tuple, reports.listed_problems("conversion_funnel", rejected).collect()), key=str)
    assert got == sorted([
        ("conversion_funnel", "2024-02-01", "month", "2024-02-01", "repeated"), ("conversion_funnel", "2024-02-01", "month", "2024-02-01", "repeated"),
        ("conversion_funnel", "2024-02-01", "sessions", "x", "unparsable"), ("conversion_funnel", " ", "month", " ", "empty"),
        ("conversion_funnel", " ", "sessions", "", "empty"), ("conversion_funnel", " ", "conversion_rate", None, "empty"),
        ("conversion_funnel", "2024-13-01", "month", "2024-13-01", "unparsable"), ("conversion_funnel", "2024-13-01", "sessions", "99999999999", "unparsable"),
    ], key=str)
    corrected = rejected.drop("problems").filter("sessions = '5'")
    assert reports.load_conversion_funnel(corrected)[0].count() == 1


@pytest.mark.parametrize("report, load", [
    ("conversion_funnel", reports.load_conversion_funnel), ("discount_code_sales", reports.load_discount_code_sales),
    ("channel_sales", reports.load_channel_sales), ("inventory_snapshot", reports.load_inventory),
])
def test_each_row_is_either_loaded_or_rejected(spark, report, load):
    from conftest import data_root

    raw = spark.read.parquet(f"{data_root()}/odd/{report}.parquet")
    accepted, rejected = load(raw)
    listed = reports.rejected_rows(report, raw)
    assert listed.count() == rejected.count() == raw.count() - accepted.count()


def test_views_become_rows_in_their_order(spark, scratch_dir):
    rows = spark.createDataFrame([("b", None), ("a", 2), ("c", 2), ("d", 7)], "category string, pct int")
    long = extracts._long("v", rows, ["category"], [rows.pct.desc_nulls_first(), rows.category])
    assert [(r.position, r.item, r.value) for r in long.orderBy("position").collect()] == [(1, "b", None), (2, "d", 7), (3, "a", 2), (4, "c", 2)]
    stored = extracts.write_extracts(long, f"{scratch_dir}/report")
    assert stored.columns == ["view", "position", "item", "measure", "value"] and [r.position for r in stored.collect()] == [1, 2, 3, 4]
    fact = spark.createDataFrame([("NY", Decimal(2)), ("NJ", None), ("CA", Decimal(1)), ("", Decimal(9))], "state string, order_revenue decimal(18,2)")
    places = spark.createDataFrame([("NY", "Northeast"), ("NJ", "Northeast"), ("CA", "West")], "state string, region string")
    assert {r.region: (r.revenue, r.revenue_share) for r in extracts.region_revenue(fact, places).collect()} == {
        "Northeast": (2, Decimal("0.6667")), "West": (1, Decimal("0.3333")),
    }
    funnel = spark.createDataFrame([(3, 1), (5, 0)], "sessions int, sessions_completed_checkout int")
    assert extracts.conversion(funnel).first()[0] == Decimal("0.1250") and extracts.conversion(funnel.limit(0)).first()[0] is None


@pytest.fixture
def lines(spark):
    def made(*orders):
        rows = []
        for i, values in enumerate(orders):
            rows.append(tuple((dict.fromkeys(ORDER_LINES_SCHEMA.fieldNames()) | {"line_uid": i, "source_file": "f1"} | values).values()))
        return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)

    return made


def test_channels_of_the_export_and_the_report(spark, lines):
    export = lines(
        {"name": "#1", "source": "web", "total": "5.00"}, {"name": "#1", "source": "pos"}, {"name": "#2", "source": "app", "total": "1.00"},
        {"name": "#3", "source": "odd", "total": "2.00"}, {"name": "#4"}, {"name": "#2", "source": "web", "total": "4.00", "source_file": "f2"},
    )
    sources = spark.createDataFrame([("web", "Online Store"), ("app", "App"), ("pos", "Shop")], "source_code string, sales_channel string")
    money = ["0"] * 6
    raw = spark.createDataFrame([(" online store", "3", *money, "7.50"), ("Online Store", "1", *money, "1.00"), ("Fair", "1", *money, "2.00")], CHANNEL_SALES_SCHEMA)
    got = reconcile.channel_reconciliation(export, sources, reports.load_channel_sales(raw)[0]).collect()
    assert {r.channel_key: (r.export_orders, float(r.export_revenue), r.report_rows, r.report_orders, float(r.revenue_difference), r.status) for r in got} == {
        "online store": (2, 9.0, 2, 4, 0.5, "both"), None: (2, 2.0, 0, 0, 2.0, "export only"), "fair": (0, 0.0, 1, 1, -2.0, "report only"),
    }


def test_refunds_and_returns_by_order(spark, lines):
    export = lines(*[{"name": f"#{i}", "refunded_amount": r} for i, r in enumerate(["5.00", "5.00", "0.00", None, "3.00", "x", "0"])])
    day = dt.date(2024, 1, 1)
    back = [(1, "#0", -5), (1, "#0", -5), (2, "#2", -4), (3, "#4", -1), (4, "#9", -2), (5, "#6", 1), (6, "#6", -1)]
    returns = spark.createDataFrame([(i, o, day, Decimal(x)) for i, o, x in back], ORDER_RETURNS_SCHEMA)
    got = {r.order_name: (float(r.refunded), float(r.returned), float(r.difference), r.status) for r in reconcile.refund_reconciliation(export, returns).collect()}
    assert got == {
        "#0": (5, 5, 0, "match"), "#1": (5, 0, 5, "no return"), "#2": (0, 4, -4, "no refund"), "#4": (3, 1, 2, "differs"),
        "#9": (0, 2, -2, "unknown order"), "#6": (0, 0, 0, "match"),
    }


def test_rule_documents_named_default_and_example(spark, scratch_dir):
    def write(name, document):
        with open(f"{scratch_dir}/{name}", "w") as file:
            json.dump(document, file, indent=2)

    rule = {"conditions": [{"field": "name", "contains": ["Tax", "fee "]}]}
    write("product_mappings.example.json", {"_comment": "how to edit", "exclude": [rule, rule], "families": [rule | {"family": "Soap"}], "fallback_family": "Rest"})
    load = lambda *named: {(r.rule_kind, r.priority): (r.family, [(c.field, list(c.contains)) for c in r.conditions]) for r in load_rule_document(spark, scratch_dir, *named).collect()}
    text = [("name", ["Tax", "fee "])]
    assert load() == {("exclude", 1): (None, text), ("exclude", 2): (None, text), ("family", 1): ("Soap", text), ("fallback", 1): ("Rest", [])}
    write("product_mappings.json", {"families": []})
    assert load() == {("fallback", 1): ("Other", [])}
    write("mine.json", {"exclude": [rule]})
    assert set(load(f"{scratch_dir}/mine.json")) == {("exclude", 1), ("fallback", 1)}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load(f"{scratch_dir}/missing.json")
    document = load_rule_document(spark, scratch_dir, f"{scratch_dir}/mine.json").selectExpr("cast(priority as long) rule_id", "*")
    assert {r.valid for r in validate_rules(document).collect()} == {True}
