"""Customer states, second purchases, identities and restated revenue on orders made up for the tests, against results worked out by hand."""

import datetime as dt
import hashlib
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators.components import linked_groups
from orderlens.plans import features, identities, reconcile, retention
from orderlens.plans.orders import order_base
from orderlens.plans.rfm import customer_rfm, paying_customer_rfm, zero_cohort_discount_buckets
from orderlens.plans.shareable import shareable_export
from orderlens.sources.tables import FAMILY_RULES_SCHEMA, ORDER_LINES_SCHEMA


@pytest.fixture
def lines(spark):
    def made(*orders):
        blank = dict.fromkeys(ORDER_LINES_SCHEMA.fieldNames())
        rows = [tuple((blank | {"line_uid": i, "source_file": "f1"} | values).values()) for i, values in enumerate(orders)]
        return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)

    return made


def _order(name, email, day, total="5.00", **more):
    return {"name": name, "email": email, "created_at": f"{day} +0000" if " " in day else f"{day} 12:00:00 +0000", "total": total, **more}


def test_customers_move_between_states(lines):
    orders = order_base(lines(
        _order("#1", "a", "2024-01-15"),  # lapses on 15 April
        _order("#2", "b", "2024-01-01 00:00:00"), _order("#3", "b", "2024-02-29 23:59:59"),
        _order("#4", "c", "2024-01-01 00:00:00"),  # 91 days later it is 1 April: lapsed at once
        _order("#5", "free", "2023-01-01", "0"), _order("#6", "d", "2024-04-02"), _order("#7", "d", "2024-04-02"),
    ))
    flow = retention.lifecycle_flow(orders, paying_customer_rfm(customer_rfm(orders))).collect()
    month = lambda m: dt.date(2024, m, 1)
    assert {(r.month, r.from_state, r.to_state): r.customers for r in flow} == {
        (month(1), "none", "recent"): 3, (month(2), "recent", "recent"): 2, (month(2), "recent", "repeat"): 1,
        (month(3), "recent", "recent"): 1, (month(3), "recent", "lapsed"): 1, (month(3), "repeat", "repeat"): 1,
        (month(4), "recent", "lapsed"): 1, (month(4), "lapsed", "lapsed"): 1, (month(4), "repeat", "repeat"): 1, (month(4), "none", "repeat"): 1,
    }


def test_products_of_the_second_order_by_those_of_the_first(lines):
    table = lines(
        _order("#1", "a", "2024-01-01", lineitem_name="Soap"), {"name": "#1", "lineitem_name": " soap\t"}, {"name": "#1", "lineitem_name": "Brush"},
        _order("#2", "a", "2024-01-02", lineitem_name="Towel"), {"name": "#2", "lineitem_name": "Package Protection"}, {"name": "#2", "lineitem_name": "SOAP"},
        _order("#3", "a", "2024-01-03", lineitem_name="Comb"),
        _order("#5", "b", "2024-01-01", lineitem_name="Comb"), _order("#4", "b", "2024-01-01", lineitem_name="Soap"),  # ties by order name
        _order("#6", "c", "2024-01-01", lineitem_name="Soap"), _order("#7", "d", "2024-01-01", lineitem_name="City Tax"), _order("#8", "d", "2024-01-05", lineitem_name="Towel"),
    )
    orders = order_base(table)
    got = retention.second_order_products(orders, paying_customer_rfm(customer_rfm(orders)), table).collect()
    assert {tuple(r)[:5] for r in got} == {
        ("soap", "towel", 1, 2, 2), ("soap", "soap", 1, 2, 1), ("brush", "towel", 1, 1, 2), ("brush", "soap", 1, 1, 1), ("soap", "comb", 1, 2, 1),
    }
    assert {(r.first_product, r.second_product): (r.share, r.lift) for r in got}["soap", "towel"] == pytest.approx((0.5, 0.5 / (2 / 3)))


def test_repeat_rates_by_value_and_their_significance(spark):
    rows = [(f"c{i}", 10.0 if i < 30 else 50.0, "West" if i < 20 else "South" if i < 40 else "Other", 1, int(i % 4 == 0 or i < 10)) for i in range(60)]
    table = spark.createDataFrame(rows, "email string, first_order_value double, region string, constant int, repeat int")
    got = {(r.attribute, r.value): r for r in features.first_order_repeat_rates(table).collect()}
    assert {k: (r.customers, r.repeaters, r.degrees) for k, r in got.items()} == {
        ("first_order_value", "0"): (30, 15, 1), ("first_order_value", "50"): (30, 7, 1), ("constant", "1"): (60, 22, 0),
        ("region", "West"): (20, 12, 2), ("region", "South"): (20, 5, 2), ("region", "Other"): (20, 5, 2),
    }
    # 2 x 2 table: n (ad - bc)^2 / product of the margins; one and two degrees have closed forms for the tail.
    assert got["first_order_value", "0"].chi_square == pytest.approx(60 * (15 * 23 - 7 * 15) ** 2 / (30 * 30 * 22 * 38), abs=1e-6)
    assert got["first_order_value", "0"].p_value == Decimal("0.0321")
    assert got["region", "West"].chi_square == pytest.approx(7.033493, abs=1e-6) and got["region", "West"].p_value == Decimal("0.0297")
    assert got["constant", "1"].chi_square is None and got["constant", "1"].p_value is None
    alike = features.first_order_repeat_rates(table.filter("repeat = 0")).collect()
    assert {(r.chi_square, r.p_value) for r in alike} == {(None, None)}


def test_people_behind_emails(lines):
    got = identities.customer_identities(lines(
        {"name": "#1", "email": "z@x", "billing_phone": "+1 (555) 01"}, {"name": "#2", "email": " Y@x", "billing_phone": "155501"},
        {"name": "#3", "email": "y@x", "billing_phone": "2"}, {"name": "#4", "email": "b@x", "billing_phone": "'2"}, {"name": "#5", "email": "c@x", "billing_phone": "none"},
        {"name": "#6", "email": "d@x"}, {"name": "#7", "email": "", "billing_phone": "2"}, {"name": "#8", "email": "e@x", "billing_phone": "9"}, {"name": "#9", "email": "e@x"},
    )).collect()
    assert {r.email: tuple(r)[1:] for r in got} == {
        "z@x": ("b@x", 3, 1, 4, True), "y@x": ("b@x", 3, 2, 4, False), "b@x": ("b@x", 3, 1, 4, True),
        "c@x": ("c@x", 1, 1, 1, False), "d@x": ("d@x", 1, 1, 1, False), "e@x": ("e@x", 1, 2, 2, False),
    }


def test_long_chains_and_values_of_many_members(spark):
    names = [f"m{i:03}" for i in range(120)]
    random.Random(5).shuffle(names)
    chain = [(m, f"link{i}") for i, pair in enumerate(itertools.pairwise(names[:60])) for m in pair]
    rows = chain + [(m, "all") for m in names[60:110]] + [(m, m) for m in names[110:]]
    got = {r.member: r.group for r in linked_groups(spark.createDataFrame(rows, "member string, shared string"), "member", "shared").collect()}
    assert got == dict.fromkeys(names[:60], min(names[:60])) | dict.fromkeys(names[60:110], min(names[60:110])) | {m: m for m in names[110:]}


def test_revenue_changed_by_later_files(lines):
    order = lambda file, name, paid, total, refund=None: {"source_file": file, "name": name, "paid_at": paid, "total": total, "refunded_amount": refund}
    got = reconcile.revenue_restatement(lines(
        order("f1", "#1", "2024-01-05", "10.00"), order("f1", "#2", "2024-01-06", "x"), order("f1", "#3", None, "7.00"),
        order("f2", "#1", "2024-01-05", "10.00"),  # exported again, unchanged
        order("f3", "#1", "2024-02-01", "10.00"), order("f3", "#2", "2024-01-06", "4.00", "1.00"), order("f4", "#2", None, None), {"source_file": "f4", "name": "#1"},
    )).collect()
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert {tuple(r)[:2]: tuple(map(float, r[2:])) for r in got} == {
        (january, "f1"): (2, 10, 0, 10, 10), (january, "f3"): (1, 4, 1, 3, -7), (january, "f4"): (0, 0, 0, 0, -3),
        (february, "f3"): (1, 10, 0, 10, 10), (february, "f4"): (0, 0, 0, 0, -10),
    }


def test_the_shared_export_gives_the_same_customers(spark, lines):
    rules = spark.createDataFrame(
        [(1, "exclude", 1, None, [("name", ["tax"])]), (2, "family", 1, "Soaps", [("name", ["soap"])]), (3, "fallback", 1, "Rest", [])], FAMILY_RULES_SCHEMA
    )
    # Made-up customers.
    table = lines(
        _order("#1", " Ann@x.org", "2024-01-01", discount_code="ANN-UGC", lineitem_name="Soap for Ann", billing_phone="1"),
        _order("#2", "ann@x.org", "2024-01-03", "0", discount_code="", lineitem_name="City tax"), _order("#3", "  ", "2024-01-03", lineitem_name="Comb"),
        _order("#4", "bo@x.org", "2024-01-02", "0", discount_code="bo-gift"), _order("#5", None, "2024-01-02"), _order("#6", "bo@x.org", "2024-01-04", "0", discount_code="BO"),
    )
    shared = shareable_export(table, rules)
    key = lambda email: hashlib.sha256(email.encode()).hexdigest()
    assert [(r.email, r.discount_code, r.excluded, r.family) for r in shared.orderBy("line_uid").collect()] == [
        (key("ann@x.org"), "influencer / UGC / brand collab", False, "Soaps"), (key("ann@x.org"), "", True, None), ("", None, False, "Rest"),
        (key("bo@x.org"), "gift", False, "Rest"), (None, None, False, "Rest"), (key("bo@x.org"), "(no code / other)", False, "Rest"),
    ]
    assert not {"billing_phone", "lineitem_name", "lineitem_sku", "vendor"} & set(shared.columns)
    missing = {c: None for c in ORDER_LINES_SCHEMA.fieldNames() if c not in shared.columns}
    copy = order_base(shared.withColumns({c: F.lit(v).cast("string") for c, v in missing.items()}))
    assert {(key(r.email), *r[1:]) for r in customer_rfm(order_base(table)).collect()} == {tuple(r) for r in customer_rfm(copy).collect()}
    assert set(zero_cohort_discount_buckets(copy).collect()) == set(zero_cohort_discount_buckets(order_base(table)).collect())
