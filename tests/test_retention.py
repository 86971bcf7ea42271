"""Repeat purchases, conversions and campaigns on orders made up for the tests, against results worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlens.plans import retention
from orderlens.plans.rfm import customer_rfm, paying_customer_rfm

ORDERS = "order_name string, email_key string, created_utc timestamp, total decimal(18,2), discount_code string, accepts_marketing string"


@pytest.fixture
def orders(spark):
    def made(*rows):
        at = lambda day: None if day is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        return spark.createDataFrame([(n, e, at(d), None if t is None else Decimal(t), code, news) for n, e, d, t, code, news in rows], ORDERS)

    return made


def test_share_of_returning_customers_allows_for_those_who_may_still_return(orders):
    table = orders(
        ("#1", "a", 0, 10, None, None), ("#2", "a", 5, 10, None, None), ("#3", "a", 6, 10, None, None),  # returns after 5 days
        ("#4", "b", 10, 10, None, None), ("#5", "b", 10, 10, None, None),  # two orders at the same instant
        ("#6", "c", 17, 10, None, None),  # followed for 3 days only
        ("#7", "d", 8, 10, None, None), ("#8", "d", 13.9, 10, None, None),  # 5 whole days
        ("#9", "e", 0, 10, None, None), ("#10", "f", 0, 0, None, None), ("#11", "f", 1, 0, None, None),  # f pays nothing
        ("#12", "e", None, 10, None, None), ("#13", None, 30, 10, None, None), ("#14", "f", 20, 0, None, None),
    )
    got = retention.second_order_timing(table, paying_customer_rfm(customer_rfm(table))).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.second_orders) for r in got] == [(0, 5, 1), (5, 3, 2)]
    assert [r.repeat_share for r in got] == pytest.approx([1 - 4 / 5, 1 - 4 / 5 * 1 / 3])


def test_the_share_reaches_one_when_everybody_returned(orders):
    table = orders(("#1", "a", 0, 10, None, None), ("#2", "a", 2, 10, None, None), ("#3", "b", 0, 1, None, None), ("#4", "b", 1, 1, None, None))
    got = retention.second_order_timing(table, paying_customer_rfm(customer_rfm(table))).orderBy("day").collect()
    assert [(r.day, r.repeat_share) for r in got] == [(1, 0.5), (2, 1.0)]
    assert retention.second_order_timing(table.limit(0), paying_customer_rfm(customer_rfm(table.limit(0)))).count() == 0


def test_first_paid_order_after_a_free_start(orders):
    table = orders(
        ("#2", "a", 0, 0, "UGC-1", None), ("#1", "a", 0, 5, None, None), ("#3", "b", 1, 0, "gift5", None), ("#4", "b", 2, 0, None, None),
        ("#5", "b", 4.5, 7, None, None), ("#6", "b", 9, 3, None, None), ("#7", "c", 0, 0, None, None), ("#8", "c", 1, None, None, None), ("#9", "d", 0, None, None, None),
    )
    got = {r.email: tuple(r)[1:] for r in retention.comp_to_paid_conversion(table).collect()}
    assert got == {
        "b": ("#3", "gift", 2, True, "#5", 3, Decimal("10.00")),
        "c": ("#7", "(no code / other)", 1, False, None, None, Decimal("0.00")),
    }


def test_buyers_of_a_category_and_customers_who_started_with_it(spark):
    day = lambda d: dt.date(2024, 1, d)
    fact = spark.createDataFrame(
        [("#1", 1, day(1)), ("#2", 1, day(2)), ("#3", 1, day(3)), ("#4", 2, day(5)), ("#5", 2, day(5)), ("#6", 3, None), ("#7", None, day(1)), ("#8", 4, day(9))],
        "order_id string, customer_id long, order_date_key date",
    )
    lines = [("#1", "Soap"), ("#1", "Soap"), ("#1", "Brush"), ("#2", "Soap"), ("#3", "Towel"), ("#5", "Soap"), ("#6", "Brush"), ("#7", "Brush"), ("#8", "Towel")]
    got = retention.product_repeat_purchase(fact, spark.createDataFrame(lines, "order_id string, product_category string"))
    number = lambda x: None if x is None else float(x)
    assert {r[0]: (*r[1:3], number(r[3]), *r[4:6], number(r[6])) for r in got.collect()} == {
        "Soap": (2, 1, 0.5, 1, 1, 1.0), "Brush": (1, 0, 0.0, 1, 1, 1.0), "Towel": (2, 0, 0.0, 1, 0, 0.0),
    }


def test_audiences_and_their_files(spark, orders, scratch_dir):
    table = orders(
        ("#1", "recent", 80, 5, None, "yes"), ("#2", "post", 69, 5, None, "yes"), ("#3", "post2", 10, 5, None, None), ("#4", "back", 9, 5, None, "no"),
        ("#5", "loyal", 0, 5, None, "yes"), ("#6", "loyal", 1, 5, None, "no"), ("#7", "loyal", 1, 5, None, "yes"), ("#8", "free", 100, 0, None, "yes"),
    )
    got = retention.campaign_audiences(table, paying_customer_rfm(customer_rfm(table)))
    assert {(r.email, r.campaign, r.marketing_optin) for r in got.collect()} == {
        ("post", "post_purchase", 1), ("post2", "post_purchase", 0), ("back", "win_back", 0), ("loyal", "retention_referral", 1),
    }
    retention.write_audiences(got, scratch_dir)
    assert {f for f in os.listdir(f"{scratch_dir}/contacts") if "=" in f} == {"campaign=post_purchase", "campaign=win_back", "campaign=retention_referral"}
    shared = spark.read.option("header", True).csv(f"{scratch_dir}/shareable")
    assert shared.columns[0] == "customer_hash" and "email" not in shared.columns and shared.count() == 4
