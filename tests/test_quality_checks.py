"""The checks of the warehouse count each violation once, also on rows without keys."""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import quality

FACT = "order_id string, customer_id bigint, order_date_key date, order_revenue decimal(18,2)"
DAY = dt.date(2024, 3, 5)


@pytest.mark.parametrize("rows, grain, repeated", [
    ([("#1", 1, DAY, Decimal(5)), ("#1", 1, DAY, Decimal(5)), (None, None, None, None), (None, 2, DAY, None), ("#2", 7, None, Decimal(1))], (5, 2, 3), {"#1": 2, None: 2}),
    ([], (0, 0, 0), {}),
])
def test_repeated_and_missing_order_ids(spark, rows, grain, repeated):
    fact = spark.createDataFrame(rows, FACT)
    assert quality.grain_check(fact).collect() == [grain]
    assert dict(map(tuple, quality.duplicate_fact_orders(fact).collect())) == repeated


def test_both_checks_of_order_ids_share_a_shuffle(spark, scratch_dir):
    spark.createDataFrame([("#1", 1, DAY, Decimal(5))], FACT).write.parquet(f"{scratch_dir}/fact")
    fact = spark.read.parquet(f"{scratch_dir}/fact")
    both = quality.grain_check(fact).select("extra_rows").union(quality.duplicate_fact_orders(fact).select("n_rows"))
    assert [r[0] for r in both.collect()] == [0]
    assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()
