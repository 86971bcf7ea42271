"""Single fields of orders, from rows built here."""

from orderlens.plans.orders import newest_versions, order_fields, order_rollup
from orderlens.sources.tables import ORDER_LINES_SCHEMA


def test_latest_file_gives_the_fields_in_one_shuffle(spark):
    lines = spark.createDataFrame(
        [
            ("#1", "a.csv", 1, "old@example.com", "1"), ("#1", "b.csv", 4, "late@example.com", None), ("#1", "b.csv", 3, "new@example.com", None),
            ("#1", "b.csv", 2, None, None), ("#2", "a.csv", None, "x@example.com", "2"), ("#3", None, 5, "y@example.com", "3"), (None, "a.csv", 6, "z@example.com", "4"),
        ],
        "name string, source_file string, line_uid long, email string, billing_phone string",
    )
    found = order_fields(lines, ["email", "billing_phone"])
    assert {tuple(r) for r in found.collect()} == {("#1", "new@example.com", None), ("#2", None, None), ("#3", None, None), (None, "z@example.com", "4")}
    assert found._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2  # before and after the only shuffle


def test_lines_are_moved_once_to_become_orders(spark):
    rows = [
        {"line_uid": 1, "name": "#1", "source_file": "a.csv", "email": "old@example.com", "lineitem_quantity": "9"},
        {"line_uid": 3, "name": "#1", "source_file": "b.csv", "email": "late@example.com", "lineitem_quantity": "1", "lineitem_name": "Mug"},
        {"line_uid": 2, "name": "#1", "source_file": "b.csv", "lineitem_quantity": "2", "lineitem_name": "Mug", "total": "5.00"},
    ]
    lines = spark.createDataFrame([tuple(r.get(c) for c in ORDER_LINES_SCHEMA.names) for r in rows], ORDER_LINES_SCHEMA)
    found = order_rollup(lines)
    row = found.first()
    assert (row["latest_file"], row["n_exports"], row["n_lines"], row["email"], row["total"], row["product_count"]) == ("b.csv", 2, 2, "late@example.com", "5.00", 3)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_stored_and_new_lines_are_merged_in_one_shuffle(spark):
    lines = spark.createDataFrame(
        [("#1", "a.csv", 1), ("#1", "b.csv", 2), ("#1", "b.csv", 2), ("#1", "b.csv", 3), ("#2", "a.csv", 4), (None, "a.csv", 5), ("#3", None, 6)],
        "name string, source_file string, line_uid long",
    )
    found = newest_versions(lines, "name")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r["line_uid"] for r in found.collect()) == [2, 3, 4]
    sliced = newest_versions(lines.selectExpr("*", "hash(name) % 2 AS slice"), "name", "slice")
    assert sliced._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r["line_uid"] for r in sliced.collect()) == [2, 3, 4]


def test_order_fields_that_a_job_leaves_out_are_not_read(spark, scratch_dir):
    lines = [(1, "f1", "#1", "a@x.org", "5.00"), (2, "f2", "#1", None, "6.00"), (3, None, "#2", "b@x.org", "7.00")]
    rows = [tuple({"line_uid": u, "source_file": f, "name": n, "email": e, "total": t}.get(c) for c in ORDER_LINES_SCHEMA.fieldNames()) for u, f, n, e, t in lines]
    spark.createDataFrame(rows, ORDER_LINES_SCHEMA).write.parquet(f"{scratch_dir}/lines")
    found = order_rollup(spark.read.parquet(f"{scratch_dir}/lines")).select("order_name", "email", "total")
    # The latest file counts also where it has no value; lines without a file give none.
    assert sorted(map(tuple, found.collect())) == [("#1", None, "6.00"), ("#2", None, None)]
    scan = found._jdf.queryExecution().sparkPlan().collectLeaves().apply(0)
    assert scan.output().size() == 5
