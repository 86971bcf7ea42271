"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "order_lines", "order_returns", "inventory_snapshot", "conversion_funnel",
    "discount_code_sales", "channel_sales", "family_rules",
]


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.sql(sql)
    return res.columns, res.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, sql: str, base_dir: str, float_cols: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(sql, base_dir)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = normalized(df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first differing row:\n spark     {g}\n reference {e}"
