"""Reference SQL (DuckDB dialect) for the typed report loads: the accepted rows."""

from __future__ import annotations


def _int(x: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') "
            f"THEN try_cast(trim({x}) AS INTEGER) END")


def _dec(x: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+(\\.[0-9]{{0,{s}}})?$') "
            f"THEN try_cast(trim({x}) AS DECIMAL({p},{s})) END")


def _date(x: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_cast(trim({x}) AS DATE) END")


_FUNNEL_COUNTS = ["sessions", "sessions_cart_additions", "sessions_reached_checkout",
                  "sessions_completed_checkout"]

CONVERSION_FUNNEL_LOAD_SQL = f"""
SELECT {_date('month')} AS month,
  {', '.join(f"{_int(c)} AS {c}" for c in _FUNNEL_COUNTS)},
  {_dec('conversion_rate', 10, 8)} AS conversion_rate
FROM conversion_funnel
WHERE {_date('month')} IS NOT NULL
  AND {' AND '.join(f"{_int(c)} IS NOT NULL" for c in _FUNNEL_COUNTS)}
  AND {_dec('conversion_rate', 10, 8)} IS NOT NULL
  AND month IN (SELECT month FROM conversion_funnel GROUP BY month HAVING count(*) = 1)"""

_DISCOUNT_MONEY = ["applied_discounts", "gross_sales", "returns", "net_sales", "shipping_charges",
                   "taxes", "total_sales"]

DISCOUNT_CODE_SALES_LOAD_SQL = f"""
SELECT discount_name, discount_method, discount_type, discount_class,
  {_dec('applied_discounts', 10, 2)} AS applied_discounts,
  {_int('discounted_orders')} AS discounted_orders,
  {', '.join(f"{_dec(c, 10, 2)} AS {c}" for c in _DISCOUNT_MONEY[1:])}
FROM discount_code_sales
WHERE coalesce(length(discount_name) <= 100, true) AND coalesce(length(discount_method) <= 50, true)
  AND coalesce(length(discount_type) <= 50, true) AND coalesce(length(discount_class) <= 50, true)
  AND {_int('discounted_orders')} IS NOT NULL
  AND {' AND '.join(f"{_dec(c, 10, 2)} IS NOT NULL" for c in _DISCOUNT_MONEY)}"""

_CHANNEL_MONEY = ["gross_sales", "discounts", "returns", "net_sales", "shipping_charges", "taxes",
                  "total_sales"]

CHANNEL_SALES_LOAD_SQL = f"""
SELECT sales_channel, {_int('orders')} AS orders,
  {', '.join(f"{_dec(c, 10, 2)} AS {c}" for c in _CHANNEL_MONEY)}
FROM channel_sales
WHERE coalesce(length(sales_channel) <= 100, true) AND {_int('orders')} IS NOT NULL
  AND {' AND '.join(f"{_dec(c, 10, 2)} IS NOT NULL" for c in _CHANNEL_MONEY)}"""

INVENTORY_LOAD_SQL = f"""
SELECT product_title, {_int('inventory_units_sold')} AS inventory_units_sold,
  {_int('starting_inventory_units')} AS starting_inventory_units
FROM inventory_snapshot
WHERE {_int('inventory_units_sold')} IS NOT NULL AND {_int('starting_inventory_units')} IS NOT NULL"""
