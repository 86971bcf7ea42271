"""Reference SQL (DuckDB dialect) for the warehouse tables, views and checks.

These statements restate, independently of the Spark plans, what each table
holds; the test suite runs them in DuckDB over the same raw tables
(registered as views under their table names) and compares the results with
the Spark jobs.  They are written for clarity, not speed: windows, joins and
DISTINCT wherever that is the plainest statement.
"""

from __future__ import annotations

from orderlens.sources.reports_sql import CONVERSION_FUNNEL_LOAD_SQL, DISCOUNT_CODE_SALES_LOAD_SQL


def _int(x: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') "
            f"THEN try_cast(trim({x}) AS INTEGER) END")


def _money(x: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({x}), '^-?[0-9]+(\\.[0-9]{{0,2}})?$') "
            f"THEN try_cast(trim({x}) AS DECIMAL(18,2)) END")


def _ts(x: str) -> str:
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
    return (f"CASE WHEN regexp_matches(trim({x}), '{pattern}') THEN "
            f"timezone('UTC', try_strptime(trim({x}), '%Y-%m-%d %H:%M:%S %z')) END")


def _lead_date(x: str) -> str:
    return f"try_cast(regexp_extract({x}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE)"


def _email_key(x: str) -> str:
    s = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {s} <> '' THEN lower({s}) END"


def _round_div(num_scaled: str, den: str, places: int, precision: int = 18) -> str:
    """round(num/den) half away from zero, with `num_scaled` = num * 10^places as an integer."""
    n = f"CAST({num_scaled} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d}))"
    unit = "0." + "0" * (places - 1) + "1"
    return (f"CAST(CASE WHEN {d} <> 0 THEN CAST({q} AS DECIMAL(38,0)) * {unit} END "
            f"AS DECIMAL({precision},{places}))")


def _money_avg(sum_expr: str, n_expr: str) -> str:
    return _round_div(f"({sum_expr}) * 100", n_expr, 2)


def _rate(a: str, b: str, places: int = 3) -> str:
    return _round_div(f"({a}) * {10 ** places}", b, places, precision=10)


_UNCOUNTED = " OR ".join(f"lineitem_name ILIKE '{p}'" for p in
                         ["Package Protection%", "%commission%", "%Sample%", "%Stuff%"])
_SAMPLE = " OR ".join(
    [f"lineitem_name ILIKE '{p}'" for p in ["%Sample%", "%Stuff%"]]
    + [f"discount_code ILIKE '{p}'" for p in
       ["%sample%", "%PR%", "%content%", "%campaign%", "%influencer%", "%affiliate%"]]
)
_JUNK = " OR ".join(f"raw_product_name ILIKE '%{s}%'" for s in [
    "Tax", "Transit", "District", "Fee", "commission", "processing fee", "County",
    "City Tax", "State Tax", "Discount Cards"])
_CATEGORY = "CASE " + " ".join(
    f"WHEN raw_product_name ILIKE '%{c}%' THEN '{c}'" for c in [
        "Bundle", "Product A", "Product B", "Product C", "Product D", "Product E",
        "Package Protection", "Gift Card", "Sample"]) + " ELSE 'Other' END"


def _first(col: str) -> str:
    return f"arg_min({col}, line_uid) FILTER (WHERE {col} IS NOT NULL) AS {col}"


# Common table expressions: current lines, order fields, returns, customers, fact.
WAREHOUSE_CTES = f"""
latest AS (
  SELECT name, max(source_file) AS latest_file, count(DISTINCT source_file) AS n_exports
  FROM order_lines GROUP BY name),
cur AS (
  SELECT l.* FROM order_lines l JOIN latest t ON l.name = t.name AND l.source_file = t.latest_file),
o AS (
  SELECT name AS order_name,
    {_first('email')}, {_first('financial_status')}, {_first('paid_at')},
    {_first('accepts_marketing')}, {_first('subtotal')}, {_first('total')},
    {_first('discount_code')}, {_first('discount_amount')}, {_first('created_at')},
    {_first('shipping_province')}, {_first('refunded_amount')},
    count(*) AS n_lines,
    sum(CASE WHEN {_UNCOUNTED} THEN 0 ELSE {_int('lineitem_quantity')} END) AS product_count,
    sum(CASE WHEN {_SAMPLE} THEN {_int('lineitem_quantity')} ELSE 0 END) AS sample_count,
    bool_or(lineitem_name ILIKE 'Package Protection%') AS package_protection_flag,
    sum({_money('discount_amount')}) AS discount_sum
  FROM cur GROUP BY name),
ret AS (
  SELECT order_name, sum(total_returns) AS return_amount, count(*) AS n_returns
  FROM (SELECT DISTINCT return_id, order_name, total_returns FROM order_returns)
  GROUP BY order_name),
ob AS (
  SELECT o.order_name, {_email_key('o.email')} AS email_key,
    {_lead_date('o.paid_at')} AS order_date, {_money('o.total')} AS total,
    o.product_count, o.sample_count, o.package_protection_flag,
    coalesce(o.discount_sum, 0) AS discount_amount,
    CASE WHEN o.discount_code <> '' THEN o.discount_code END AS discount_code,
    o.shipping_province AS state, coalesce(ret.return_amount, 0) AS return_amount
  FROM o LEFT JOIN ret USING (order_name)),
dc AS (
  SELECT row_number() OVER (ORDER BY email_key) AS customer_id, email_key AS email,
    min(order_date) AS first_order_date, count(*) AS num_orders,
    sum(total) AS lifetime_revenue, sum(return_amount) AS lifetime_returns,
    sum(CASE WHEN total IS NOT NULL AND return_amount IS NOT NULL THEN total + return_amount END)
      AS net_lifetime_revenue
  FROM ob WHERE email_key IS NOT NULL GROUP BY email_key),
fact AS (
  SELECT ob.order_name AS order_id, dc.customer_id, ob.order_date AS order_date_key,
    ob.total AS order_revenue, CAST(ob.product_count AS BIGINT) AS product_count,
    CAST(ob.sample_count AS BIGINT) AS sample_count, ob.package_protection_flag,
    ob.discount_amount > 0 AS discount_flag, ob.discount_code,
    CAST(ob.discount_amount AS DECIMAL(18,2)) AS discount_amount,
    ob.return_amount < 0 AS return_flag, CAST(ob.return_amount AS DECIMAL(18,2)) AS return_amount,
    ob.state,
    CASE WHEN dc.customer_id IS NOT NULL AND ob.order_date IS NOT NULL
      THEN date_trunc('month', dc.first_order_date) END AS cohort_month
  FROM ob LEFT JOIN dc ON ob.email_key = dc.email),
fc AS (
  SELECT *, CAST(12 * (year(order_date_key) - year(cohort_month))
      + month(order_date_key) - month(cohort_month) AS INTEGER) AS cohort_index
  FROM fact),
dd AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM (SELECT min(order_date_key) AS lo, max(order_date_key) AS hi FROM fact) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL),
prod AS (
  SELECT row_number() OVER (ORDER BY raw_product_name) AS product_id, raw_product_name,
    {_CATEGORY} AS product_category
  FROM (SELECT DISTINCT lineitem_name AS raw_product_name FROM cur) n
  WHERE raw_product_name IS NOT NULL AND raw_product_name <> '' AND NOT ({_JUNK})
    AND NOT regexp_matches(raw_product_name, '^[0-9]+\\.?[0-9]*$') AND raw_product_name <> 'Low')
"""


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


ORDER_BASE_SQL = _with(f"""
SELECT order_name, {_email_key('email')} AS email_key, {_lead_date('paid_at')} AS order_date,
  {_ts('created_at')} AS created_utc, {_money('subtotal')} AS subtotal, {_money('total')} AS total,
  CASE WHEN discount_code <> '' THEN discount_code END AS discount_code,
  {_money('discount_amount')} AS discount_amount, lower(accepts_marketing) AS accepts_marketing,
  shipping_province AS state, n_lines
FROM o""")

ORDER_UPSERT_SQL = _with("""
SELECT o.order_name, latest.latest_file, latest.n_exports, o.n_lines, o.financial_status,
  o.refunded_amount
FROM o JOIN latest ON o.order_name = latest.name""")

EXPORT_INGEST_SQL = _with(f"""
SELECT line_uid, source_file, name AS order_name,
  CAST(row_number() OVER (PARTITION BY name ORDER BY line_uid) AS INTEGER) AS line_pos,
  row_number() OVER (PARTITION BY name ORDER BY line_uid) = 1 AS is_first,
  lineitem_name, lineitem_sku, vendor, {_int('lineitem_quantity')} AS quantity,
  {_money('lineitem_price')} AS price
FROM cur""")

EXPORT_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT line_uid, '{f}' AS field, {f} AS raw_value FROM order_lines "
    f"WHERE {f} IS NOT NULL AND trim({f}) <> '' AND ({parse}) IS NULL"
    for f, parse in [
        ("lineitem_quantity", _int("lineitem_quantity")),
        ("lineitem_price", _money("lineitem_price")),
        ("subtotal", _money("subtotal")),
        ("total", _money("total")),
        ("discount_amount", _money("discount_amount")),
        ("created_at", _ts("created_at")),
        ("paid_at", _ts("paid_at")),
    ]
)

RETURNS_BY_ORDER_SQL = _with("SELECT order_name, CAST(return_amount AS DECIMAL(18,2)) AS return_amount, "
                             "n_returns FROM ret")

RETURNS_ORPHANS_SQL = """
SELECT DISTINCT return_id, order_name, return_date, total_returns FROM order_returns
WHERE order_name NOT IN (SELECT name FROM order_lines)"""

CUSTOMER_PSEUDONYMS_SQL = _with(f"""
SELECT DISTINCT {_email_key('email')} AS email_key, substr(sha256({_email_key('email')}), 1, 8) AS customer_hash
FROM o WHERE {_email_key('email')} IS NOT NULL""")

CUSTOMER_EMAIL_VARIANTS_SQL = _with(f"""
SELECT email_key, count(DISTINCT email) AS n_variants, count(*) AS n_orders
FROM (SELECT {_email_key('email')} AS email_key, email FROM o) t
WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(DISTINCT email) >= 2""")

FACT_ORDERS_SQL = _with("""
SELECT order_id, customer_id, order_date_key, order_revenue, product_count, sample_count,
  package_protection_flag, discount_flag, discount_code, discount_amount, return_flag,
  return_amount, state FROM fact""")

DIM_CUSTOMERS_SQL = _with(f"""
SELECT customer_id, email, first_order_date, CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month,
  num_orders > 1 AS repeat_customer, num_orders,
  CAST(lifetime_revenue AS DECIMAL(18,2)) AS lifetime_revenue,
  CAST(lifetime_returns AS DECIMAL(18,2)) AS lifetime_returns,
  CAST(net_lifetime_revenue AS DECIMAL(18,2)) AS net_lifetime_revenue,
  {_money_avg('lifetime_revenue', 'num_orders')} AS avg_order_revenue
FROM dc""")

DIM_DATE_SQL = _with("""
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
  rpad(monthname(date_key), 9, ' ') AS month_name, CAST(quarter(date_key) AS INTEGER) AS quarter,
  CAST(day(date_key) AS INTEGER) AS day, CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
  rpad(dayname(date_key), 9, ' ') AS day_name
FROM dd""")

_DIVISION = """CASE
  WHEN state IN ('CT','ME','MA','NH','RI','VT') THEN 'New England'
  WHEN state IN ('NJ','NY','PA') THEN 'Mid-Atlantic'
  WHEN state IN ('IL','IN','MI','OH','WI') THEN 'East North Central'
  WHEN state IN ('IA','KS','MN','MO','NE','ND','SD') THEN 'West North Central'
  WHEN state IN ('DE','FL','GA','MD','NC','SC','VA','WV','DC') THEN 'South Atlantic'
  WHEN state IN ('AL','KY','MS','TN') THEN 'East South Central'
  WHEN state IN ('AR','LA','OK','TX') THEN 'West South Central'
  WHEN state IN ('AZ','CO','ID','MT','NV','NM','UT','WY') THEN 'Mountain'
  WHEN state IN ('AK','CA','HI','OR','WA') THEN 'Pacific'
  ELSE 'Other' END"""

DIM_LOCATION_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY state) AS location_id, state, {_DIVISION} AS division,
  CASE
    WHEN {_DIVISION} IN ('New England', 'Mid-Atlantic') THEN 'Northeast'
    WHEN {_DIVISION} IN ('East North Central', 'West North Central') THEN 'Midwest'
    WHEN {_DIVISION} IN ('South Atlantic', 'East South Central', 'West South Central') THEN 'South'
    WHEN {_DIVISION} IN ('Mountain', 'Pacific') THEN 'West'
    ELSE 'Other' END AS region,
  CASE WHEN state IN ('CA','TX','NY','FL') THEN 'Tier 1'
    WHEN state IN ('IL','PA','OH','GA','NJ','WA','NC','VA','MA','MI','MD','CO','AZ','TN','IN','MN',
                   'WI','MO','OR','SC','AL','LA','KY','CT','UT','OK','NV') THEN 'Tier 2'
    ELSE 'Tier 3' END AS market_tier
FROM (SELECT DISTINCT state FROM fact WHERE state IS NOT NULL AND state <> '') s""")

LOCATION_SHIPPING_ZONES_SQL = _with("""
SELECT state, CASE
  WHEN state IN ('CA','OR','WA','NV','AZ','UT','ID','MT','WY','CO','NM','AK','HI') THEN 'Pacific/Mountain'
  WHEN state IN ('TX','OK','AR','LA','MS','AL','TN','KY') THEN 'South Central'
  WHEN state IN ('FL','GA','SC','NC','VA','WV','MD','DE','DC') THEN 'Southeast'
  WHEN state IN ('NY','NJ','PA','CT','RI','MA','VT','NH','ME') THEN 'Northeast Corridor'
  WHEN state IN ('OH','IN','IL','MI','WI','MN','IA','MO','ND','SD','NE','KS') THEN 'Midwest'
  ELSE 'Other' END AS shipping_zone
FROM (SELECT DISTINCT state FROM fact WHERE state IS NOT NULL AND state <> '') s""")

DIM_PRODUCTS_SQL = _with("SELECT product_id, raw_product_name, product_category FROM prod")

ORDER_PRODUCTS_SQL = _with(f"""
SELECT cur.line_uid, cur.name AS order_id, prod.product_id, prod.raw_product_name,
  prod.product_category, {_money('cur.lineitem_price')} AS lineitem_price,
  {_int('cur.lineitem_quantity')} AS lineitem_quantity,
  CAST({_money('cur.lineitem_price')} * {_int('cur.lineitem_quantity')} AS DECIMAL(28,2)) AS lineitem_revenue
FROM cur JOIN prod ON cur.lineitem_name = prod.raw_product_name
WHERE NOT prod.product_category ILIKE '%package protection%'""")

JUNK_LINE_NAMES_SQL = _with(f"""
SELECT lineitem_name, count(*) AS n_lines, CAST(sum({_int('lineitem_quantity')}) AS BIGINT) AS quantity
FROM cur
WHERE lineitem_name IS NULL OR lineitem_name NOT IN (SELECT raw_product_name FROM prod)
GROUP BY lineitem_name""")

ORDERS_COHORT_SQL = _with("""
, g AS (
  SELECT order_id, customer_id, order_date_key,
    min(order_date_key) OVER (PARTITION BY customer_id) AS first
  FROM fact)
SELECT order_id, customer_id, order_date_key,
  CAST(date_trunc('month', order_date_key) AS DATE) AS order_month,
  CASE WHEN order_date_key IS NOT NULL THEN CAST(date_trunc('month', first) AS DATE) END AS cohort_month,
  CAST(12 * (year(order_date_key) - year(first)) + month(order_date_key) - month(first)
    - CASE WHEN day(order_date_key) < day(first) THEN 1 ELSE 0 END AS INTEGER) AS cohort_index
FROM g""")

FACT_ORDERS_COHORT_SQL = _with("""
SELECT order_id, customer_id, order_date_key, order_revenue, product_count, sample_count,
  package_protection_flag, discount_flag, discount_code, discount_amount, return_flag,
  return_amount, state, CAST(cohort_month AS DATE) AS cohort_month, cohort_index,
  CAST(cohort_index % 12 AS INTEGER) AS cohort_index_mod12
FROM fc""")


def _retention_sql(index_expr: str) -> str:
    return _with(f"""
SELECT c.cohort_month, c.cohort_index, c.retained_customers, s.total_customers,
  {_rate('c.retained_customers', 's.total_customers')} AS retention_rate
FROM (
  SELECT CAST(cohort_month AS DATE) AS cohort_month, {index_expr} AS cohort_index,
    count(DISTINCT customer_id) AS retained_customers
  FROM fc WHERE cohort_month IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN (
  SELECT CAST(cohort_month AS DATE) AS cohort_month, count(DISTINCT customer_id) AS total_customers
  FROM fc WHERE cohort_month IS NOT NULL AND {index_expr} = 0 GROUP BY 1) s
ON c.cohort_month = s.cohort_month""")


COHORT_RETENTION_SQL = _retention_sql("cohort_index")
COHORT_RETENTION_MOD12_SQL = _retention_sql("CAST(cohort_index % 12 AS INTEGER)")

CUSTOMER_KPIS_SQL = _with(f"""
, d AS (
  SELECT customer_id, num_orders, num_orders > 1 AS repeat_customer,
    CAST(net_lifetime_revenue AS DECIMAL(18,2)) AS net, CAST(lifetime_returns AS DECIMAL(18,2)) AS ret
  FROM dc)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE repeat_customer) AS repeat_customers,
  {_money_avg('sum(net)', 'count(net)')} AS avg_lifetime_value,
  {_money_avg('sum(net)', 'sum(num_orders)')} AS avg_order_value,
  {_rate('count(*) FILTER (WHERE repeat_customer)', 'count(*)')} AS repeat_rate,
  {_money_avg('sum(num_orders)', 'count(*)')} AS avg_num_orders,
  CAST(sum(net) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(sum(num_orders), 0) AS BIGINT) AS total_orders,
  CAST(sum(ret) AS DECIMAL(18,2)) AS total_returns
FROM d""")


def _behaviour(prefix: str = "") -> dict[str, str]:
    return {
        "products": _money_avg("sum(product_count)", "count(product_count)"),
        "samples": _money_avg("sum(sample_count)", "count(sample_count)"),
        "discount": _rate("count(*) FILTER (WHERE discount_flag)", "count(*)"),
        "protection": _rate("count(*) FILTER (WHERE package_protection_flag)", "count(*)"),
        "returns": _rate("count(*) FILTER (WHERE return_flag)", "count(*)"),
        "revenue": _money_avg("sum(order_revenue)", "count(order_revenue)"),
    }


_B = _behaviour()

MONTHLY_REVENUE_SQL = _with(f"""
SELECT CAST(year(order_date_key) AS INTEGER) AS year, CAST(month(order_date_key) AS INTEGER) AS month,
  min(rpad(monthname(order_date_key), 9, ' ')) AS month_name, count(*) AS total_orders,
  {_money_avg('sum(order_revenue)', 'count(*)')} AS avg_order_value,
  CAST(sum(CASE WHEN order_revenue IS NOT NULL AND return_amount IS NOT NULL
      THEN order_revenue + return_amount END) AS DECIMAL(18,2)) AS net_revenue,
  {_B['products']} AS avg_products_per_order, {_B['samples']} AS avg_samples_per_order,
  {_B['discount']} AS discount_usage_rate, {_B['protection']} AS package_protection_rate
FROM fact WHERE order_date_key IS NOT NULL GROUP BY 1, 2""")

ORDER_BEHAVIOR_METRICS_SQL = _with(f"""
SELECT {_B['products']} AS avg_products_per_order, {_B['samples']} AS avg_samples_per_order,
  {_B['discount']} AS discount_usage_rate, {_B['protection']} AS package_protection_rate,
  {_B['returns']} AS returns_rate, {_B['revenue']} AS avg_order_revenue
FROM fact""")

GEOGRAPHIC_PERFORMANCE_SQL = _with(f"""
SELECT state, count(DISTINCT customer_id) AS total_customers, count(*) AS num_orders,
  {_B['products']} AS avg_products_per_order, {_B['samples']} AS avg_samples_per_order,
  {_B['revenue']} AS avg_order_revenue, {_B['discount']} AS discount_usage_rate,
  {_B['protection']} AS package_protection_rate, {_B['returns']} AS returns_rate
FROM fact WHERE state IS NOT NULL AND state <> '' GROUP BY state""")

DISCOUNT_CODE_USAGE_SQL = _with("""
SELECT lower(trim(discount_code)) AS code_key, count(*) AS orders,
  count(DISTINCT customer_id) AS customers, CAST(sum(order_revenue) AS DECIMAL(18,2)) AS revenue,
  CAST(sum(discount_amount) AS DECIMAL(18,2)) AS discount_amount
FROM fact WHERE discount_code IS NOT NULL GROUP BY 1""")

INVENTORY_HEALTH_SQL = _with(f"""
, inv AS (
  SELECT product_title, {_int('inventory_units_sold')} AS sold, {_int('starting_inventory_units')} AS start
  FROM inventory_snapshot)
SELECT prod.product_category, CAST(sum(sold) AS BIGINT) AS total_units_sold,
  CAST(sum(start) AS BIGINT) AS total_starting_inventory,
  {_round_div('sum(sold) * 1000', 'sum(start)', 1, precision=10)} AS sell_through_pct
FROM inv JOIN prod ON inv.product_title = prod.raw_product_name
WHERE inv.start > 0 AND prod.product_category NOT IN ('Other', 'Sample', 'Gift Card', 'Package Protection')
GROUP BY prod.product_category""")

GRAIN_CHECK_SQL = _with("""
SELECT count(*) AS total_rows, count(DISTINCT order_id) AS distinct_orders,
  count(*) - count(DISTINCT order_id) AS extra_rows FROM fact""")

ORDERS_WITHOUT_CUSTOMER_SQL = _with("SELECT count(*) AS orders FROM fact WHERE customer_id IS NULL")

ORDERS_OUTSIDE_CALENDAR_SQL = _with("""
SELECT count(*) AS orders FROM fact
WHERE order_date_key IS NULL OR order_date_key NOT IN (SELECT date_key FROM dd)""")

DUPLICATE_CUSTOMER_KEYS_SQL = _with(
    "SELECT customer_id, count(*) AS n_rows FROM dc GROUP BY customer_id HAVING count(*) > 1")

DUPLICATE_DATE_KEYS_SQL = _with(
    "SELECT date_key, count(*) AS n_rows FROM dd GROUP BY date_key HAVING count(*) > 1")

ORPHAN_CUSTOMER_KEYS_SQL = _with("""
SELECT count(*) AS orders FROM fact
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dc)""")

REVENUE_RECONCILIATION_SQL = _with(f"""
SELECT CAST(f AS DECIMAL(18,2)) AS fact_revenue, CAST(r AS DECIMAL(18,2)) AS raw_revenue,
  CAST(r - f AS DECIMAL(18,2)) AS difference
FROM (SELECT coalesce((SELECT sum(order_revenue) FROM fact), 0) AS f,
             coalesce((SELECT sum({_money('total')}) FROM order_lines), 0) AS r) t""")

DUPLICATE_FACT_ORDERS_SQL = _with(
    "SELECT order_id, count(*) AS n_rows FROM fact GROUP BY order_id HAVING count(*) > 1")

CUSTOMER_LTV_BY_COHORT_SQL = _with(f"""
, cells AS (
  SELECT CAST(cohort_month AS DATE) AS cohort_month, cohort_index,
    count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
    CAST(sum(order_revenue) AS DECIMAL(18,2)) AS revenue,
    CAST(sum(order_revenue + return_amount) AS DECIMAL(18,2)) AS net_revenue
  FROM fc WHERE cohort_month IS NOT NULL GROUP BY 1, 2),
sizes AS (
  SELECT CAST(date_trunc('month', first_order_date) AS DATE) AS cohort_month, count(*) AS cohort_size
  FROM dc WHERE first_order_date IS NOT NULL GROUP BY 1),
run AS (
  SELECT cells.*, sizes.cohort_size,
    sum(revenue) OVER w AS cum_revenue, sum(net_revenue) OVER w AS cum_net
  FROM cells LEFT JOIN sizes USING (cohort_month)
  WINDOW w AS (PARTITION BY cohort_month ORDER BY cohort_index
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT cohort_month, cohort_index, cohort_size, active_customers, orders, revenue, net_revenue,
  CAST(cum_revenue AS DECIMAL(18,2)) AS cumulative_revenue,
  CAST(cum_net AS DECIMAL(18,2)) AS cumulative_net_revenue,
  {_money_avg('cum_net', 'cohort_size')} AS cumulative_ltv
FROM run""")

DISCOUNT_RECONCILIATION_SQL = _with(f"""
, usage AS (
  SELECT lower(trim(discount_code)) AS code_key, count(*) AS orders,
    count(DISTINCT customer_id) AS customers, sum(order_revenue) AS revenue,
    sum(discount_amount) AS discount_amount
  FROM fact WHERE discount_code IS NOT NULL GROUP BY 1),
rep AS (
  SELECT lower(trim(discount_name)) AS code_key, count(*) AS n_rows,
    sum(discounted_orders) AS orders, -sum(applied_discounts) AS discount_amount,
    sum(total_sales) AS total_sales
  FROM ({DISCOUNT_CODE_SALES_LOAD_SQL}) GROUP BY 1)
SELECT coalesce(u.code_key, r.code_key) AS code_key,
  CASE WHEN u.code_key IS NULL THEN 'report_only' WHEN r.code_key IS NULL THEN 'export_only'
    ELSE 'both' END AS match_status,
  CAST(coalesce(u.orders, 0) AS BIGINT) AS export_orders,
  CAST(coalesce(u.customers, 0) AS BIGINT) AS export_customers,
  CAST(coalesce(u.revenue, 0) AS DECIMAL(18,2)) AS export_revenue,
  CAST(coalesce(u.discount_amount, 0) AS DECIMAL(18,2)) AS export_discount_amount,
  CAST(coalesce(r.n_rows, 0) AS BIGINT) AS report_rows,
  CAST(coalesce(r.orders, 0) AS BIGINT) AS report_orders,
  CAST(coalesce(r.discount_amount, 0) AS DECIMAL(18,2)) AS report_discount_amount,
  CAST(coalesce(r.total_sales, 0) AS DECIMAL(18,2)) AS report_total_sales,
  CAST(coalesce(u.orders, 0) - coalesce(r.orders, 0) AS BIGINT) AS orders_diff,
  CAST(coalesce(u.discount_amount, 0) - coalesce(r.discount_amount, 0) AS DECIMAL(18,2))
    AS discount_diff
FROM usage u FULL OUTER JOIN rep r ON u.code_key = r.code_key""")

FUNNEL_CONVERSION_SQL = _with(f"""
, per_month AS (
  SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS m, count(*) AS orders
  FROM fact WHERE order_date_key IS NOT NULL GROUP BY 1),
f AS (
  SELECT fl.month, CAST(fl.sessions AS BIGINT) AS sessions,
    CAST(fl.sessions_cart_additions AS BIGINT) AS sessions_cart_additions,
    CAST(fl.sessions_reached_checkout AS BIGINT) AS sessions_reached_checkout,
    CAST(fl.sessions_completed_checkout AS BIGINT) AS sessions_completed_checkout,
    fl.conversion_rate, coalesce(pm.orders, 0) AS export_orders
  FROM ({CONVERSION_FUNNEL_LOAD_SQL}) fl
  LEFT JOIN per_month pm ON pm.m = CAST(date_trunc('month', fl.month) AS DATE))
SELECT month, CAST(sessions AS INTEGER) AS sessions,
  CAST(sessions_cart_additions AS INTEGER) AS sessions_cart_additions,
  CAST(sessions_reached_checkout AS INTEGER) AS sessions_reached_checkout,
  CAST(sessions_completed_checkout AS INTEGER) AS sessions_completed_checkout,
  {_rate('sessions_cart_additions', 'sessions', 4)} AS cart_rate,
  {_rate('sessions_reached_checkout', 'sessions_cart_additions', 4)} AS checkout_rate,
  {_rate('sessions_completed_checkout', 'sessions_reached_checkout', 4)} AS completion_rate,
  {_rate('sessions_completed_checkout', 'sessions', 8)} AS conversion_rate,
  conversion_rate AS reported_conversion_rate,
  CAST({_rate('sessions_completed_checkout', 'sessions', 8)} - conversion_rate AS DECIMAL(12,8))
    AS conversion_rate_diff,
  CAST(export_orders AS BIGINT) AS export_orders,
  {_rate('export_orders', 'sessions_completed_checkout', 3)} AS orders_per_completed_checkout
FROM f""")
