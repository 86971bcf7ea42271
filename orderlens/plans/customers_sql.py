"""Reference SQL (DuckDB dialect) for the customer-level jobs: RFM, the
zero-spend cohort, product families, the modelling table, its split and the
evaluation metrics of the stand-in scores.

Like `warehouse_sql`, these restate each result directly from the raw
tables (registered as views under their names) for the test suite.
"""

from __future__ import annotations

from orderlens.plans.warehouse_sql import WAREHOUSE_CTES, _email_key, _int, _money, _ts

_FIELD = ("CASE c.field WHEN 'name' THEN l.lineitem_name WHEN 'sku' THEN l.lineitem_sku "
          "WHEN 'vendor' THEN l.vendor END")
_HOLDS = (f"list_bool_and([list_bool_or([contains(upper(coalesce({_FIELD}, '')), upper(s)) "
          f"FOR s IN c.contains]) FOR c IN r.conditions])")

CUSTOMER_CTES = WAREHOUSE_CTES + f""",
bo AS (
  SELECT order_name, {_email_key('email')} AS email_key, {_ts('created_at')} AS created_utc,
    {_money('subtotal')} AS subtotal, {_money('total')} AS total,
    CASE WHEN discount_code <> '' THEN discount_code END AS discount_code,
    lower(accepts_marketing) AS accepts_marketing, shipping_province AS state
  FROM o),
base AS (SELECT * FROM bo WHERE email_key IS NOT NULL AND created_utc IS NOT NULL),
rfm AS (
  SELECT email_key AS email, max(created_utc) AS last_order, min(created_utc) AS first_order,
    CAST(floor(date_diff('microsecond', max(created_utc), (SELECT max(created_utc) FROM base))
      / 86400000000.0) AS INTEGER) AS recency,
    count(DISTINCT order_name) AS frequency,
    CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS monetary
  FROM base GROUP BY email_key),
zero AS (SELECT * FROM rfm WHERE monetary = 0),
paying AS (SELECT * FROM rfm WHERE monetary <> 0),
fam AS (
  SELECT l.line_uid, l.name AS order_name, l.lineitem_quantity,
    EXISTS (SELECT 1 FROM family_rules r WHERE r.rule_kind = 'exclude' AND {_HOLDS}) AS excluded,
    coalesce(
      (SELECT r.family FROM family_rules r WHERE r.rule_kind = 'family' AND {_HOLDS}
       ORDER BY r.priority, r.rule_id LIMIT 1),
      (SELECT max(family) FROM family_rules WHERE rule_kind = 'fallback')) AS fam
  FROM cur l),
pfl AS (
  SELECT line_uid, order_name, excluded, CASE WHEN NOT excluded THEN fam END AS family,
    lineitem_quantity FROM fam),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY created_utc, order_name) AS k,
    count(*) OVER (PARTITION BY email_key) AS n_orders
  FROM base),
basket AS (
  SELECT order_name, count(DISTINCT family) AS n_distinct_products,
    sum(coalesce({_int('lineitem_quantity')}, 0)) AS basket_size,
    max(CASE WHEN family = 'Product A' THEN 1 ELSE 0 END) AS has_product_a,
    max(CASE WHEN family = 'Product B' THEN 1 ELSE 0 END) AS has_product_b,
    max(CASE WHEN family = 'Product C' THEN 1 ELSE 0 END) AS has_product_c,
    max(CASE WHEN family = 'Product D' THEN 1 ELSE 0 END) AS has_product_d,
    max(CASE WHEN family = 'Product E' THEN 1 ELSE 0 END) AS has_product_e
  FROM pfl WHERE NOT excluded GROUP BY order_name),
firsts AS (
  SELECT email_key AS email, order_name, created_utc, subtotal, total, discount_code,
    accepts_marketing, state, CASE WHEN n_orders >= 2 THEN 1 ELSE 0 END AS repeat
  FROM ranked WHERE k = 1),
feat AS (
  SELECT f.email, CAST(coalesce(f.subtotal, 0) AS DOUBLE) AS first_order_value,
    CAST(coalesce(b.n_distinct_products, 0) AS INTEGER) AS n_distinct_products,
    CAST(coalesce(b.basket_size, 0) AS BIGINT) AS basket_size,
    CAST(f.discount_code IS NOT NULL AS INTEGER) AS discount_used,
    CAST(coalesce(f.accepts_marketing = 'yes', false) AS INTEGER) AS marketing_optin,
    CAST(coalesce(b.has_product_a, 0) AS INTEGER) AS has_product_a,
    CAST(coalesce(b.has_product_b, 0) AS INTEGER) AS has_product_b,
    CAST(coalesce(b.has_product_c, 0) AS INTEGER) AS has_product_c,
    CAST(coalesce(b.has_product_d, 0) AS INTEGER) AS has_product_d,
    CAST(coalesce(b.has_product_e, 0) AS INTEGER) AS has_product_e,
    CASE
      WHEN upper(trim(f.state)) IN ('CT','ME','MA','NH','RI','VT','NJ','NY','PA') THEN 'Northeast'
      WHEN upper(trim(f.state)) IN ('IL','IN','MI','OH','WI','IA','KS','MN','MO','NE','ND','SD') THEN 'Midwest'
      WHEN upper(trim(f.state)) IN ('DE','FL','GA','MD','NC','SC','VA','WV','DC','AL','KY','MS','TN',
                                    'AR','LA','OK','TX') THEN 'South'
      WHEN upper(trim(f.state)) IN ('AZ','CO','ID','MT','NV','NM','UT','WY','AK','CA','HI','OR','WA') THEN 'West'
      ELSE 'Other' END AS region,
    CASE WHEN month(f.created_utc) IN (12, 1, 2) THEN 'Winter'
      WHEN month(f.created_utc) IN (3, 4, 5) THEN 'Spring'
      WHEN month(f.created_utc) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
    f.repeat
  FROM firsts f LEFT JOIN basket b ON f.order_name = b.order_name
  WHERE f.total IS NULL OR f.total <> 0)
"""


def _with(select: str) -> str:
    return f"WITH {CUSTOMER_CTES}\n{select}"


CUSTOMER_RFM_SQL = _with("SELECT email, last_order, recency, frequency, monetary FROM rfm")

ZERO_DOLLAR_CUSTOMERS_SQL = _with("SELECT email, frequency, first_order, last_order FROM zero")

ZERO_DOLLAR_COHORT_PROFILE_SQL = _with("""
SELECT count(DISTINCT email_key) AS customers, count(*) AS orders, min(created_utc) AS first_order,
  max(created_utc) AS last_order, count(*) FILTER (WHERE discount_code IS NULL) AS orders_without_code
FROM base WHERE email_key IN (SELECT email FROM zero)""")

ZERO_COHORT_DISCOUNT_BUCKETS_SQL = _with("""
, c AS (SELECT lower(coalesce(discount_code, '(none)')) AS c FROM base
        WHERE email_key IN (SELECT email FROM zero))
SELECT bucket, count(*) AS orders FROM (
  SELECT CASE
    WHEN c LIKE '%influencer%' OR c LIKE '%ugc%' OR c LIKE '%content%' OR c LIKE '%collab%'
      OR c LIKE '%brand%' OR c LIKE '%social%' OR c LIKE '%amc%' OR c = 'pr'
      THEN 'influencer / UGC / brand collab'
    WHEN c LIKE '%affiliate%' THEN 'affiliate'
    WHEN c LIKE '%sample%' OR c LIKE '%free%' OR c LIKE '%giveaway%' OR c LIKE '%review%'
      THEN 'free sample / giveaway'
    WHEN c LIKE '%gift%' THEN 'gift'
    WHEN c LIKE '%wholesale%' OR c LIKE '%physician%' OR c LIKE '%owner%' OR c LIKE '%program%'
      THEN 'wholesale / physician / internal'
    ELSE '(no code / other)' END AS bucket
  FROM c) t
GROUP BY bucket""")

ZERO_COHORT_TOP_FAMILIES_SQL = _with("""
SELECT CAST(rank AS INTEGER) AS rank, family, n_lines FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, family) AS rank, family, count(*) AS n_lines
  FROM pfl
  WHERE NOT excluded AND order_name IN (
    SELECT order_name FROM base WHERE email_key IN (SELECT email FROM zero))
  GROUP BY family) t
WHERE rank <= 6""")

REPEAT_RATE_SUMMARY_SQL = _with("""
SELECT 'all' AS population, count(*) AS customers, count(*) FILTER (WHERE frequency >= 2) AS repeaters,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE frequency >= 2)) / count(*) END AS repeat_rate
FROM rfm
UNION ALL
SELECT 'paying', count(*), count(*) FILTER (WHERE frequency >= 2),
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE frequency >= 2)) / count(*) END
FROM paying""")

PAYING_CUSTOMER_RFM_SQL = _with("SELECT email, last_order, recency, frequency, monetary FROM paying")

RFM_FEATURES_SQL = _with("""
, raw AS (
  SELECT email,
    CASE WHEN monetary >= 0 THEN CAST(recency AS DOUBLE) END AS r,
    CASE WHEN monetary >= 0 THEN ln(1 + frequency) END AS f,
    CASE WHEN monetary >= 0 THEN ln(1 + CAST(monetary AS DOUBLE)) END AS m
  FROM paying),
st AS (
  SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
    avg(m) AS mm, stddev_pop(m) AS sm
  FROM raw WHERE r IS NOT NULL AND f IS NOT NULL AND m IS NOT NULL)
SELECT email,
  CASE WHEN r IS NULL THEN NULL WHEN sr > 0 THEN (r - mr) / sr ELSE 0.0 END AS recency_z,
  CASE WHEN f IS NULL THEN NULL WHEN sf > 0 THEN (f - mf) / sf ELSE 0.0 END AS log_frequency_z,
  CASE WHEN m IS NULL THEN NULL WHEN sm > 0 THEN (m - mm) / sm ELSE 0.0 END AS log_monetary_z
FROM raw, st""")

RFM_HISTOGRAMS_SQL = _with("""
, long AS (
  SELECT 'recency' AS series, CAST(recency AS DOUBLE) AS x FROM paying
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM paying
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM paying
  UNION ALL SELECT 'log_frequency', ln(1 + frequency) FROM paying
  UNION ALL SELECT 'log_monetary', CASE WHEN monetary > -1 THEN ln(1 + CAST(monetary AS DOUBLE)) END
    FROM paying),
b AS (SELECT series, min(x) AS lo, max(x) AS hi FROM long WHERE x IS NOT NULL GROUP BY series),
binned AS (
  SELECT long.series, b.lo, (b.hi - b.lo) / 40 AS w,
    CAST(CASE WHEN b.hi = b.lo THEN 1
      ELSE least(floor((long.x - b.lo) / ((b.hi - b.lo) / 40)) + 1, 40) END AS INTEGER) AS bin
  FROM long JOIN b USING (series) WHERE long.x IS NOT NULL)
SELECT series, bin, min(lo) + (bin - 1) * min(w) AS bin_start, count(*) AS customers
FROM binned GROUP BY series, bin""")

PRODUCT_FAMILY_LINES_SQL = _with("SELECT line_uid, order_name, excluded, family FROM pfl")

FIRST_ORDER_FEATURES_SQL = _with("SELECT * FROM feat")

MODELLING_POPULATION_COUNTS_SQL = _with("""
SELECT (SELECT count(*) FROM firsts) AS all_customers,
  (SELECT count(*) FROM firsts WHERE repeat = 1) AS all_repeaters,
  (SELECT count(*) FROM firsts WHERE total = 0) AS comp_customers,
  (SELECT count(*) FROM feat) AS base_customers,
  (SELECT count(*) FROM feat WHERE repeat = 1) AS base_repeaters,
  CASE WHEN (SELECT count(*) FROM feat) > 0
    THEN (SELECT count(*) FROM feat WHERE repeat = 1) / (SELECT count(*) FROM feat) END AS base_rate""")

MAJORITY_BASELINE_SQL = _with("""
SELECT CASE WHEN count(*) > 0 THEN 1 - (count(*) FILTER (WHERE repeat = 1)) / count(*) END AS accuracy
FROM feat""")

ROC_AUC_SQL = _with("""
, s AS (SELECT first_order_value AS score, repeat FROM feat),
c AS (
  SELECT count(*) FILTER (WHERE repeat = 1) AS p, count(*) FILTER (WHERE repeat <> 1) AS n FROM s),
pairs AS (
  SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS credit
  FROM s a JOIN s b ON a.repeat = 1 AND b.repeat <> 1)
SELECT CASE WHEN p > 0 AND n > 0 THEN credit / (p * n) END AS auc, p AS positives, n AS negatives
FROM c, pairs""")

_CURVE = """
, s AS (SELECT first_order_value AS score, repeat FROM feat),
t AS (SELECT DISTINCT score FROM s),
pts AS (
  SELECT t.score, count(*) FILTER (WHERE s.repeat = 1) AS tp, count(*) FILTER (WHERE s.repeat <> 1) AS fp,
    (SELECT count(*) FROM s WHERE repeat = 1 AND s.score = t.score) AS pos_here
  FROM t JOIN s ON s.score >= t.score GROUP BY t.score),
tot AS (SELECT count(*) FILTER (WHERE repeat = 1) AS p, count(*) FILTER (WHERE repeat <> 1) AS n,
               count(*) AS rows FROM s)"""

AVERAGE_PRECISION_SQL = _with(_CURVE + """
SELECT CASE WHEN max(tot.p) > 0 THEN sum(pos_here * (tp / (tp + fp))) / max(tot.p) END AS ap
FROM pts, tot""")

ROC_PR_CURVES_SQL = _with(_CURVE + """
SELECT score AS threshold, tp, fp,
  CASE WHEN p > 0 THEN tp / p END AS tpr, CASE WHEN n > 0 THEN fp / n END AS fpr,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN p > 0 THEN tp / p END AS recall, CASE WHEN rows > 0 THEN p / rows END AS base_rate
FROM pts, tot""")

CONFUSION_MATRIX_SQL = _with("""
SELECT a AS actual, q AS predicted,
  (SELECT count(*) FROM feat WHERE repeat = a AND discount_used = q) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, q)""")
