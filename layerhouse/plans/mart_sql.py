"""DuckDB statements of what the mart and layer jobs return (year 2021)."""

from __future__ import annotations

from layerhouse.plans.vault_sql import FIRST, LAST, YEAR, stage_sql


def _payments(first: int, last: int) -> str:
    return f"""(SELECT DISTINCT user_key, account_key, billing_period_key, pay_doc_type_key,
    pay_doc_num, pay_date, "sum"
  FROM {stage_sql(first, last)} st WHERE pay_pk IS NOT NULL)"""


MART_STAGE_YEAR_SQL = f"SELECT * FROM {_payments(YEAR, YEAR)} p"

MART_DIMENSIONS_SQL = f"""
WITH p AS {_payments(FIRST, LAST)}
SELECT 'billing_period' AS dimension, billing_period_key AS key_value, md5(billing_period_key) AS dim_pk,
  CAST(min(year(pay_date)) AS INTEGER) AS first_year FROM p GROUP BY billing_period_key
UNION ALL
SELECT 'pay_doc_type', pay_doc_type_key, md5(pay_doc_type_key), CAST(min(year(pay_date)) AS INTEGER)
FROM p GROUP BY pay_doc_type_key
"""

MART_FACT_YEAR_SQL = f"""
SELECT md5(billing_period_key) AS billing_period_pk, md5(pay_doc_type_key) AS pay_doc_type_pk,
  CAST(billing_period_key AS INTEGER) AS billing_period, pay_doc_type_key AS pay_doc_type,
  count(*) AS payment_count, sum("sum") AS payment_total, {YEAR} AS year
FROM {_payments(YEAR, YEAR)} p GROUP BY billing_period_key, pay_doc_type_key
"""

WAREHOUSE_LOAD_YEAR_SQL = MART_FACT_YEAR_SQL

PAYMENT_FACT_ROLLUP_SQL = f"""
SELECT CASE GROUPING(y, pay_doc_type_key) WHEN 0 THEN 'type' WHEN 1 THEN 'year' ELSE 'all' END AS level,
  CAST(y AS INTEGER) AS year, pay_doc_type_key AS pay_doc_type,
  count(*) AS payment_count, sum("sum") AS payment_total
FROM (SELECT *, year(pay_date) AS y FROM {_payments(FIRST, LAST)} p) q
GROUP BY ROLLUP (y, pay_doc_type_key)
"""

LAYER_STEP_PLAN_SQL = """
SELECT type_name AS layer,
  CAST(CASE type_name WHEN 'ods' THEN 1 WHEN 'hub' THEN 2 WHEN 'link' THEN 3 WHEN 'satellite' THEN 4
    WHEN 'dmtmp' THEN 5 WHEN 'dmdim' THEN 6 WHEN 'dmfct' THEN 7 END AS INTEGER) AS layer_order,
  tbl_id, tbl_name,
  CAST(rank() OVER (PARTITION BY type_name ORDER BY tbl_id) AS INTEGER) AS step,
  CASE WHEN tbl_fill_query IS NULL THEN 'fail' WHEN tbl_del_query IS NOT NULL THEN 'clear_fill'
    ELSE 'fill' END AS action,
  type_name IN ('ods', 'satellite', 'dmtmp', 'dmfct') AS dated
FROM f_meta_tables JOIN f_meta_type ON tbl_type_id = type_id
"""
