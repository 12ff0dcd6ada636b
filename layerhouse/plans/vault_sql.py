"""DuckDB statements of what the vault jobs return (run year 2021, last year 2023).

Satellites depend on the order of the yearly runs; the tests follow them in
plain Python over the rows of ``stage_sql``.
"""

from __future__ import annotations

from layerhouse.plans.typed_sql import TYPED_PAYMENT, strip

YEAR = 2021
FIRST = 2018
LAST = 2023


def _text(x: str) -> str:
    """A value's text inside a hash: trimmed, NULL or empty as '^^'."""
    return f"coalesce(nullif({strip(x)}, ''), '^^')"


def _key(x: str) -> str:
    return f"nullif({strip(f'CAST({x} AS VARCHAR)')}, '')"


def stage_sql(first: int, last: int) -> str:
    """The hashed stage of pay_date years ``first..last``."""
    return f"""(
SELECT *,
  CASE WHEN user_key IS NOT NULL THEN md5(user_key) END AS user_pk,
  CASE WHEN billing_period_key IS NOT NULL THEN md5(billing_period_key) END AS billing_period_pk,
  CASE WHEN pay_doc_type_key IS NOT NULL THEN md5(pay_doc_type_key) END AS pay_doc_type_pk,
  CASE WHEN account_key IS NOT NULL THEN md5(account_key) END AS account_pk,
  CASE WHEN user_key IS NOT NULL AND account_key IS NOT NULL AND billing_period_key IS NOT NULL
        AND pay_doc_type_key IS NOT NULL
       THEN md5(user_key || '||' || account_key || '||' || billing_period_key || '||' || pay_doc_type_key)
  END AS pay_pk,
  md5({_text('phone')}) AS user_hashdiff,
  md5({_text('CAST(pay_doc_num AS VARCHAR)')} || '||' ||
      coalesce(strftime(pay_date, '%Y-%m-%d %H:%M:%S'), '^^') || '||' ||
      {_text('CAST("sum" AS VARCHAR)')}) AS pay_hashdiff,
  pay_date AS effective_date,
  make_timestamp(year, 1, 1, 0, 0, 0) AS load_date,
  'stg_payment' AS record_source
FROM (
  SELECT *, CAST(year(pay_date) AS INTEGER) AS year,
    {_key('user_id')} AS user_key, {_key('billing_period')} AS billing_period_key,
    {_key('pay_doc_type')} AS pay_doc_type_key, {_key('account')} AS account_key
  FROM {TYPED_PAYMENT} tp
  WHERE year(pay_date) BETWEEN {first} AND {last}
) k
)"""


def hub_sql(pk: str, key: str, last: int) -> str:
    return f"""
SELECT {pk}, {key}, min(load_date) AS load_date, min(record_source) AS record_source
FROM {stage_sql(FIRST, last)} st WHERE {key} IS NOT NULL GROUP BY {pk}, {key}
"""


VAULT_HASHED_STAGE_YEAR_SQL = f"""
SELECT user_id, pay_doc_type, pay_doc_num, account, phone, billing_period, pay_date, "sum",
  user_key, user_pk, billing_period_key, billing_period_pk, pay_doc_type_key, pay_doc_type_pk,
  account_key, account_pk, pay_pk, user_hashdiff, pay_hashdiff, effective_date, load_date,
  record_source, year
FROM {stage_sql(YEAR, YEAR)} st
"""

HUB_USER_SQL = hub_sql("user_pk", "user_key", LAST)
HUB_BILLING_SQL = hub_sql("billing_period_pk", "billing_period_key", LAST)
HUB_PAYDOCTYPE_SQL = hub_sql("pay_doc_type_pk", "pay_doc_type_key", LAST)
HUB_ACCOUNT_SQL = hub_sql("account_pk", "account_key", LAST)

LINK_PAYMENT_SQL = f"""
SELECT pay_pk, user_pk, account_pk, billing_period_pk, pay_doc_type_pk,
  min(load_date) AS load_date, min(record_source) AS record_source
FROM {stage_sql(FIRST, LAST)} st WHERE pay_pk IS NOT NULL
GROUP BY pay_pk, user_pk, account_pk, billing_period_pk, pay_doc_type_pk
"""

REFRESH_ODS_PAYMENT_YEAR_SQL = f"""
SELECT *, {YEAR} AS year FROM {TYPED_PAYMENT} t WHERE year(pay_date) = {YEAR}
"""

VAULT_HASH_COLLISIONS_SQL = f"""
WITH st AS {stage_sql(FIRST, LAST)},
k AS (
  SELECT 'user' AS entity, user_pk AS pk, user_key AS bk FROM st WHERE user_key IS NOT NULL
  UNION ALL SELECT 'billing_period', billing_period_pk, billing_period_key FROM st WHERE billing_period_key IS NOT NULL
  UNION ALL SELECT 'pay_doc_type', pay_doc_type_pk, pay_doc_type_key FROM st WHERE pay_doc_type_key IS NOT NULL
  UNION ALL SELECT 'account', account_pk, account_key FROM st WHERE account_key IS NOT NULL
  UNION ALL SELECT 'payment', pay_pk,
    user_key || chr(0) || account_key || chr(0) || billing_period_key || chr(0) || pay_doc_type_key
    FROM st WHERE pay_pk IS NOT NULL
)
SELECT entity, pk, count(DISTINCT bk) AS keys FROM k GROUP BY entity, pk HAVING count(DISTINCT bk) > 1
"""
