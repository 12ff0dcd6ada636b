"""DuckDB statements of what the lake jobs return (year 2021, last year 2023)."""

from __future__ import annotations

from layerhouse.plans.typed_sql import TYPED_BILLING, TYPED_ISSUE, TYPED_PAYMENT, TYPED_TRAFFIC

YEAR = 2021
LAST_YEAR = 2023

ODS_BILLING_YEAR_SQL = f"""
SELECT *, {YEAR} AS year FROM {TYPED_BILLING} t WHERE year(created_at) = {YEAR}
"""

ODS_ISSUE_YEAR_SQL = f"""
SELECT *, {YEAR} AS year FROM {TYPED_ISSUE} t WHERE year(end_time) = {YEAR}
"""

ODS_PAYMENT_YEAR_SQL = f"""
SELECT *, {YEAR} AS year FROM {TYPED_PAYMENT} t WHERE year(pay_date) = {YEAR}
"""

ODS_TRAFFIC_YEAR_SQL = f"""
SELECT *, {YEAR} AS year FROM {TYPED_TRAFFIC} t WHERE year(event_ts) = {YEAR}
"""

_MART = """
SELECT user_id, max(bytes_received) AS max_bytes_received,
       min(bytes_received) AS min_bytes_received,
       CAST(avg(bytes_received) AS FLOAT) AS avg_bytes_received,
       CAST(year(event_ts) AS INTEGER) AS event_year, CAST(year(event_ts) AS INTEGER) AS year
FROM {typed} t WHERE year(event_ts) BETWEEN {first} AND {last}
GROUP BY user_id, year(event_ts)
"""

DM_TRAFFIC_YEAR_SQL = _MART.format(typed=TYPED_TRAFFIC, first=YEAR, last=YEAR)
LAKE_LOAD_YEAR_SQL = DM_TRAFFIC_YEAR_SQL
LAKE_BACKFILL_SQL = _MART.format(typed=TYPED_TRAFFIC, first=2012, last=LAST_YEAR)

ODS_PARTITION_REPLACE_SQL = f"""
SELECT *, CAST(year(event_ts) AS INTEGER) AS year FROM {TYPED_TRAFFIC} t
WHERE year(event_ts) IN (2019, 2020)
"""

_FEEDS = (("billing", TYPED_BILLING, "created_at"), ("issue", TYPED_ISSUE, "end_time"), ("payment", TYPED_PAYMENT, "pay_date"), ("traffic", TYPED_TRAFFIC, "event_ts"))

LAKE_PARTITION_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT 'ods_{feed}' AS table_name, y AS year, count(*) AS rows
FROM (SELECT CAST(year({time}) AS INTEGER) AS y FROM {typed} t) q WHERE y BETWEEN 2012 AND {LAST_YEAR} GROUP BY y
UNION ALL SELECT 'ods_{feed}', NULL, count(*) FROM {typed} t WHERE year({time}) IS NULL OR year({time}) NOT BETWEEN 2012 AND {LAST_YEAR}"""
    for feed, typed, time in _FEEDS
) + f" UNION ALL SELECT 'dm_traffic', year, count(*) FROM ({LAKE_BACKFILL_SQL}) m GROUP BY year"
