"""DuckDB statements of what the subscriber views return (years 2018..2023)."""

from __future__ import annotations

from layerhouse.plans.typed_sql import TYPED_BILLING, TYPED_ISSUE, TYPED_PAYMENT, TYPED_TRAFFIC

USER_YEAR_PROFILE_SQL = f"""
WITH u AS (
  SELECT user_id, year(created_at) AS y, 1 AS charges, "sum" AS billed, 0 AS payments, NULL AS paid,
    0 AS traffic_records, NULL::BIGINT AS bytes, 0 AS issues FROM {TYPED_BILLING} b
  UNION ALL SELECT user_id, year(pay_date), 0, NULL, 1, "sum", 0, NULL, 0 FROM {TYPED_PAYMENT} p
  UNION ALL SELECT user_id, year(event_ts), 0, NULL, 0, NULL, 1, bytes_received, 0 FROM {TYPED_TRAFFIC} t
  UNION ALL SELECT user_id, year(end_time), 0, NULL, 0, NULL, 0, NULL, 1 FROM {TYPED_ISSUE} i
)
SELECT user_id, CAST(y AS INTEGER) AS year, sum(charges) AS charges, sum(billed) AS billed_total,
  sum(payments) AS payments, sum(paid) AS paid_total, sum(traffic_records) AS traffic_records,
  CAST(sum(bytes) AS BIGINT) AS bytes_received_total, sum(issues) AS issues_closed
FROM u WHERE user_id IS NOT NULL AND y BETWEEN 2018 AND 2023
GROUP BY 1, 2
"""

PAYMENT_DOC_CONFLICTS_SQL = f"""
SELECT pay_doc_num, count(*) AS rows, count(DISTINCT "sum") AS distinct_sums, min("sum") AS min_sum,
  max("sum") AS max_sum, count(DISTINCT user_id) AS users
FROM {TYPED_PAYMENT} p WHERE pay_doc_num IS NOT NULL
GROUP BY pay_doc_num HAVING count(DISTINCT "sum") >= 2
"""
