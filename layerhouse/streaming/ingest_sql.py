"""DuckDB statements of what the streaming jobs hold once the feed is read."""

from __future__ import annotations

from layerhouse.plans.lake_sql import LAKE_BACKFILL_SQL
from layerhouse.plans.typed_sql import TYPED_PAYMENT, TYPED_TRAFFIC

TRAFFIC_STREAM_TO_ODS_SQL = f"""
SELECT *, CAST(year(event_ts) AS INTEGER) AS year FROM {TYPED_TRAFFIC} t WHERE event_ts IS NOT NULL
"""

TRAFFIC_HOURLY_USAGE_STREAM_SQL = f"""
SELECT user_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS records,
  CAST(sum(bytes_received) AS BIGINT) AS bytes_received_total
FROM {TYPED_TRAFFIC} t WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
"""

DM_TRAFFIC_STREAM_SQL = LAKE_BACKFILL_SQL

PAYMENT_STREAM_DEDUP_SQL = (
    "SELECT *, CAST(year(pay_date) AS INTEGER) AS year FROM "
    + TYPED_PAYMENT.replace("FROM stg_payment", "FROM (SELECT DISTINCT * FROM stg_payment) d")
    + " t WHERE pay_date IS NOT NULL"
)
