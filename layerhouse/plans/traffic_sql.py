"""DuckDB statements of what the exact traffic analytics return (years 2018..2023)."""

from __future__ import annotations

from layerhouse.plans.typed_sql import TYPED_PAYMENT, TYPED_TRAFFIC, strip

TRAFFIC = f"(SELECT *, CAST(year(event_ts) AS INTEGER) AS year FROM {TYPED_TRAFFIC} t WHERE year(event_ts) BETWEEN 2018 AND 2023)"

TRAFFIC_DAILY_USAGE_SQL = f"""
SELECT user_id, CAST(event_ts AS DATE) AS day, count(*) AS records,
  CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent_total, CAST(sum(bytes_received) AS BIGINT) AS bytes_received_total,
  count(DISTINCT lower(device_id)) AS devices
FROM {TRAFFIC} t WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

TRAFFIC_TOP_USERS_YEAR_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, user_id, total FROM (
  SELECT year, user_id, total, row_number() OVER (PARTITION BY year ORDER BY total DESC, user_id) AS rank
  FROM (SELECT year, user_id, CAST(sum(bytes_received) AS BIGINT) AS total FROM {TRAFFIC} t
        WHERE user_id IS NOT NULL GROUP BY 1, 2) s WHERE total IS NOT NULL) r
WHERE rank <= 10
"""

TRAFFIC_DEVICE_USAGE_YEAR_SQL = f"""
SELECT lower({strip('device_id')}) AS device_id, year, count(DISTINCT user_id) AS users, count(*) AS records,
  CAST(sum(bytes_received) AS BIGINT) AS bytes_received_total, count(DISTINCT device_ip_addr) AS addresses
FROM {TRAFFIC} t WHERE device_id IS NOT NULL AND {strip('device_id')} <> '' GROUP BY 1, 2
"""

TRAFFIC_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, event_ts, bytes_received FROM {TRAFFIC} t
           WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
g AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS prev FROM e),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, event_ts) > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS records,
  CAST(sum(bytes_received) AS BIGINT) AS bytes_received_total
FROM s GROUP BY user_id, sid
"""

TRAFFIC_DEDUP_SQL = f"""
SELECT user_id, event_ts, device_id, device_ip_addr, bytes_sent, bytes_received, year, count(*) AS copies
FROM {TRAFFIC} t GROUP BY ALL
"""

TRAFFIC_BY_PHONE_VERSION_SQL = f"""
WITH pairs AS (SELECT DISTINCT user_id, pay_date, {strip('phone')} AS phone FROM {TYPED_PAYMENT} p
               WHERE year(pay_date) BETWEEN 2018 AND 2023 AND user_id IS NOT NULL
                 AND {strip('phone')} <> ''),
o AS (SELECT *, lag(phone) OVER (PARTITION BY user_id ORDER BY pay_date, phone) AS prev FROM pairs),
v AS (SELECT user_id, phone, pay_date AS valid_from,
        lead(pay_date) OVER (PARTITION BY user_id ORDER BY pay_date, phone) AS valid_to
      FROM o WHERE prev IS NULL OR prev <> phone)
SELECT v.user_id, v.phone, v.valid_from, count(*) AS records, CAST(sum(t.bytes_received) AS BIGINT)
  AS bytes_received_total
FROM {TRAFFIC} t JOIN v ON t.user_id = v.user_id AND v.valid_from <= t.event_ts
  AND (v.valid_to IS NULL OR t.event_ts < v.valid_to)
GROUP BY 1, 2, 3
"""

USER_PHONE_SCD2_SQL = f"""
WITH pairs AS (SELECT DISTINCT user_id, pay_date, {strip('phone')} AS phone FROM {TYPED_PAYMENT} p
               WHERE year(pay_date) BETWEEN 2018 AND 2023 AND user_id IS NOT NULL
                 AND {strip('phone')} <> ''),
o AS (SELECT *, lag(phone) OVER (PARTITION BY user_id ORDER BY pay_date, phone) AS prev FROM pairs),
v AS (SELECT user_id, phone, pay_date AS valid_from,
        lead(pay_date) OVER (PARTITION BY user_id ORDER BY pay_date, phone) AS valid_to
      FROM o WHERE prev IS NULL OR prev <> phone)
SELECT user_id, phone, valid_from, valid_to, valid_to IS NULL AS is_current FROM v
"""
