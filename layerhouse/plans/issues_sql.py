"""DuckDB statements of what the ticket analytics return (years 2018..2023)."""

from __future__ import annotations

from layerhouse.plans.typed_sql import TYPED_ISSUE, int_rule, strip, time_rule

_SERVICE = f"lower({strip('service')})"

ISSUE_RESOLUTION_STATS_SQL = f"""
SELECT CAST(year(end_time) AS INTEGER) AS year, {_SERVICE} AS service, count(*) AS closed,
  count(*) FILTER (WHERE start_time IS NULL OR end_time < start_time) AS invalid,
  avg(date_diff('microsecond', start_time, end_time) / 3600000000.0)
    FILTER (WHERE NOT (start_time IS NULL OR end_time < start_time)) AS avg_hours,
  max(date_diff('microsecond', start_time, end_time) / 3600000000.0)
    FILTER (WHERE NOT (start_time IS NULL OR end_time < start_time)) AS max_hours
FROM {TYPED_ISSUE} t WHERE year(end_time) BETWEEN 2018 AND 2023
GROUP BY 1, 2
"""

OPEN_ISSUE_BACKLOG_SQL = f"""
WITH t AS (SELECT {int_rule('user_id')} AS user_id, {time_rule('start_time')} AS start_time,
             {time_rule('end_time')} AS end_time, {_SERVICE} AS service
           FROM (SELECT DISTINCT * FROM stg_issue) d),
y AS (SELECT CAST(range AS INTEGER) AS y FROM range(2018, 2024))
SELECT y.y AS year, t.service, count(*) AS open_tickets, count(DISTINCT t.user_id) AS users,
  min(t.start_time) AS oldest_start
FROM y JOIN t ON t.start_time < make_timestamp(y.y + 1, 1, 1, 0, 0, 0)
  AND (t.end_time IS NULL OR t.end_time >= make_timestamp(y.y + 1, 1, 1, 0, 0, 0))
GROUP BY 1, 2
"""

ISSUE_TITLE_COUNTS_SQL = f"""
SELECT title, year, count(*) AS tickets, count(*) FILTER (WHERE end_time IS NULL) AS still_open
FROM (SELECT lower({strip(r"regexp_replace(title, '\s+', ' ', 'g')")}) AS title,
        CAST(year(start_time) AS INTEGER) AS year, end_time FROM {TYPED_ISSUE} t) x
WHERE title <> '' AND year IS NOT NULL
GROUP BY 1, 2
"""
