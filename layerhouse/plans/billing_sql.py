"""DuckDB statements of what the billing analytics return."""

from __future__ import annotations

from layerhouse.plans.typed_sql import TYPED_BILLING, TYPED_PAYMENT, strip

_LABEL_SERVICE = f"lower({strip('service')})"

MONTHLY_BILLING_BY_SERVICE_SQL = f"""
SELECT billing_period, {_LABEL_SERVICE} AS service, count(*) AS charges,
  sum("sum") AS total, count(DISTINCT user_id) AS users
FROM {TYPED_BILLING} b WHERE billing_period IS NOT NULL
GROUP BY billing_period, {_LABEL_SERVICE}
"""

BILLING_PAYMENT_BALANCE_SQL = f"""
WITH b AS (SELECT user_id, billing_period, sum("sum") AS s FROM {TYPED_BILLING} t
           WHERE user_id IS NOT NULL AND billing_period IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT user_id, billing_period, sum("sum") AS s FROM {TYPED_PAYMENT} t
           WHERE user_id IS NOT NULL AND billing_period IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.user_id, p.user_id) AS user_id, coalesce(b.billing_period, p.billing_period) AS billing_period,
  coalesce(b.s, 0) AS billed, coalesce(p.s, 0) AS paid, coalesce(p.s, 0) - coalesce(b.s, 0) AS balance
FROM b FULL OUTER JOIN p ON b.user_id = p.user_id AND b.billing_period = p.billing_period
"""

BILLING_CROSS_YEAR_CHARGES_SQL = f"""
SELECT period_year, created_year, count(*) AS charges, count(DISTINCT user_id) AS users,
  CAST(max(datediff('day', make_date(period_year, 1, 1) + to_months(m), CAST(created_at AS DATE))) AS INTEGER)
    AS max_days_after
FROM (SELECT user_id, created_at, CAST(billing_period // 100 AS INTEGER) AS period_year,
        CAST(billing_period % 100 AS INTEGER) AS m, CAST(year(created_at) AS INTEGER) AS created_year
      FROM {TYPED_BILLING} t WHERE billing_period IS NOT NULL AND created_at IS NOT NULL) x
WHERE period_year <> created_year
GROUP BY period_year, created_year
"""

BILLING_CURRENT_CHARGES_SQL = f"""
WITH c AS (SELECT user_id, billing_period, {_LABEL_SERVICE} AS service, tariff, "sum", created_at
           FROM {TYPED_BILLING} t),
k AS (SELECT * FROM c WHERE user_id IS NOT NULL AND billing_period IS NOT NULL
        AND service IS NOT NULL AND created_at IS NOT NULL)
SELECT DISTINCT * FROM k
WHERE created_at = (SELECT max(created_at) FROM k k2 WHERE k2.user_id = k.user_id
                    AND k2.billing_period = k.billing_period AND k2.service = k.service)
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH m AS (SELECT {_LABEL_SERVICE} AS service, billing_period, coalesce(sum("sum"), 0) AS month_total
           FROM {TYPED_BILLING} t WHERE billing_period IS NOT NULL GROUP BY 1, 2)
SELECT service, billing_period, month_total,
  sum(month_total) OVER (PARTITION BY service ORDER BY billing_period
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM m
"""

UNPAID_PERIODS_SQL = f"""
SELECT user_id, billing_period, sum("sum") AS billed FROM {TYPED_BILLING} b
WHERE user_id IS NOT NULL AND billing_period IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {TYPED_PAYMENT} p WHERE p.user_id = b.user_id
                  AND p.billing_period = b.billing_period)
GROUP BY user_id, billing_period HAVING sum("sum") > 0
"""

_TARIFF_VERSIONS = f"""
WITH pairs AS (SELECT DISTINCT user_id, {_LABEL_SERVICE} AS service, lower({strip('tariff')}) AS tariff,
                 billing_period FROM {TYPED_BILLING} t
               WHERE user_id IS NOT NULL AND billing_period IS NOT NULL AND service IS NOT NULL
                 AND tariff IS NOT NULL),
ordered AS (SELECT *, lag(tariff) OVER (PARTITION BY user_id, service ORDER BY billing_period, tariff) AS prev
            FROM pairs),
starts AS (SELECT * FROM ordered WHERE prev IS NULL OR prev <> tariff),
versions AS (SELECT user_id, service, tariff, billing_period AS valid_from,
               lead(billing_period) OVER (PARTITION BY user_id, service ORDER BY billing_period, tariff) AS valid_to,
               lag(tariff) OVER (PARTITION BY user_id, service ORDER BY billing_period, tariff) AS from_tariff
             FROM starts)
"""

TARIFF_HISTORY_SQL = _TARIFF_VERSIONS + "SELECT user_id, service, tariff, valid_from, valid_to FROM versions"

TARIFF_CHANGES_SQL = _TARIFF_VERSIONS + """
SELECT CAST(valid_from // 100 AS INTEGER) AS year, service, from_tariff, tariff AS to_tariff,
  count(*) AS changes, count(DISTINCT user_id) AS users
FROM versions WHERE from_tariff IS NOT NULL GROUP BY 1, 2, 3, 4
"""
