"""DuckDB statements of what the quality jobs and raw-value dictionaries return."""

from __future__ import annotations

from layerhouse.plans.typed_sql import epoch_rule, int_rule, money_rule, period_rule, strip, time_rule

# Columns of each feed, in declared order; True where the column is text.
FEED_COLUMNS = {
    "stg_billing": [
        ("user_id", False),
        ("billing_period", True),
        ("service", True),
        ("tariff", True),
        ("sum", True),
        ("created_at", True),
    ],
    "stg_issue": [
        ("user_id", True),
        ("start_time", True),
        ("end_time", True),
        ("title", True),
        ("description", True),
        ("service", True),
    ],
    "stg_payment": [
        ("user_id", False),
        ("pay_doc_type", True),
        ("pay_doc_num", True),
        ("account", True),
        ("phone", True),
        ("billing_period", True),
        ("pay_date", True),
        ("sum", True),
    ],
    "stg_traffic": [
        ("user_id", False),
        ("timestamp", True),
        ("device_id", True),
        ("device_ip_addr", True),
        ("bytes_sent", True),
        ("bytes_received", True),
    ],
}

SQL_RULES = {
    ("stg_billing", "billing_period"): period_rule,
    ("stg_billing", "sum"): money_rule,
    ("stg_billing", "created_at"): time_rule,
    ("stg_issue", "user_id"): int_rule,
    ("stg_issue", "start_time"): time_rule,
    ("stg_issue", "end_time"): time_rule,
    ("stg_payment", "pay_doc_num"): int_rule,
    ("stg_payment", "billing_period"): period_rule,
    ("stg_payment", "pay_date"): time_rule,
    ("stg_payment", "sum"): money_rule,
    ("stg_traffic", "timestamp"): epoch_rule,
    ("stg_traffic", "bytes_sent"): int_rule,
    ("stg_traffic", "bytes_received"): int_rule,
}


def _q(col: str) -> str:
    return f'"{col}"'


def _bad_sql(feed: str, col: str) -> str:
    rule = SQL_RULES.get((feed, col))
    if rule is None:
        return "false"
    c = _q(col)
    return f"({c} IS NOT NULL AND {strip(c)} <> '' AND {rule(c)} IS NULL)"


def _profile(feed: str) -> str:
    parts = []
    for col, is_text in FEED_COLUMNS[feed]:
        c = _q(col)
        blank = f"({c} IS NOT NULL AND {strip(c)} = '')" if is_text else "false"
        parts.append(
            f"SELECT '{feed}' AS feed, '{col}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {blank}) AS blanks, "
            f"count(*) FILTER (WHERE {_bad_sql(feed, col)}) AS bad FROM {feed}"
        )
    return "\nUNION ALL ".join(parts)


def _bad_values(feed: str) -> str:
    parts = []
    for (f, col), _ in SQL_RULES.items():
        if f != feed:
            continue
        c = _q(col)
        parts.append(
            f"SELECT '{feed}' AS feed, '{col}' AS column_name, {c} AS raw_value, count(*) AS occurrences "
            f"FROM {feed} WHERE {_bad_sql(feed, col)} GROUP BY {c}"
        )
    return "\nUNION ALL ".join(parts)


def _repeats(feed: str) -> str:
    cols = ", ".join(_q(c) for c, _ in FEED_COLUMNS[feed])
    return (
        f"SELECT '{feed}' AS feed, sum(n) AS rows, count(*) AS distinct_rows, "
        f"sum(n) - count(*) AS repeated_rows, max(n) AS max_copies "
        f"FROM (SELECT count(*) AS n FROM {feed} GROUP BY ALL_COLS) g"
    ).replace("GROUP BY ALL_COLS", f"GROUP BY {cols}")


def _dictionary(columns: list[tuple[str, str]], rule, out: str) -> str:
    values = " UNION ALL ".join(f"SELECT {_q(c)} AS raw_value FROM {t}" for t, c in columns)
    return (
        f"SELECT raw_value, {rule('raw_value')} AS {out}, count(*) AS rows "
        f"FROM ({values}) v WHERE raw_value IS NOT NULL GROUP BY raw_value"
    )


STAGING_PROFILE_SQL = "\nUNION ALL ".join(_profile(f) for f in FEED_COLUMNS)
STAGING_BAD_VALUES_SQL = "\nUNION ALL ".join(_bad_values(f) for f in FEED_COLUMNS)
STAGING_REPEAT_COUNTS_SQL = "\nUNION ALL ".join(_repeats(f) for f in FEED_COLUMNS)

BILLING_PERIOD_PARSE_SQL = _dictionary(
    [("stg_billing", "billing_period"), ("stg_payment", "billing_period")], period_rule, "period"
)
MONEY_PARSE_SQL = _dictionary([("stg_billing", "sum"), ("stg_payment", "sum")], money_rule, "amount")
LENIENT_INT_PARSE_SQL = _dictionary(
    [
        ("stg_traffic", "bytes_sent"),
        ("stg_traffic", "bytes_received"),
        ("stg_payment", "pay_doc_num"),
        ("stg_issue", "user_id"),
    ],
    int_rule,
    "value",
)
TIMESTAMP_TEXT_PARSE_SQL = _dictionary(
    [
        ("stg_billing", "created_at"),
        ("stg_payment", "pay_date"),
        ("stg_issue", "start_time"),
        ("stg_issue", "end_time"),
    ],
    time_rule,
    "ts",
)
EPOCH_MILLIS_PARSE_SQL = _dictionary([("stg_traffic", "timestamp")], epoch_rule, "event_ts")
