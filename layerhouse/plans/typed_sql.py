"""The typing rules written as DuckDB SQL, for checking the Spark jobs.

These are independent statements of the same rules as
``layerhouse.functions.parse``; the SQL constants of the ``*_sql`` modules
build on them. Each typed relation is a parenthesised subquery over the
staging table of the same name.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """Remove white space at both ends: space, tab, line feed, vertical tab,
    form feed, carriage return."""
    return f"trim({x}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def int_rule(x: str, sql_type: str = "INTEGER") -> str:
    """Integer text: sign, digits, optional fraction cut toward zero."""
    s = strip(x)
    return (
        rf"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]+)?') "
        rf"THEN TRY_CAST(regexp_extract({s}, '^[+-]?[0-9]+') AS {sql_type}) END)"
    )


def period_rule(x: str) -> str:
    """Billing period: every '-' removed, then the integer rule."""
    return int_rule(f"replace({x}, '-', '')")


def money_rule(x: str) -> str:
    """Plain decimal text to DECIMAL(20,2), half away from zero."""
    s = strip(x)
    return (
        rf"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]+)?') "
        rf"THEN TRY_CAST({s} AS DECIMAL(20,2)) END)"
    )


def time_rule(x: str) -> str:
    """Full date, optional ' '/'T' time with fraction; impossible dates NULL."""
    return (
        rf"(CASE WHEN regexp_full_match({x}, "
        rf"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?)?') "
        rf"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"
    )


def epoch_rule(x: str) -> str:
    """Epoch milliseconds text to the UTC time of its whole seconds."""
    ms = int_rule(x, "BIGINT")
    return (
        f"(CASE WHEN {ms} BETWEEN -62135596800000 AND 253402300799999 "
        f"THEN epoch_ms({ms} - {ms} % 1000) END)"
    )


TYPED_BILLING = f"""(SELECT user_id, {period_rule('billing_period')} AS billing_period,
    service, tariff, {money_rule('"sum"')} AS "sum", {time_rule('created_at')} AS created_at
  FROM stg_billing)"""

TYPED_ISSUE = f"""(SELECT {int_rule('user_id')} AS user_id, {time_rule('start_time')} AS start_time,
    {time_rule('end_time')} AS end_time, title, description, service
  FROM stg_issue)"""

TYPED_PAYMENT = f"""(SELECT user_id, pay_doc_type, {int_rule('pay_doc_num')} AS pay_doc_num,
    account, phone, {period_rule('billing_period')} AS billing_period,
    {time_rule('pay_date')} AS pay_date, {money_rule('"sum"')} AS "sum"
  FROM stg_payment)"""

TYPED_TRAFFIC = f"""(SELECT user_id, {epoch_rule('"timestamp"')} AS event_ts, device_id,
    device_ip_addr, {int_rule('bytes_sent')} AS bytes_sent,
    {int_rule('bytes_received')} AS bytes_received
  FROM stg_traffic)"""
