"""Declared schemas of the staging feeds and the typed layers.

Staging feeds are nearly all text; typed tables carry ``year`` as their
partition column. Timestamps are zone-less (``timestamp_ntz``) throughout so
that the session time zone never changes a value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


STG_BILLING = _schema(
    ("user_id", IntegerType()),
    ("billing_period", StringType()),
    ("service", StringType()),
    ("tariff", StringType()),
    ("sum", StringType()),
    ("created_at", StringType()),
)
STG_ISSUE = _schema(
    ("user_id", StringType()),
    ("start_time", StringType()),
    ("end_time", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("service", StringType()),
)
STG_PAYMENT = _schema(
    ("user_id", IntegerType()),
    ("pay_doc_type", StringType()),
    ("pay_doc_num", StringType()),
    ("account", StringType()),
    ("phone", StringType()),
    ("billing_period", StringType()),
    ("pay_date", StringType()),
    ("sum", StringType()),
)
STG_TRAFFIC = _schema(
    ("user_id", IntegerType()),
    ("timestamp", StringType()),
    ("device_id", StringType()),
    ("device_ip_addr", StringType()),
    ("bytes_sent", StringType()),
    ("bytes_received", StringType()),
)

STAGING = {
    "stg_billing": STG_BILLING,
    "stg_issue": STG_ISSUE,
    "stg_payment": STG_PAYMENT,
    "stg_traffic": STG_TRAFFIC,
}

ODS_BILLING = _schema(
    ("user_id", IntegerType()),
    ("billing_period", IntegerType()),
    ("service", StringType()),
    ("tariff", StringType()),
    ("sum", MONEY),
    ("created_at", TS),
    ("year", IntegerType()),
)
ODS_ISSUE = _schema(
    ("user_id", IntegerType()),
    ("start_time", TS),
    ("end_time", TS),
    ("title", StringType()),
    ("description", StringType()),
    ("service", StringType()),
    ("year", IntegerType()),
)
ODS_PAYMENT = _schema(
    ("user_id", IntegerType()),
    ("pay_doc_type", StringType()),
    ("pay_doc_num", IntegerType()),
    ("account", StringType()),
    ("phone", StringType()),
    ("billing_period", IntegerType()),
    ("pay_date", TS),
    ("sum", MONEY),
    ("year", IntegerType()),
)
ODS_TRAFFIC = _schema(
    ("user_id", IntegerType()),
    ("event_ts", TS),
    ("device_id", StringType()),
    ("device_ip_addr", StringType()),
    ("bytes_sent", IntegerType()),
    ("bytes_received", IntegerType()),
    ("year", IntegerType()),
)
DM_TRAFFIC = _schema(
    ("user_id", IntegerType()),
    ("max_bytes_received", IntegerType()),
    ("min_bytes_received", IntegerType()),
    ("avg_bytes_received", FloatType()),
    ("event_year", IntegerType()),
    ("year", IntegerType()),
)

META_TYPE = _schema(("type_id", LongType()), ("type_name", StringType()))
META_TABLES = _schema(
    ("tbl_id", LongType()),
    ("tbl_name", StringType()),
    ("tbl_type_id", LongType()),
    ("tbl_fill_query", StringType()),
    ("tbl_del_query", StringType()),
)

STEP_PLAN = _schema(
    ("layer", StringType()),
    ("layer_order", IntegerType()),
    ("tbl_id", LongType()),
    ("tbl_name", StringType()),
    ("step", IntegerType()),
    ("action", StringType()),
    ("dated", BooleanType()),
)
