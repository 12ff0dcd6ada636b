"""Subscriber-level views across feeds: yearly profile, phone history,
shared identities and payment document conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.parse import in_years, strip_space
from layerhouse.operators.components import components
from layerhouse.operators.history import change_versions

MONEY_TOTAL = "decimal(30,2)"


def year_profile(
    charges: DataFrame, payments: DataFrame, traffic: DataFrame, tickets: DataFrame, first: int, last: int
) -> DataFrame:
    """One row per user and year with activity in any feed.

    Each feed is first aggregated per (user, year) with partial aggregation;
    the four small results are unioned and summed once, without joins.
    """

    def part(df, time_col, count_name, total_name=None, total_col=None, total_type=MONEY_TOTAL):
        rows = df.where(F.col("user_id").isNotNull() & in_years(F.col(time_col), first, last))
        aggs = [F.count(F.lit(1)).alias(count_name)]
        if total_name:
            aggs.append(F.sum(F.col(total_col).cast(total_type)).alias(total_name))
        return rows.groupBy("user_id", F.year(time_col).alias("year")).agg(*aggs)

    measures = {
        "charges": "long",
        "billed_total": MONEY_TOTAL,
        "payments": "long",
        "paid_total": MONEY_TOTAL,
        "traffic_records": "long",
        "bytes_received_total": "long",
        "issues_closed": "long",
    }
    parts = [
        part(charges, "created_at", "charges", "billed_total", "sum"),
        part(payments, "pay_date", "payments", "paid_total", "sum"),
        part(traffic, "event_ts", "traffic_records", "bytes_received_total", "bytes_received", "long"),
        part(tickets, "end_time", "issues_closed"),
    ]
    aligned = []
    for p in parts:
        cols = [
            F.col(m).cast(t) if m in p.columns else F.lit(None).cast(t).alias(m) for m, t in measures.items()
        ]
        aligned.append(p.select("user_id", "year", *cols))
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    counts = {"charges", "payments", "traffic_records", "issues_closed"}
    return union.groupBy("user_id", "year").agg(
        *[
            (F.coalesce(F.sum(m), F.lit(0)) if m in counts else F.sum(m)).cast(t).alias(m)
            for m, t in measures.items()
        ]
    )


def phone_history(payments: DataFrame) -> DataFrame:
    """Type-2 phone versions per user from payment dates."""
    pairs = (
        payments.select("user_id", "pay_date", strip_space(F.col("phone")).alias("phone"))
        .where(F.col("user_id").isNotNull() & F.col("pay_date").isNotNull() & (F.col("phone") != ""))
        .distinct()
    )
    versions = change_versions(pairs, ["user_id"], ["pay_date", "phone"], "phone", "pay_date")
    return versions.select(
        "user_id", "phone", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def shared_identity_groups(raw_payments: DataFrame) -> DataFrame:
    """Users tied by shared accounts or phone numbers, directly or through others.

    Returns (user_id, group_id, group_size) for groups of two or more users;
    the group id is the smallest user id of the group.
    """
    rows = raw_payments.where(F.col("user_id").isNotNull())
    account = F.upper(strip_space(F.col("account")))
    phone = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    keys = rows.select(
        F.col("user_id").alias("member"),
        F.array(
            F.when(account != "", F.concat(F.lit("a:"), account)),
            F.when(phone != "", F.concat(F.lit("p:"), phone)),
        ).alias("_keys"),
    ).select("member", F.explode("_keys").alias("key")).where(F.col("key").isNotNull())
    labelled = components(keys)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labelled.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select(
            F.col("member").cast("int").alias("user_id"),
            F.col("component").cast("int").alias("group_id"),
            "group_size",
        )
    )


def doc_conflicts(payments: DataFrame) -> DataFrame:
    """Document numbers that occur with two or more distinct amounts."""
    return (
        payments.where(F.col("pay_doc_num").isNotNull())
        .groupBy("pay_doc_num")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("sum").alias("distinct_sums"),
            F.min("sum").alias("min_sum"),
            F.max("sum").alias("max_sum"),
            F.count_distinct("user_id").alias("users"),
        )
        .where(F.col("distinct_sums") >= 2)
    )
