"""Lake: staging feeds -> typed, year-partitioned ODS tables -> traffic mart.

A yearly run types each feed, keeps the rows whose event time falls in the
year and replaces that year's partition; then it rebuilds the year of the
per-user traffic mart from the stored typed traffic. A backfill does the same
for a range of years with one scan per feed.

Which time slices a feed:

=============  ===================================
ods_billing    created_at (charge creation)
ods_issue      end_time (open tickets: no year)
ods_payment    pay_date
ods_traffic    event_ts (epoch milliseconds, UTC)
=============  ===================================
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerhouse import schemas
from layerhouse.functions.parse import (
    epoch_millis_text,
    in_year,
    in_years,
    int_text,
    money_text,
    period_text,
    time_text,
)
from layerhouse.sources.staging import read_feed
from layerhouse.sources.warehouse import Warehouse

FIRST_LAKE_YEAR = 2012


def typed_billing(stg: DataFrame) -> DataFrame:
    """Billing charges typed; ``year`` is the year of ``created_at``."""
    return stg.select(
        F.col("user_id").cast("int").alias("user_id"),
        period_text("billing_period").alias("billing_period"),
        F.col("service"),
        F.col("tariff"),
        money_text("sum").alias("sum"),
        time_text("created_at").alias("created_at"),
    ).withColumn("year", F.year("created_at"))


def typed_issue(stg: DataFrame) -> DataFrame:
    """Support tickets typed; ``year`` is the year of ``end_time``."""
    return stg.select(
        int_text("user_id").alias("user_id"),
        time_text("start_time").alias("start_time"),
        time_text("end_time").alias("end_time"),
        F.col("title"),
        F.col("description"),
        F.col("service"),
    ).withColumn("year", F.year("end_time"))


def typed_payment(stg: DataFrame) -> DataFrame:
    """Payments typed; ``year`` is the year of ``pay_date``."""
    return stg.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("pay_doc_type"),
        int_text("pay_doc_num").alias("pay_doc_num"),
        F.col("account"),
        F.col("phone"),
        period_text("billing_period").alias("billing_period"),
        time_text("pay_date").alias("pay_date"),
        money_text("sum").alias("sum"),
    ).withColumn("year", F.year("pay_date"))


def typed_traffic(stg: DataFrame) -> DataFrame:
    """Traffic records typed; ``event_ts`` from epoch milliseconds, UTC."""
    return stg.select(
        F.col("user_id").cast("int").alias("user_id"),
        epoch_millis_text("timestamp").alias("event_ts"),
        F.col("device_id"),
        F.col("device_ip_addr"),
        int_text("bytes_sent").alias("bytes_sent"),
        int_text("bytes_received").alias("bytes_received"),
    ).withColumn("year", F.year("event_ts"))


@dataclass(frozen=True)
class Feed:
    """One staging feed and the typed table it loads."""

    staging: str
    table: str
    typer: Callable[[DataFrame], DataFrame]
    time_column: str


FEEDS = {
    "billing": Feed("stg_billing", "ods_billing", typed_billing, "created_at"),
    "issue": Feed("stg_issue", "ods_issue", typed_issue, "end_time"),
    "payment": Feed("stg_payment", "ods_payment", typed_payment, "pay_date"),
    "traffic": Feed("stg_traffic", "ods_traffic", typed_traffic, "event_ts"),
}

ODS_SCHEMAS = {
    "ods_billing": schemas.ODS_BILLING,
    "ods_issue": schemas.ODS_ISSUE,
    "ods_payment": schemas.ODS_PAYMENT,
    "ods_traffic": schemas.ODS_TRAFFIC,
}


def typed_feed(spark: SparkSession, source_dir: str, feed: str, reader=read_feed) -> DataFrame:
    """All rows of one feed, typed, with their event ``year`` (NULL if no time)."""
    f = FEEDS[feed]
    return f.typer(reader(spark, source_dir, f.staging))


def typed_year(spark: SparkSession, source_dir: str, feed: str, year: int, reader=read_feed) -> DataFrame:
    """Typed rows of one feed whose event time falls in ``year``."""
    f = FEEDS[feed]
    typed = typed_feed(spark, source_dir, feed, reader)
    return typed.where(in_year(F.col(f.time_column), year))


def typed_years(spark: SparkSession, source_dir: str, feed: str, first: int, last: int) -> DataFrame:
    """Typed rows of one feed with event years ``first..last``."""
    f = FEEDS[feed]
    return typed_feed(spark, source_dir, feed).where(in_years(F.col(f.time_column), first, last))


def lake_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The lake's tables under ``root``: four ODS tables and ``dm_traffic``."""
    wh = Warehouse(spark, root)
    declare_lake(wh)
    return wh


def declare_lake(wh: Warehouse) -> None:
    for name, schema in ODS_SCHEMAS.items():
        wh.declare(name, schema, "year")
    wh.declare("dm_traffic", schemas.DM_TRAFFIC, "year")


def load_ods_year(wh: Warehouse, source_dir: str, feed: str, year: int, reader=read_feed) -> DataFrame:
    """Replace partition ``year`` of the feed's typed table; returns that partition."""
    f = FEEDS[feed]
    rows = typed_year(wh.spark, source_dir, feed, year, reader)
    wh.overwrite_partition(rows, f.table, year)
    return wh.read(f.table).where(F.col("year") == year)


def traffic_mart(ods_traffic: DataFrame) -> DataFrame:
    """Per user and year: largest, smallest and mean (float) bytes received.

    NULL ``user_id`` is one group; NULL byte counts are ignored, so a user with
    only NULL counts gets three NULLs. The aggregate is algebraic, so the
    partial aggregation before the shuffle keeps a heavy user cheap.
    """
    return (
        ods_traffic.groupBy("user_id", "year")
        .agg(
            F.max("bytes_received").alias("max_bytes_received"),
            F.min("bytes_received").alias("min_bytes_received"),
            F.avg("bytes_received").cast("float").alias("avg_bytes_received"),
        )
        .withColumn("event_year", F.col("year"))
    )


def load_dm_traffic_year(wh: Warehouse, year: int) -> DataFrame:
    """Rebuild partition ``year`` of ``dm_traffic`` from the stored typed traffic."""
    ods = wh.read("ods_traffic").where(F.col("year") == year)
    wh.overwrite_partition(traffic_mart(ods), "dm_traffic", year)
    return wh.read("dm_traffic").where(F.col("year") == year)


def lake_load_year(wh: Warehouse, source_dir: str, year: int, reader=read_feed) -> DataFrame:
    """One yearly lake run: four typed feeds, then the traffic mart of ``year``.

    ``reader`` takes (spark, source_dir, feed) and returns the feed's rows.
    """
    for feed in FEEDS:
        load_ods_year(wh, source_dir, feed, year, reader)
    return load_dm_traffic_year(wh, year)


def lake_backfill(
    wh: Warehouse, source_dir: str, last_year: int, first_year: int = FIRST_LAKE_YEAR
) -> DataFrame:
    """Every yearly lake run from ``first_year`` to ``last_year`` in one job.

    Each feed is scanned once and its years written with a dynamic partition
    overwrite; requested years without rows are emptied. The mart is then
    rebuilt from the stored typed traffic, again in one pass. Running it again
    after a failure gives the same tables.
    """
    years = range(first_year, last_year + 1)
    for feed, f in FEEDS.items():
        rows = typed_years(wh.spark, source_dir, feed, first_year, last_year)
        wh.overwrite_partitions(rows, f.table, years)
    ods = wh.read("ods_traffic").where(F.col("year").between(first_year, last_year))
    wh.overwrite_partitions(traffic_mart(ods), "dm_traffic", years)
    return wh.read("dm_traffic").where(F.col("year").between(first_year, last_year))


def partition_audit(wh: Warehouse, source_dir: str, first_year: int, last_year: int) -> DataFrame:
    """(table_name, year, rows) of the stored lake, whose tables are read by name.

    One row for each year partition that has rows. Each typed table has one more
    row with year NULL: the rows of its feed that no partition holds, as their
    time is missing, unreadable or outside the years loaded. They are counted as
    what the feed has and the table has not, so lost rows show up there too.
    """
    wh.publish(*ODS_SCHEMAS, "dm_traffic")
    counts = {}
    for table in (*ODS_SCHEMAS, "dm_traffic"):
        held = wh.table(table).where(F.col("year").between(first_year, last_year))
        counts[table] = held.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "year", "rows")
    out = reduce(DataFrame.union, counts.values())
    for f in FEEDS.values():
        held = counts[f.table].select((-F.col("rows")).alias("rows"))
        read = read_feed(wh.spark, source_dir, f.staging).agg(F.count(F.lit(1)).alias("rows"))
        left = read.union(held).agg(F.sum("rows").alias("rows"))
        out = out.union(left.select(F.lit(f.table).alias("table_name"), F.lit(None).cast("int").alias("year"), "rows"))
    return out
