"""Streaming traffic: ingest into the typed table, hourly usage, the yearly mart.

- ``ingest``: typed rows go to a year-partitioned Parquet file sink, rows
  whose time cannot be read go unchanged to a quarantine sink. A file sink
  commits each batch once (its metadata log names the files of committed
  batches), so a restart neither loses nor doubles rows.
- ``hourly_usage`` and ``traffic_mart``: each micro-batch is aggregated to
  partial counts, sums and extremes and written under its batch id with an
  overwrite, so a replayed batch replaces its own partials. The hourly view
  sums the partials; the yearly mart rebuilds only the years the batch
  touched. No unbounded state store is kept: late records, however late,
  simply add partials to their own hour or year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from layerhouse import schemas
from layerhouse.functions.parse import epoch_millis_text, hour_start, in_years
from layerhouse.plans.lake import typed_traffic
from layerhouse.sources.warehouse import Warehouse
from layerhouse.streaming.feeds import feed_stream, run_to_end

ODS = "ods_traffic_stream"
QUARANTINE = "stg_traffic_quarantine"
HOURLY_PARTIALS = "traffic_hourly_partials"
MART_PARTIALS = "dm_traffic_partials"
MART = "dm_traffic"

HOURLY_PARTIAL_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType(), True),
        StructField("hour_start", schemas.TS, True),
        StructField("records", LongType(), True),
        StructField("bytes_received_total", LongType(), True),
        StructField("batch_id", LongType(), True),
    ]
)
MART_PARTIAL_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType(), True),
        StructField("year", IntegerType(), True),
        StructField("values", LongType(), True),
        StructField("total", LongType(), True),
        StructField("max_bytes_received", IntegerType(), True),
        StructField("min_bytes_received", IntegerType(), True),
        StructField("batch_id", LongType(), True),
    ]
)


def stream_warehouse(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root)
    wh.declare(ODS, schemas.ODS_TRAFFIC, "year")
    wh.declare(QUARANTINE, schemas.STG_TRAFFIC)
    wh.declare(HOURLY_PARTIALS, HOURLY_PARTIAL_SCHEMA, "batch_id")
    wh.declare(MART_PARTIALS, MART_PARTIAL_SCHEMA, "batch_id")
    wh.declare(MART, schemas.DM_TRAFFIC, "year")
    return wh


def _checkpoint(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/_checkpoints/{name}"


def ingest(wh: Warehouse, folder: str, file_glob: str | None = None, trigger: dict | None = None):
    """Start the typed and quarantine sinks; returns both queries."""
    trigger = trigger or {"availableNow": True}
    raw = feed_stream(wh.spark, folder, "stg_traffic", file_glob)
    typed = typed_traffic(raw).withColumn("_ok", F.col("event_ts").isNotNull())
    good = (
        typed.where("_ok")
        .select(*[f.name for f in schemas.ODS_TRAFFIC.fields])
        .writeStream.format("parquet")
        .partitionBy("year")
        .option("checkpointLocation", _checkpoint(wh, ODS))
        .trigger(**trigger)
        .start(wh.path(ODS))
    )
    raw_bad = feed_stream(wh.spark, folder, "stg_traffic", file_glob)
    bad_query = (
        raw_bad.where(epoch_millis_text(F.col("timestamp")).isNull())
        .writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(wh, QUARANTINE))
        .trigger(**trigger)
        .start(wh.path(QUARANTINE))
    )
    return good, bad_query


def _hourly_batch(wh: Warehouse):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = typed_traffic(batch).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        partial = rows.groupBy("user_id", hour_start("event_ts").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.col("bytes_received").cast("long")).alias("bytes_received_total"),
        )
        wh.overwrite_partition(partial, HOURLY_PARTIALS, batch_id)

    return write


def hourly_usage(wh: Warehouse, folder: str, file_glob: str | None = None, trigger: dict | None = None):
    """Start the hourly-usage stream; read results with ``hourly_view``."""
    trigger = trigger or {"availableNow": True}
    raw = feed_stream(wh.spark, folder, "stg_traffic", file_glob)
    return (
        raw.writeStream.foreachBatch(_hourly_batch(wh))
        .option("checkpointLocation", _checkpoint(wh, HOURLY_PARTIALS))
        .trigger(**trigger)
        .start()
    )


def hourly_view(wh: Warehouse) -> DataFrame:
    """Per user and UTC hour: records and bytes received, over all batches."""
    return (
        wh.read(HOURLY_PARTIALS)
        .groupBy("user_id", "hour_start")
        .agg(
            F.sum("records").cast("long").alias("records"),
            F.sum("bytes_received_total").cast("long").alias("bytes_received_total"),
        )
    )


def _mart_batch(wh: Warehouse, first: int, last: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = typed_traffic(batch).where(in_years(F.col("event_ts"), first, last))
        partial = rows.groupBy("user_id", "year").agg(
            F.count("bytes_received").alias("values"),
            F.sum(F.col("bytes_received").cast("long")).alias("total"),
            F.max("bytes_received").alias("max_bytes_received"),
            F.min("bytes_received").alias("min_bytes_received"),
        )
        wh.overwrite_partition(partial, MART_PARTIALS, batch_id)
        touched = [
            r["year"]
            for r in wh.read(MART_PARTIALS).where(F.col("batch_id") == batch_id).select("year").distinct().collect()
        ]
        if touched:
            wh.overwrite_partitions(mart_from_partials(wh, touched), MART, touched)

    return write


def mart_from_partials(wh: Warehouse, years: list[int]) -> DataFrame:
    """The traffic mart of ``years`` merged from every batch's partials."""
    return (
        wh.read(MART_PARTIALS)
        .where(F.col("year").isin(*years))
        .groupBy("user_id", "year")
        .agg(
            F.max("max_bytes_received").alias("max_bytes_received"),
            F.min("min_bytes_received").alias("min_bytes_received"),
            F.try_divide(F.sum("total").cast("double"), F.sum("values")).cast("float").alias("avg_bytes_received"),
        )
        .withColumn("event_year", F.col("year"))
    )


def traffic_mart(
    wh: Warehouse,
    folder: str,
    file_glob: str | None = None,
    first: int = 2012,
    last: int = 2023,
    trigger: dict | None = None,
):
    """Start the stream keeping ``dm_traffic`` current for years ``first..last``."""
    trigger = trigger or {"availableNow": True}
    raw = feed_stream(wh.spark, folder, "stg_traffic", file_glob)
    return (
        raw.writeStream.foreachBatch(_mart_batch(wh, first, last))
        .option("checkpointLocation", _checkpoint(wh, MART_PARTIALS))
        .trigger(**trigger)
        .start()
    )


def run_all(queries) -> None:
    for q in queries:
        run_to_end(q)
