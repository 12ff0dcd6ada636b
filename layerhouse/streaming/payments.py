"""Streaming payment ingest that drops exact resends.

Resends are exact repeats of a raw row (all eight columns equal, NULL equal
to NULL). The stream keeps, in its state store, one 256-bit digest per
distinct raw row ever seen (not the rows), so a resend arriving in a later
batch or after a restart is still dropped. Typed rows with a payment date go
to a year-partitioned Parquet file sink, which commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from layerhouse import schemas
from layerhouse.plans.lake import typed_payment
from layerhouse.sources.warehouse import Warehouse
from layerhouse.streaming.feeds import feed_stream

ODS = "ods_payment_stream"


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of the row as JSON: field names keep NULL, empty text and
    values with any characters apart."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def stream_warehouse(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root)
    wh.declare(ODS, schemas.ODS_PAYMENT, "year")
    return wh


def ingest_distinct(wh: Warehouse, folder: str, file_glob: str | None = None, trigger: dict | None = None):
    """Start the deduplicating payment ingest; returns the query."""
    trigger = trigger or {"availableNow": True}
    raw = feed_stream(wh.spark, folder, "stg_payment", file_glob)
    columns = [f.name for f in schemas.STG_PAYMENT.fields]
    distinct = raw.withColumn("_digest", row_digest(columns)).dropDuplicates(["_digest"])
    typed = typed_payment(distinct).where(F.col("pay_date").isNotNull())
    return (
        typed.select(*[f.name for f in schemas.ODS_PAYMENT.fields])
        .writeStream.format("parquet")
        .partitionBy("year")
        .option("checkpointLocation", f"{wh.root}/_checkpoints/{ODS}")
        .trigger(**trigger)
        .start(wh.path(ODS))
    )
