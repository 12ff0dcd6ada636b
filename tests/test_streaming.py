"""Streaming ingest and marts: final results, restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from layerhouse import jobs
from layerhouse.plans import lake
from layerhouse.streaming import ingest_sql
from layerhouse.streaming import traffic as stream_traffic
from tests.compare import assert_matches_sql, same_rows

CASES = [
    (jobs.traffic_stream_to_ods, ingest_sql.TRAFFIC_STREAM_TO_ODS_SQL),
    (jobs.traffic_hourly_usage_stream, ingest_sql.TRAFFIC_HOURLY_USAGE_STREAM_SQL),
    (jobs.dm_traffic_stream, ingest_sql.DM_TRAFFIC_STREAM_SQL),
    (jobs.payment_stream_dedup, ingest_sql.PAYMENT_STREAM_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result(spark, sf_dir, duck, scratch_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir, warehouse_dir=scratch_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tables_of_several_part_files_are_read_whole(spark, sf_dir, duck, scratch_dir, job, sql):
    for feed in ("stg_traffic", "stg_payment"):
        spark.read.parquet(f"{sf_dir}/{feed}.parquet").repartition(3).write.parquet(f"{scratch_dir}/in/{feed}.parquet")
    assert_matches_sql(job(spark, f"{scratch_dir}/in", warehouse_dir=f"{scratch_dir}/out"), duck, sql)


def _land(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, "_tmp_" + name))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp_" + name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_tmp_" + name, part), os.path.join(folder, name))


def test_restart_continues_without_loss_or_doubles(spark, sf_dir, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    first = spark.read.parquet(f"{sf_dir}/stg_traffic.parquet")
    second = spark.read.parquet(f"{odd_dir}/stg_traffic.parquet")
    for i, part in enumerate(first.randomSplit([1.0, 1.0, 1.0], seed=3)):
        _land(spark, part, landing, f"a{i}.parquet")
    wh = stream_traffic.stream_warehouse(spark, os.path.join(scratch_dir, "wh"))
    stream_traffic.run_all(stream_traffic.ingest(wh, landing, "*.parquet"))
    stream_traffic.run_all([stream_traffic.traffic_mart(wh, landing, "*.parquet")])
    # Later files arrive; the restarted queries read only those.
    _land(spark, second, landing, "b0.parquet")
    stream_traffic.run_all(stream_traffic.ingest(wh, landing, "*.parquet"))
    stream_traffic.run_all([stream_traffic.traffic_mart(wh, landing, "*.parquet")])
    # A restart with nothing new changes nothing.
    stream_traffic.run_all(stream_traffic.ingest(wh, landing, "*.parquet"))
    stream_traffic.run_all([stream_traffic.traffic_mart(wh, landing, "*.parquet")])

    typed = lake.typed_traffic(first.unionByName(second))
    got = wh.read(stream_traffic.ODS).collect()
    want = typed.where(F.col("event_ts").isNotNull()).collect()
    ok, msg = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, msg
    quarantined = wh.read(stream_traffic.QUARANTINE).count()
    assert quarantined == typed.where(F.col("event_ts").isNull()).count()
    mart = wh.read(stream_traffic.MART).collect()
    batch = lake.traffic_mart(typed.where(F.col("year").between(2012, 2023))).select(
        *[f.name for f in wh.schema(stream_traffic.MART).fields]
    )
    ok, msg = same_rows([tuple(r) for r in mart], [tuple(r) for r in batch.collect()])
    assert ok, msg
