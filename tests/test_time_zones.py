"""Times that a session's zone skips (2021-03-14, 02:00 to 03:00 in New York) count as they are written."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerhouse.functions.hashing import hash_of
from layerhouse.functions.parse import seconds_between, time_text
from layerhouse.operators.history import sessions


def _times(spark, *texts):
    rows = [(1, f"2021-03-14 {t}") for t in texts]
    return spark.createDataFrame(rows, "user int, text string").select("user", time_text("text").alias("ts"))


def test_sessions_cross_the_skipped_hour(spark):
    found = sessions(_times(spark, "01:50:00", "02:10:00", "02:35:00", "03:05:00", "03:35:01"), "user", "ts", 1800, {})
    assert sorted(r.records for r in found.collect()) == [1, 4]


def test_durations_and_hashes_keep_the_skipped_hour(spark):
    times = _times(spark, "01:30:00", "02:30:00", "03:30:00")
    first = F.lit("2021-03-13 23:30:00.5").cast("timestamp_ntz")
    seconds = [float(r[0]) for r in times.orderBy("ts").select(seconds_between(first, "ts")).collect()]
    assert seconds == [7199.5, 10799.5, 14399.5]
    kind = times.schema["ts"].dataType
    hashes = {r[0] for r in times.select(hash_of((F.col("ts"), kind))).collect()}
    expected = {r[0] for r in times.select(F.md5(F.col("ts").cast("string"))).collect()}
    assert len(hashes) == 3 and hashes == expected


def test_a_final_line_feed_is_no_time(spark):
    rows = spark.createDataFrame([("2019-03-04",), ("2019-03-04\n",)], "t string")
    assert [r[0] is None for r in rows.select(time_text("t")).collect()] == [False, True]
