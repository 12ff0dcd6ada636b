"""Feed readers and warehouse table writes."""

from __future__ import annotations

import os
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from layerhouse import schemas
from layerhouse.plans import lake
from layerhouse.session import shared_dir
from layerhouse.sources.staging import read_staging
from layerhouse.sources.warehouse import Warehouse


def test_hive_text_feed(spark, scratch_dir):
    # Feed lines made up for the test, in the Hive default text layout.
    lines = [
        "\x01".join(["10000001", "1356998399999", "dev-00aa", "10.0.0.1", "12", "007"]),
        "\x01".join(["\\N", "1356998400000", "\\N", "10.0.0.2", "1e3", "3000000000"]),
        "\x01".join(["10000002", "", "dev-00bb", "fd00::1", "12.7", " 42 "]),
    ]
    folder = os.path.join(scratch_dir, "stg_traffic")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_staging(spark, folder, schemas.STG_TRAFFIC, fmt="hive_text")
    got = [tuple(r) for r in lake.typed_traffic(raw).select(
        "user_id", F.col("event_ts").cast("string"), "device_id", "bytes_sent", "bytes_received", "year"
    ).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (10000001, "2012-12-31 23:59:59", "dev-00aa", 12, 7, 2012),
            (None, "2013-01-01 00:00:00", None, None, None, 2013),
            (10000002, None, "dev-00bb", 12, 42, None),
        ],
        key=str,
    )


def test_overwrite_partitions_empties_requested_years_without_rows(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.declare("t", schemas.DM_TRAFFIC, "year")
    rows = [(1, 5, 1, 3.0, y, y) for y in (2019, 2020)]
    wh.overwrite_partitions(spark.createDataFrame(rows, schemas.DM_TRAFFIC), "t", [2019, 2020])
    got = wh.overwrite_partitions(
        spark.createDataFrame([(2, 9, 9, 9.0, 2019, 2019)], schemas.DM_TRAFFIC), "t", [2019, 2020]
    )
    assert got == [2019]
    assert [tuple(r) for r in wh.read("t").collect()] == [(2, 9, 9, 9.0, 2019, 2019)]


def test_overwrite_partitions_writes_rows_once(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.declare("t", schemas.DM_TRAFFIC, "year")
    before = set(os.listdir(urlsplit(shared_dir(spark)).path))
    rows = spark.createDataFrame([(1, 5, 1, 3.0, y, y) for y in (2019, 2020)], schemas.DM_TRAFFIC)
    assert wh.overwrite_partitions(rows, "t", [2019, 2020, 2021]) == [2019, 2020]
    # No copy is left beside the table.
    assert set(os.listdir(urlsplit(shared_dir(spark)).path)) == before
    # A table can be replaced by what is read from it.
    assert wh.overwrite_partitions(wh.read("t").where("year = 2020"), "t", [2019, 2020]) == [2020]
    assert [r.year for r in wh.read("t").collect()] == [2020]
