"""Deleting rows of stored tables, and erasing inactive subscribers."""

from __future__ import annotations

from collections import Counter

import pytest

from layerhouse.plans import lake, retention, vault
from layerhouse.sources.warehouse import Warehouse

ROWS = [(1, "a", 2020), (2, "b", 2020), (None, "c", 2020), (1, "a", 2021), (3, "d", 2021), (3, "e", 2022), (3, "e", 2022)]


@pytest.fixture(params=["part", None])
def table(request, spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame(ROWS, "id int, name string, part int")
    wh.declare("t", rows.schema, request.param)
    wh.append(rows, "t")
    return wh


def rows_of(wh, name="t"):
    return Counter(map(tuple, wh.read(name).collect()))


def test_deleted_keys_go_and_all_other_rows_stay(spark, table):
    untouched = {f for f in table.read("t").inputFiles() if "part=2022" in f}
    keys = spark.createDataFrame([(1,), (7,), (None,)], "key int")
    for _ in range(2):
        table.delete_keys("t", "id", keys)
        assert rows_of(table) == Counter(r for r in ROWS if r[0] != 1)
    assert untouched <= set(table.read("t").inputFiles())


def test_an_unknown_condition_keeps_its_row(table):
    table.delete_where("t", "id <> 1")
    assert rows_of(table) == Counter(r for r in ROWS if r[0] in (1, None))
    table.delete_where("t", "true")
    assert not rows_of(table)


def test_rows_without_a_partition_can_be_deleted(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, None), (2, None), (1, 5)], "id int, part int")
    wh.declare("t", rows.schema, "part")
    wh.append(rows, "t")
    wh.delete_where("t", "id = 1")
    assert rows_of(wh) == Counter([(2, None)])


def test_a_purge_erases_inactive_subscribers_everywhere(spark, odd_dir, tmp_path):
    wh = vault.vault_warehouse(spark, str(tmp_path))
    lake.lake_backfill(wh, odd_dir, 2025)
    vault.backfill(wh, odd_dir, 2023)
    tables = (*retention.REPORTED, vault.STAGE)
    before = {t: wh.read(t).collect() for t in tables}
    latest = {}
    for t in lake.ODS_SCHEMAS:
        for r in before[t]:
            latest[r["user_id"]] = max(latest.get(r["user_id"], 0), r["year"])
    gone = {user for user, year in latest.items() if user is not None and year < 2023}
    pks = {r["user_pk"] for r in before["dds_hub_user"] if int(r["user_key"]) in gone}
    pays = {r["pay_pk"] for r in before["dds_link_payment"] if r["user_pk"] in pks}
    erased = {t: lambda r: r["user_id"] in gone for t in (*lake.ODS_SCHEMAS, "dm_traffic", vault.STAGE)}
    erased |= {t: lambda r: r["user_pk"] in pks for t in ("dds_hub_user", "dds_link_payment", "dds_sat_user_info")}
    erased["dds_sat_link_payment"] = lambda r: r["pay_pk"] in pays
    report = {r["table_name"]: r for r in retention.purge_inactive(wh, 2023).collect()}
    assert gone and set(report) == set(retention.REPORTED)
    for t in tables:
        kept = [r for r in before[t] if not erased[t](r)]
        assert Counter(wh.read(t).collect()) == Counter(kept), t
        if t in report:
            assert (report[t]["rows_before"], report[t]["rows_erased"]) == (len(before[t]), len(before[t]) - len(kept))
    again = retention.purge_inactive(wh, 2023).collect()
    assert all(r["rows_erased"] == 0 for r in again)
