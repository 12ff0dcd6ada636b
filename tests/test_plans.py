"""Physical plans: joins chosen, pruning reaching the scan, no Python in the hot path."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from layerhouse import jobs
from layerhouse.plans import lake, predictive, vault, vault_checks
from tests.compare import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_satellite_rule_uses_semi_and_anti_joins(spark, sf_dir, scratch_dir):
    wh = vault.vault_warehouse(spark, scratch_dir)
    vault.load_stage_year(wh, sf_dir, 2018)
    stage = wh.read(vault.STAGE)
    existing = wh.read(vault.SAT_USER.table)
    plan = plan_text(vault.satellite_delta(stage, existing, vault.SAT_USER, 2019))
    assert "LeftSemi" in plan and "LeftAnti" in plan


def test_satellite_rule_moves_whole_rows_once(spark, sf_dir, scratch_dir):
    wh = vault.vault_warehouse(spark, scratch_dir)
    vault.load_stage_year(wh, sf_dir, 2018)
    vault.load_satellite(wh, vault.SAT_PAYMENT, 2018)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)
    try:
        plan = plan_text(vault.satellite_delta(wh.read(vault.STAGE), wh.read(vault.SAT_PAYMENT.table), vault.SAT_PAYMENT, 2019))
    finally:
        spark.conf.unset(threshold)
    moved = [part.split("Arguments")[0] for part in re.split(r"\n\(\d+\) Exchange", plan)[1:]]
    assert sum("pay_doc_num" in part for part in moved) == 1


def test_first_keys_are_compared_with_nothing(spark, sf_dir, scratch_dir):
    wh = vault.vault_warehouse(spark, scratch_dir)
    vault.load_stage_year(wh, sf_dir, 2018)
    new = lambda: plan_text(vault._new_keys(wh, wh.read(vault.STAGE), vault.LINK.table, vault.LINK.pk, [vault.LINK.pk, *vault.LINK.hub_pks]))
    assert "LeftAnti" not in new()
    vault.load_link(wh, 2018, 2018)
    assert "LeftAnti" in new()


def test_orphans_are_counted_before_keys_are_shuffled(spark, sf_dir, scratch_dir):
    wh = vault.vault_warehouse(spark, scratch_dir)
    vault.run_year(wh, sf_dir, 2018)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, -1)
    try:
        plan = plan_text(vault_checks.orphans(wh))
    finally:
        spark.conf.unset(threshold)
    moved = [part.split("Arguments")[0] for part in re.split(r"\n\(\d+\) Exchange", plan)[1:]]
    assert sum("count" in part for part in moved) == 6


@pytest.mark.parametrize(
    "job",
    [
        jobs.traffic_daily_usage,
        jobs.traffic_sessions,
        jobs.traffic_by_phone_version,
        jobs.user_year_profile,
        jobs.staging_profile,
        jobs.issue_near_duplicates,
        jobs.billing_payment_balance,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plans(spark, sf_dir, job):
    plan = plan_text(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_read_prunes_partitions_and_columns(spark, sf_dir, scratch_dir):
    wh = lake.lake_warehouse(spark, scratch_dir)
    lake.load_ods_year(wh, sf_dir, "traffic", 2021)
    mart = lake.traffic_mart(wh.read("ods_traffic").where(F.col("year") == 2021))
    plan = plan_text(mart)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "ReadSchema: struct<user_id:int,bytes_received:int>" in plan


def test_feed_scan_reads_only_needed_columns(spark, sf_dir):
    plan = plan_text(jobs.traffic_top_users_year(spark, sf_dir))
    assert "device_ip_addr" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fitting_reads_stored_profiles(spark, sf_dir):
    for features in (
        predictive.churn_features(jobs.user_year_profile(spark, sf_dir)),
        predictive.segment(predictive.usage_profiles(lake.typed_feed(spark, sf_dir, "traffic"))),
        jobs.traffic_sessions(spark, sf_dir),
    ):
        assert "stg_traffic" not in " ".join(features.inputFiles())


def test_sessions_never_window_by_user_alone_over_events(spark, sf_dir):
    plan = plan_text(jobs.traffic_sessions(spark, sf_dir))
    # The event-level window is partitioned by user and hour bucket.
    assert "_bucket" in plan and "Window" in plan
