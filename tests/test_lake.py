"""Lake loads: typed ODS years, traffic mart, partition replacement, backfill."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerhouse import jobs
from layerhouse.schemas import STAGING
from layerhouse.plans import lake, lake_sql
from tests.compare import assert_matches_sql, plan_text


def test_ods_years_match_sql(spark, sf_dir, duck, scratch_dir):
    cases = [
        (jobs.ods_billing_year, lake_sql.ODS_BILLING_YEAR_SQL),
        (jobs.ods_issue_year, lake_sql.ODS_ISSUE_YEAR_SQL),
        (jobs.ods_payment_year, lake_sql.ODS_PAYMENT_YEAR_SQL),
        (jobs.ods_traffic_year, lake_sql.ODS_TRAFFIC_YEAR_SQL),
    ]
    for job, sql in cases:
        df = job(spark, sf_dir, year=lake_sql.YEAR, warehouse_dir=f"{scratch_dir}/{job.__name__}")
        assert_matches_sql(df, duck, sql)


def test_lake_load_year_and_rerun(spark, sf_dir, duck, scratch_dir):
    wh = lake.lake_warehouse(spark, scratch_dir)
    first = lake.lake_load_year(wh, sf_dir, lake_sql.YEAR)
    assert_matches_sql(first, duck, lake_sql.LAKE_LOAD_YEAR_SQL)
    before = {t: wh.read(t).count() for t in lake.ODS_SCHEMAS}
    again = lake.lake_load_year(wh, sf_dir, lake_sql.YEAR)
    assert_matches_sql(again, duck, lake_sql.LAKE_LOAD_YEAR_SQL)
    assert before == {t: wh.read(t).count() for t in lake.ODS_SCHEMAS}


def test_partition_replace(spark, sf_dir, duck, scratch_dir):
    df = jobs.ods_partition_replace(spark, sf_dir, warehouse_dir=scratch_dir)
    assert_matches_sql(df, duck, lake_sql.ODS_PARTITION_REPLACE_SQL)


def test_empty_result_empties_the_year(spark, sf_dir, scratch_dir):
    wh = lake.lake_warehouse(spark, scratch_dir)
    lake.load_ods_year(wh, sf_dir, "traffic", 2020)
    assert wh.read("ods_traffic").where(F.col("year") == 2020).count() > 0
    empty = spark.createDataFrame([], wh.schema("ods_traffic"))
    wh.overwrite_partition(empty, "ods_traffic", 2020)
    assert wh.read("ods_traffic").where(F.col("year") == 2020).count() == 0


def test_backfill_equals_yearly_runs(spark, sf_dir, duck, scratch_dir):
    wh = lake.lake_warehouse(spark, f"{scratch_dir}/backfill")
    mart = lake.lake_backfill(wh, sf_dir, lake_sql.LAST_YEAR)
    assert_matches_sql(mart, duck, lake_sql.LAKE_BACKFILL_SQL)
    yearly = lake.lake_warehouse(spark, f"{scratch_dir}/yearly")
    for y in (2019, 2020, 2021):
        lake.lake_load_year(yearly, sf_dir, y)
    for t in lake.ODS_SCHEMAS:
        a = wh.read(t).where(F.col("year").between(2019, 2021))
        b = yearly.read(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mart_reads_partition_only(spark, sf_dir, scratch_dir):
    wh = lake.lake_warehouse(spark, scratch_dir)
    lake.load_ods_year(wh, sf_dir, "traffic", 2021)
    plan = plan_text(wh.read("ods_traffic").where(F.col("year") == 2021))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_text_feeds_give_the_same_tables_as_typed_ones(spark, sf_dir, scratch_dir):
    for feed, schema in STAGING.items():
        rows = spark.read.parquet(f"{sf_dir}/{feed}.parquet")
        fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\\N")) for c in schema.names]
        rows.select(F.concat_ws("\x01", *fields).alias("line")).write.parquet(f"{scratch_dir}/in/{feed.replace('stg', 'txt')}.parquet")
    text = jobs.lake_load_year_text_feeds(spark, f"{scratch_dir}/in", warehouse_dir=f"{scratch_dir}/text")
    typed = jobs.lake_load_year(spark, sf_dir, warehouse_dir=f"{scratch_dir}/typed")
    assert not typed.isEmpty() and text.exceptAll(typed).isEmpty() and typed.exceptAll(text).isEmpty()


def test_partition_audit_reads_the_tables_by_name(spark, sf_dir, odd_dir, duck, duck_odd, scratch_dir):
    df = jobs.lake_partition_audit(spark, sf_dir, warehouse_dir=f"{scratch_dir}/all")
    assert_matches_sql(df, duck, lake_sql.LAKE_PARTITION_AUDIT_SQL)
    assert_matches_sql(jobs.lake_partition_audit(spark, odd_dir, warehouse_dir=f"{scratch_dir}/odd"), duck_odd, lake_sql.LAKE_PARTITION_AUDIT_SQL)
    wh = lake.lake_warehouse(spark, f"{scratch_dir}/all")
    wh.publish("ods_traffic", "dm_traffic")
    for name in ("ods_traffic", "dm_traffic"):
        assert wh.table(name).schema == wh.schema(name)
    named = spark.sql(f"SELECT * FROM {wh.database}.ods_traffic WHERE year = 2021")
    assert "PartitionFilters: [isnotnull(year" in plan_text(named)
    assert_matches_sql(named, duck, lake_sql.ODS_TRAFFIC_YEAR_SQL)
