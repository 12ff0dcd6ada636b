"""Metadata-driven layers and the payment mart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layerhouse import jobs
from layerhouse.plans import layers, mart, mart_sql, vault
from layerhouse.plans.mart_sql import _payments
from layerhouse.schemas import META_TABLES, STG_PAYMENT
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def warehouse(spark, sf_dir, tmp_path_factory):
    wh = layers.warehouse_for_layers(spark, str(tmp_path_factory.mktemp("layers")))
    ctx = layers.LoadContext(spark, sf_dir, wh)
    plan = layers.read_plan(spark, sf_dir)
    for y in range(2018, 2024):
        layers.warehouse_load(ctx, plan, y)
    return wh


def test_step_plan(spark, sf_dir, duck):
    assert_matches_sql(jobs.layer_step_plan(spark, sf_dir), duck, mart_sql.LAYER_STEP_PLAN_SQL)


def test_dimensions_and_fact(warehouse, duck):
    assert_matches_sql(mart.dimensions_view(warehouse), duck, mart_sql.MART_DIMENSIONS_SQL)
    fact = warehouse.read(mart.FACT).where(F.col("year") == mart_sql.YEAR)
    assert_matches_sql(fact, duck, mart_sql.MART_FACT_YEAR_SQL)


def test_work_table_holds_last_run(warehouse, duck):
    assert_matches_sql(mart.work_table(warehouse), duck, f"SELECT * FROM {_payments(2023, 2023)} p")


def test_payments_with_links_of_other_years_are_staged(spark, tmp_path):
    # Payments made up for the test: the first two share their link.
    rows = [(1, "card", n, account, "+0001", "2018-12", day, "5.00") for n, account, day in (("1", "A", "2018-12-30"), ("2", "A", "2019-01-02"), ("3", "B", "2019-01-03"))]
    spark.createDataFrame(rows, STG_PAYMENT).write.parquet(f"{tmp_path}/stg_payment.parquet")
    wh = layers.warehouse_for_layers(spark, f"{tmp_path}/warehouse")
    vault.backfill(wh, str(tmp_path), 2019, first=2018)
    got = mart.stage_from_vault(wh, 2019).select("account_key", "pay_doc_num").collect()
    assert sorted(map(tuple, got)) == [("A", 2), ("B", 3)]


def test_fact_total_equals_distinct_payments(warehouse, spark, sf_dir):
    facts = warehouse.read(mart.FACT).groupBy("year").agg(F.sum("payment_total").alias("t"))
    payments = mart.payments_of_years(spark, sf_dir, 2018, 2023)
    direct = payments.groupBy(F.year("pay_date").alias("year")).agg(F.sum("sum").alias("t"))
    assert sorted(facts.collect()) == sorted(direct.collect())


def test_rollup(spark, sf_dir, duck):
    assert_matches_sql(jobs.payment_fact_rollup(spark, sf_dir), duck, mart_sql.PAYMENT_FACT_ROLLUP_SQL)


def test_warehouse_load_year_job(spark, sf_dir, duck, scratch_dir):
    df = jobs.warehouse_load_year(spark, sf_dir, year=2019, warehouse_dir=scratch_dir)
    sql = mart_sql.MART_FACT_YEAR_SQL.replace(str(mart_sql.YEAR), "2019")
    assert_matches_sql(df, duck, sql)


def test_first_runs_are_not_compared_with_the_satellites(warehouse, spark, sf_dir, tmp_path, monkeypatch):
    """They add the rows that runs one by one add."""
    monkeypatch.setattr(vault, "satellite_delta", None)
    wh = layers.warehouse_for_layers(spark, str(tmp_path))
    layers.warehouse_load_years(layers.LoadContext(spark, sf_dir, wh), layers.read_plan(spark, sf_dir), 2018, 2020)
    for s in vault.SATELLITES:
        got, want = wh.read(s.table), warehouse.read(s.table).where("run < 202100")
        assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_missing_fill_stops_the_layer(spark, sf_dir, scratch_dir):
    wh = layers.warehouse_for_layers(spark, scratch_dir)
    ctx = layers.LoadContext(spark, sf_dir, wh)
    # A control table made up for the test: the second ods step has no fill statement.
    tables = spark.createDataFrame(
        [
            (1, "ods_payment", 1, "fill ods", "clear ods"),
            (2, "ods_payment_hashed", 1, None, "clear stage"),
        ],
        META_TABLES,
    )
    types = spark.createDataFrame([(1, "ods")], "type_id bigint, type_name string")
    plan = layers.step_plan(tables, types)
    with pytest.raises(layers.LayerStepError, match="ods_payment_hashed"):
        layers.load_layer(ctx, plan, "ods", 2020)
    assert wh.read("ods_payment").where(F.col("year") == 2020).count() > 0
    assert wh.read("ods_payment_hashed").count() == 0


def test_work_table_appended_when_not_cleared(spark, odd_dir, duck_odd, scratch_dir):
    # The odd control table registers the work table without a clear statement,
    # so each run appends to it; the dimensions and the fact must not change.
    df = jobs.mart_stage_year(spark, odd_dir, year=2020, warehouse_dir=f"{scratch_dir}/stage")
    assert_matches_sql(df, duck_odd, f"SELECT * FROM {_payments(2020, 2020)} p")
    dims = jobs.mart_dimensions(spark, odd_dir, warehouse_dir=f"{scratch_dir}/dims")
    assert_matches_sql(dims, duck_odd, mart_sql.MART_DIMENSIONS_SQL)


def test_a_year_run_twice_changes_nothing(spark, odd_dir, scratch_dir):
    wh = layers.warehouse_for_layers(spark, scratch_dir)
    ctx = layers.LoadContext(spark, odd_dir, wh)
    plan = layers.plan_rows(layers.read_plan(spark, odd_dir))

    def run():
        layers.warehouse_load(ctx, plan, 2018)
        return [sorted(map(str, wh.read(t).collect())) for t in (mart.WORK, mart.FACT)]

    first = run()
    assert first[0] and run() == first


def test_load_layer_reports_empty_tables(spark, sf_dir, scratch_dir):
    got = jobs.load_layer(spark, sf_dir, year=1990, layer="ods", warehouse_dir=scratch_dir).collect()
    assert [(r.tbl_name, r.table_rows) for r in got] == [("ods_payment", 0), ("ods_payment_hashed", 0)]
    assert jobs.load_layer(spark, sf_dir, layer="none", warehouse_dir=scratch_dir).isEmpty()


# Statements made up for the tests, in the form that control rows hold.
FILL = """insert into {0}.dm_fct_account select account_key, count(*) as payments, sum(sum) as total,
  extract(year from '{1}'::timestamp) as year from {0}.dm_tmp_payment group by account_key"""
CLEAR = "delete from {0}.dm_fct_account where year = extract(year from '{1}'::timestamp)"


def one_step(spark, sf_dir, table, fill, clear=None, layer="dmfct"):
    tables, types = (layers.read_control(spark, sf_dir, name) for name in ("f_meta_tables", "f_meta_type"))
    plan = layers.step_plan(layers.with_table(tables, types, table, layer, fill, clear), types)
    rows = layers.plan_rows(plan)
    assert rows[-1]["tbl_name"] == table and len(rows) == layers.read_plan(spark, sf_dir).count() + 1
    return rows[-1:]


def test_a_control_row_is_enough_to_fill_and_clear_a_table(warehouse, spark, sf_dir, duck):
    ctx = layers.LoadContext(spark, sf_dir, layers.warehouse_for_layers(spark, warehouse.root))
    plan = one_step(spark, sf_dir, "dm_fct_account", FILL, CLEAR)
    sql = f"""SELECT account_key, count(*), sum("sum"), 2023 FROM {_payments(2023, 2023)} p GROUP BY account_key"""
    for _ in range(2):
        layers.load_layer(ctx, plan, "dmfct", 2023)
        assert_matches_sql(ctx.warehouse.read("dm_fct_account"), duck, sql)
    # Another year is added next to the first one, also by a later session.
    ctx = layers.LoadContext(spark, sf_dir, layers.warehouse_for_layers(spark, warehouse.root))
    layers.load_layer(ctx, plan, "dmfct", 2022)
    years = {r["year"]: r["count"] for r in ctx.warehouse.read("dm_fct_account").groupBy("year").count().collect()}
    assert years[2022] == years[2023] > 0


def test_statements_without_a_clear_append(warehouse, spark, sf_dir):
    ctx = layers.LoadContext(spark, sf_dir, layers.warehouse_for_layers(spark, warehouse.root))
    plan = one_step(spark, sf_dir, "dm_dim_account", "insert into {0}.dm_dim_account select distinct account_key from {0}.dm_tmp_payment", layer="dmdim")
    for n in (1, 2):
        layers.load_layer(ctx, plan, "dmdim", None)
        table = ctx.warehouse.read("dm_dim_account")
        assert table.count() == n * table.distinct().count() > 0


def test_other_statements_are_refused_by_name(warehouse, spark, sf_dir):
    ctx = layers.LoadContext(spark, sf_dir, layers.warehouse_for_layers(spark, warehouse.root))
    with pytest.raises(layers.LayerStepError, match="dm_other.*update"):
        layers.load_layer(ctx, one_step(spark, sf_dir, "dm_other", "update {0}.dm_other set a = 1"), "dmfct", 2023)
