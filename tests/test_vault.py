"""Data Vault: stage, hubs, link, satellites (both rules), checks, reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerhouse import jobs
from layerhouse.plans import vault, vault_checks, vault_sql
from tests.compare import assert_matches_sql, same_rows
from tests.satellite_model import satellite


@pytest.fixture(scope="module")
def loaded(spark, sf_dir, tmp_path_factory):
    wh = vault.vault_warehouse(spark, str(tmp_path_factory.mktemp("vault")))
    vault.backfill(wh, sf_dir, vault_sql.LAST, histories=("cumulative", "batch"))
    return wh


def test_stage_year(spark, sf_dir, duck, scratch_dir):
    df = jobs.vault_hashed_stage_year(spark, sf_dir, year=vault_sql.YEAR, warehouse_dir=scratch_dir)
    assert_matches_sql(df, duck, vault_sql.VAULT_HASHED_STAGE_YEAR_SQL)


@pytest.mark.parametrize(
    "table,sql",
    [
        ("dds_hub_user", vault_sql.HUB_USER_SQL),
        ("dds_hub_billing", vault_sql.HUB_BILLING_SQL),
        ("dds_hub_paydoctype", vault_sql.HUB_PAYDOCTYPE_SQL),
        ("dds_hub_account", vault_sql.HUB_ACCOUNT_SQL),
        ("dds_link_payment", vault_sql.LINK_PAYMENT_SQL),
    ],
)
def test_tables_match_sql(loaded, duck, table, sql):
    assert_matches_sql(vault.vault_table(loaded, table), duck, sql)


@pytest.fixture(scope="module")
def stage(duck):
    found = duck.execute(f"SELECT * FROM {vault_sql.stage_sql(2018, 2023)} s")
    names = [d[0] for d in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


USER = ("user_pk", "user_hashdiff", ("phone",))
PAYMENT = ("pay_pk", "pay_hashdiff", ("pay_doc_num", "pay_date", "sum"))


def assert_rows(df, want):
    ok, msg = same_rows([tuple(r) for r in df.collect()], want)
    assert ok, msg


@pytest.mark.parametrize("table,of", [("dds_sat_user_info", USER), ("dds_sat_link_payment", PAYMENT)])
@pytest.mark.parametrize("cumulative", [True, False])
def test_satellites_follow_the_model(loaded, stage, table, of, cumulative):
    added = satellite(stage, *of, cumulative)
    assert_rows(vault.vault_table(loaded, table if cumulative else f"{table}_batch"), [r for rows in added.values() for r in rows])


def test_satellite_views_follow_the_model(loaded, stage):
    rows = {r for rows in satellite(stage, *USER).values() for r in rows}
    last = {}
    for r in rows:
        last[r[0]] = max(last.get(r[0], r[4]), r[4])
    sat_user = vault.vault_table(loaded, "dds_sat_user_info")
    assert_rows(vault_checks.latest_versions(sat_user), [r[:5] for r in {r[:5] for r in rows if r[4] == last[r[0]]}])
    loads = {}
    for r in rows:
        loads.setdefault(r[0], set()).add(r[4].year)
    want = [
        (key, year, dt.datetime(max(y for y in years if y <= year), 1, 1))
        for key, years in loads.items() for year in range(min(years), 2024)
    ]
    assert_rows(vault_checks.point_in_time(vault.vault_table(loaded, "dds_hub_user"), sat_user, 2018, 2023), want)


def test_keys_loaded_after_the_last_snapshot_have_none(spark):
    hub = spark.createDataFrame([("a", dt.datetime(2023, 1, 1)), ("b", dt.datetime(2025, 1, 1))], "user_pk string, load_date timestamp_ntz")
    got = vault_checks.point_in_time(hub, hub, 2022, 2023).collect()
    assert [(r["user_pk"], r["snapshot_year"]) for r in got] == [("a", 2023)]


def test_orphans_and_collisions_are_reported(spark, loaded, duck, sf_dir, tmp_path_factory):
    assert vault_checks.orphans(loaded).count() == 0
    assert_matches_sql(jobs.vault_hash_collisions(spark, sf_dir), duck, vault_sql.VAULT_HASH_COLLISIONS_SQL)
    wh = vault.vault_warehouse(spark, str(tmp_path_factory.mktemp("orphans")))
    vault.backfill(wh, sf_dir, 2018, satellites=())
    wh.clear("dds_hub_account")
    assert vault_checks.orphans(wh).count() > 0
    one = wh.read(vault.STAGE).where("user_key is not null").limit(1)
    both = one.union(one.withColumn("user_key", F.lit("another")))
    assert vault_checks.hash_collisions(both).where("entity = 'user'").count() == 1


def test_a_failed_backfill_continues_with_the_failed_year(spark, sf_dir, loaded, tmp_path_factory, monkeypatch):
    wh = vault.vault_warehouse(spark, str(tmp_path_factory.mktemp("resume")))
    load, ran = vault.load_satellite, []

    def failing(warehouse, sat, year, *rest):
        ran.append(year)
        if year == 2020 and ran.count(2020) == 1:
            raise RuntimeError("made up for the test")
        load(warehouse, sat, year, *rest)

    monkeypatch.setattr(vault, "load_satellite", failing)
    with pytest.raises(RuntimeError):
        vault.backfill(wh, sf_dir, 2023, satellites=(vault.SAT_USER,))
    vault.backfill(wh, sf_dir, 2023, satellites=(vault.SAT_USER,))
    assert ran == [2018, 2019, 2020, 2020, 2021, 2022, 2023]
    for table in (*vault.KEY_TABLES, "dds_sat_user_info"):
        assert_rows(vault.vault_table(wh, table), [tuple(r) for r in vault.vault_table(loaded, table).collect()])


def test_hub_keys_unique_and_link_keys_in_hubs(loaded):
    for h in vault.HUBS:
        hub = vault.vault_table(loaded, h.table)
        assert hub.count() == hub.select(h.pk).distinct().count()
    link = vault.vault_table(loaded, "dds_link_payment")
    for h in vault.HUBS:
        hub = vault.vault_table(loaded, h.table).select(h.pk)
        assert link.join(hub, h.pk, "left_anti").count() == 0


def test_a_repeated_year_is_a_run_of_its_own(spark, sf_dir, stage, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rerun"))
    got = {r["table_name"]: r for r in jobs.vault_load_year_rerun(spark, sf_dir, year=2020, warehouse_dir=folder).collect()}
    wh = vault.vault_warehouse(spark, folder)
    for table in vault.KEY_TABLES:
        assert got[table]["rows_added"] == 0 and got[table]["rows_before"] == wh.read(table).count() > 0
    for table, of in (("dds_sat_user_info", USER), ("dds_sat_link_payment", PAYMENT)):
        once, twice = (satellite([r for r in stage if r["year"] <= 2020], *of, runs=[2018, 2019, 2020, *again]) for again in ([], [2020]))
        assert_rows(vault.vault_table(wh, table), [r for rows in twice.values() for r in rows])
        assert got[table]["rows_before"] == sum(map(len, once.values()))
        assert got[table]["rows_added"] == len(twice[2020]) - len(once[2020])
    assert got["dds_sat_user_info"]["rows_added"] > 0
    assert wh.read(vault.STAGE).where("year = 2020").count() == sum(r["year"] == 2020 for r in stage)


def test_trying_a_failed_run_again_replaces_what_it_left(spark, sf_dir, stage, tmp_path):
    wh = vault.vault_warehouse(spark, str(tmp_path))
    vault.run_year(wh, sf_dir, 2018)
    vault.load_stage_year(wh, sf_dir, 2019)
    # One satellite finished, the other one left rows without finishing.
    vault.load_satellite(wh, vault.SAT_USER, 2019)
    wh.overwrite_partition(wh.read(vault.SAT_PAYMENT.table), vault.SAT_PAYMENT.table, 201901)
    vault.run_year(wh, sf_dir, 2019)
    for table, of in (("dds_sat_user_info", USER), ("dds_sat_link_payment", PAYMENT)):
        want = satellite([r for r in stage if r["year"] <= 2019], *of)
        assert_rows(vault.vault_table(wh, table), [r for rows in want.values() for r in rows])


def test_yearly_runs_equal_backfill(spark, sf_dir, loaded, tmp_path_factory):
    wh = vault.vault_warehouse(spark, str(tmp_path_factory.mktemp("yearly")))
    for y in range(2018, 2021):
        vault.run_year(wh, sf_dir, y)
    ref = vault.vault_warehouse(spark, str(tmp_path_factory.mktemp("bf2020")))
    vault.backfill(ref, sf_dir, 2020)
    for t in vault.VAULT_TABLES:
        a, b = vault.vault_table(wh, t), vault.vault_table(ref, t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


# One key's histories: value A or B loaded in a given year (A18 = A loaded in 2018).
HISTORIES = {
    "unchanged": ([("A", 2018), ("A", 2019), ("A", 2020)], ["A18"], ["A18"]),
    "changed_once": ([("A", 2018), ("B", 2019), ("B", 2020)], ["A18", "A18", "B19"], ["A18", "B19"]),
    "changed_back": ([("A", 2018), ("B", 2019), ("A", 2020)], ["A18", "A18", "B19", "A20"], ["A18", "B19", "A20"]),
    "tie_in_one_load": ([("A", 2018), ("B", 2018), ("A", 2019)], ["A18", "B18"], ["A18", "B18"]),
    "old_and_new_in_one_load": (
        [("A", 2018), ("A", 2019), ("B", 2019)],
        ["A18", "A18", "A19", "B19"],
        ["A18", "B19"],
    ),
}


def _run_history(spark, rows, history):
    schema = "user_pk string, user_hashdiff string, phone string, effective_date timestamp_ntz, load_date timestamp_ntz, record_source string, year int"
    data = [
        ("k", v, v, dt.datetime(y, 6, 1), dt.datetime(y, 1, 1), "src", y) for v, y in rows
    ]
    stage = spark.createDataFrame(data, schema)
    sat_schema = "user_pk string, user_hashdiff string, phone string, effective_date timestamp_ntz, load_date timestamp_ntz, record_source string"
    sat = spark.createDataFrame([], sat_schema)
    for run in (2018, 2019, 2020):
        delta = vault.satellite_delta(stage.where(F.col("year") <= run), sat, vault.SAT_USER, run, history)
        sat = spark.createDataFrame(sat.collect() + delta.select(*sat.columns).collect(), sat_schema)
    return sorted(f"{r['phone']}{r['load_date'].year % 100}" for r in sat.collect())


@pytest.mark.parametrize("case", sorted(HISTORIES))
def test_satellite_histories(spark, case):
    rows, cumulative, batch = HISTORIES[case]
    assert _run_history(spark, rows, "cumulative") == sorted(cumulative)
    assert _run_history(spark, rows, "batch") == sorted(batch)


def test_vault_load_year_reports_its_run(spark, sf_dir, loaded, scratch_dir):
    got = jobs.vault_load_year(spark, sf_dir, year=2023, warehouse_dir=scratch_dir).collect()
    want = vault.rows_added(loaded, 2023, 2023).select("table_name", "rows_added").collect()
    ok, msg = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, msg


def test_rows_added_follow_the_model(loaded, stage):
    got = {(r["table_name"], r["run_year"]): r["rows_added"] for r in vault.rows_added(loaded, 2018, 2023).collect()}
    for table, of in (("dds_sat_user_info", USER), ("dds_sat_link_payment", PAYMENT)):
        for year, rows in satellite(stage, *of).items():
            assert got[table, year] == len(rows)
    for table in vault.KEY_TABLES:
        assert sum(n for (t, _), n in got.items() if t == table) == vault.vault_table(loaded, table).count()


def test_keys_are_loaded_after_their_satellite(spark, sf_dir, tmp_path):
    wh = jobs._vault(spark, "keys-later", str(tmp_path))
    vault.backfill(wh, sf_dir, 2018, satellites=(vault.SAT_USER,), keys=())
    vault.backfill(wh, sf_dir, 2018, satellites=(vault.SAT_USER,))
    assert not any(wh.read(table).isEmpty() for table in vault.KEY_TABLES)


@pytest.mark.parametrize("case", sorted(HISTORIES))
def test_all_runs_at_once_follow_the_histories(spark, case):
    rows, cumulative, _ = HISTORIES[case]
    schema = "user_pk string, user_hashdiff string, phone string, effective_date timestamp_ntz, load_date timestamp_ntz, record_source string"
    stage = spark.createDataFrame([("0a", f"0{v}", v, dt.datetime(y, 6, 1), dt.datetime(y, 1, 1), "src") for v, y in rows], schema)
    got = vault.satellite_runs(stage, vault.SAT_USER, [2018, 2019, 2020]).select("phone", "load_date", F.explode("runs")).collect()
    assert sorted(f"{r['phone']}{r['load_date'].year % 100}" for r in got) == sorted(cumulative)


def test_a_first_backfill_compares_no_run_with_the_satellite(spark, sf_dir, tmp_path, monkeypatch):
    """Each comparison would shuffle all rows so far and the satellite again."""
    compared = []
    monkeypatch.setattr(vault, "satellite_delta", lambda *args: compared.append(args))
    wh = vault.vault_warehouse(spark, str(tmp_path))
    vault.backfill(wh, sf_dir, 2020, satellites=(vault.SAT_PAYMENT,), keys=())
    assert not compared and wh.read(vault.SAT_PAYMENT.table).count() > 0


def test_runs_of_a_satellite_shuffle_its_rows_once(spark, loaded, capsys):
    vault.satellite_runs(loaded.read(vault.STAGE), vault.SAT_PAYMENT, [2018, 2019, 2020]).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_a_year_after_a_first_backfill_is_not_compared_with_the_satellites(spark, sf_dir, loaded, tmp_path, monkeypatch):
    monkeypatch.setattr(vault, "satellite_delta", None)
    got = {r["table_name"]: r["rows_added"] for r in jobs.vault_load_year(spark, sf_dir, year=2023, warehouse_dir=str(tmp_path)).collect()}
    assert got == {r["table_name"]: r["rows_added"] for r in vault.rows_added(loaded, 2023, 2023).collect()}
    wh = vault.vault_warehouse(spark, str(tmp_path))
    for table in vault.VAULT_TABLES:
        assert_rows(vault.vault_table(wh, table), [tuple(r) for r in vault.vault_table(loaded, table).collect()])
