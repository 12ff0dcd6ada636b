"""Billing, ticket, traffic and subscriber analytics."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from layerhouse import jobs
from layerhouse.plans import billing_sql, issues_sql, subscribers_sql, traffic_sql
from tests.compare import assert_matches_sql, plan_text

CASES = [
    (jobs.monthly_billing_by_service, billing_sql.MONTHLY_BILLING_BY_SERVICE_SQL),
    (jobs.billing_payment_balance, billing_sql.BILLING_PAYMENT_BALANCE_SQL),
    (jobs.billing_cross_year_charges, billing_sql.BILLING_CROSS_YEAR_CHARGES_SQL),
    (jobs.revenue_running_total, billing_sql.REVENUE_RUNNING_TOTAL_SQL),
    (jobs.unpaid_periods, billing_sql.UNPAID_PERIODS_SQL),
    (jobs.tariff_changes, billing_sql.TARIFF_CHANGES_SQL),
    (jobs.issue_resolution_stats, issues_sql.ISSUE_RESOLUTION_STATS_SQL),
    (jobs.open_issue_backlog, issues_sql.OPEN_ISSUE_BACKLOG_SQL),
    (jobs.issue_title_counts, issues_sql.ISSUE_TITLE_COUNTS_SQL),
    (jobs.traffic_daily_usage, traffic_sql.TRAFFIC_DAILY_USAGE_SQL),
    (jobs.traffic_top_users_year, traffic_sql.TRAFFIC_TOP_USERS_YEAR_SQL),
    (jobs.traffic_device_usage_year, traffic_sql.TRAFFIC_DEVICE_USAGE_YEAR_SQL),
    (jobs.traffic_sessions, traffic_sql.TRAFFIC_SESSIONS_SQL),
    (jobs.traffic_by_phone_version, traffic_sql.TRAFFIC_BY_PHONE_VERSION_SQL),
    (jobs.user_year_profile, subscribers_sql.USER_YEAR_PROFILE_SQL),
    (jobs.payment_doc_conflicts, subscribers_sql.PAYMENT_DOC_CONFLICTS_SQL),
]
WRITING = [
    (jobs.billing_current_charges, billing_sql.BILLING_CURRENT_CHARGES_SQL),
    (jobs.tariff_history, billing_sql.TARIFF_HISTORY_SQL),
    (jobs.traffic_dedup, traffic_sql.TRAFFIC_DEDUP_SQL),
    (jobs.user_phone_scd2, traffic_sql.USER_PHONE_SCD2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_written_tables_match_sql(spark, sf_dir, duck, scratch_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir, warehouse_dir=scratch_dir), duck, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.traffic_sessions, traffic_sql.TRAFFIC_SESSIONS_SQL),
        (jobs.open_issue_backlog, issues_sql.OPEN_ISSUE_BACKLOG_SQL),
        (jobs.billing_payment_balance, billing_sql.BILLING_PAYMENT_BALANCE_SQL),
    ],
)
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def test_sessions_cross_buckets(spark):
    from datetime import datetime as d

    from pyspark.sql import functions as F

    from layerhouse.operators.history import sessions

    rows = [
        (1, d(2020, 1, 1, 10, 50)), (1, d(2020, 1, 1, 11, 10)), (1, d(2020, 1, 1, 11, 40)),
        (1, d(2020, 1, 1, 13, 0)), (1, d(2020, 1, 1, 13, 0)), (1, d(2020, 1, 1, 13, 30, 1)),
        (1, d(2020, 12, 31, 23, 50)), (1, d(2021, 1, 1, 0, 15)), (2, d(2020, 1, 1, 10, 0)),
        (None, d(2020, 1, 1, 10, 0)), (2, None),
    ]
    df = spark.createDataFrame(rows, "u int, ts timestamp_ntz")
    got = sessions(df, "u", "ts", 1800, {"n": F.count("ts")}).select("u", "session_start", "session_end", "records")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, d(2020, 1, 1, 10, 50), d(2020, 1, 1, 11, 40), 3),
        (1, d(2020, 1, 1, 13, 0), d(2020, 1, 1, 13, 0), 2),
        (1, d(2020, 1, 1, 13, 30, 1), d(2020, 1, 1, 13, 30, 1), 1),
        (1, d(2020, 12, 31, 23, 50), d(2021, 1, 1, 0, 15), 2),
        (2, d(2020, 1, 1, 10, 0), d(2020, 1, 1, 10, 0), 1),
    ]


def test_approx_within_bounds(spark, sf_dir, duck):
    base = traffic_sql.TRAFFIC
    exact = {
        (r[0], r[1]): r[2]
        for r in duck.execute(
            f"SELECT user_id, year, count(DISTINCT lower(device_id)) FROM {base} t "
            "WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r[0], r[1]): r[2] for r in jobs.traffic_distinct_devices_approx(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == n) if n <= 100 else abs(got[k] - n) <= 0.05 * n
    dau = {
        r[0]: (r[1], r[2])
        for r in duck.execute(
            f"SELECT CAST(event_ts AS DATE), count(DISTINCT user_id), count(*) FROM {base} t GROUP BY 1 "
            "HAVING count(user_id) > 0"
        ).fetchall()
    }
    got = {r[0]: (r[1], r[2]) for r in jobs.traffic_daily_active_users_approx(spark, sf_dir).collect()}
    assert got.keys() == dau.keys()
    for day, (users, records) in dau.items():
        assert abs(got[day][0] - users) <= 0.05 * users and got[day][1] == records


def test_quantiles_rank_error(spark, sf_dir, duck):
    base = traffic_sql.TRAFFIC
    for year, n, p50, p90, p99 in jobs.traffic_bytes_quantiles_approx(spark, sf_dir).collect():
        values = sorted(
            v for (v,) in duck.execute(
                f"SELECT bytes_received FROM {base} t WHERE year = {year} AND bytes_received IS NOT NULL"
            ).fetchall()
        )
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            smaller = sum(1 for x in values if x < v)
            larger = sum(1 for x in values if x > v)
            assert v in values and smaller <= (q + 0.01) * n and larger <= (1 - q + 0.01) * n


def test_top_users_limit_runs_before_shuffle(spark, sf_dir):
    plan = plan_text(jobs.traffic_top_users_year(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_shared_identity_groups_equal_union_find(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/stg_payment.parquet").select("user_id", "account", "phone").collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, acc, ph in rows:
        if u is None:
            continue
        find(("u", u))
        keys = []
        if acc is not None and acc.strip().upper():
            keys.append(("a", acc.strip().upper()))
        digits = re.sub(r"[^0-9]", "", ph or "")
        if digits:
            keys.append(("p", digits))
        for k in keys:
            parent[find(("u", u))] = find(k)
    groups: dict = {}
    for node in list(parent):
        if node[0] == "u":
            groups.setdefault(find(node), []).append(node[1])
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    got = {r[0]: (r[1], r[2]) for r in jobs.shared_identity_groups(spark, sf_dir).collect()}
    assert got == want


def test_near_duplicates_precision_and_recall(spark, sf_dir):
    from layerhouse.plans import lake

    tickets = lake.typed_feed(spark, sf_dir, "issue").select("user_id", "start_time", "description")
    docs = {
        (u, s, d)
        for u, s, d in tickets.collect()
        if u is not None and s is not None and d is not None
    }
    by_user: dict = {}
    for u, s, d in docs:
        by_user.setdefault(u, []).append((s, set(w for w in d.lower().split() if w)))
    truth = {}
    for u, items in by_user.items():
        for (sa, wa), (sb, wb) in combinations(items, 2):
            if sa == sb or not (wa | wb):
                continue
            sim = len(wa & wb) / len(wa | wb)
            if sim >= 0.8:
                a, b = sorted([sa, sb])
                truth[(u, a, b)] = sim
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.issue_near_duplicates(spark, sf_dir).collect()}
    assert all(k in truth and abs(truth[k] - v) < 1e-12 for k, v in got.items())
    assert len(truth) == 0 or len(got) >= 0.95 * len(truth)


def test_near_duplicates_recall_on_many_pairs(spark):
    import random
    from datetime import datetime, timedelta

    from layerhouse.plans.issues import near_duplicates

    # Ticket texts made up for the test: variants of a base text differ in a few words.
    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    rows = []
    t0 = datetime(2020, 1, 1)
    for user in range(30):
        base = rnd.sample(vocab, 40)
        for v in range(5):
            words = list(base)
            for _ in range(rnd.randint(0, 4)):
                words[rnd.randrange(len(words))] = rnd.choice(vocab)
            rows.append((user, t0 + timedelta(days=v, hours=user), " ".join(words)))
        rows.append((user, t0 + timedelta(days=50), " ".join(rnd.sample(vocab, 40))))
    df = spark.createDataFrame(rows, "user_id int, start_time timestamp_ntz, description string")
    truth = {}
    for (ua, sa, da), (ub, sb, db) in combinations(rows, 2):
        wa, wb = set(da.split()), set(db.split())
        if ua == ub and sa != sb and len(wa & wb) / len(wa | wb) >= 0.8:
            truth[(ua, min(sa, sb), max(sa, sb))] = len(wa & wb) / len(wa | wb)
    got = {(r[0], r[1], r[2]): r[3] for r in near_duplicates(df).collect()}
    assert len(truth) > 100
    assert all(k in truth and abs(truth[k] - v) < 1e-12 for k, v in got.items())
    assert len(got) >= 0.95 * len(truth)


def test_current_charges_upsert_in_two_batches(spark, sf_dir, duck, scratch_dir):
    from pyspark.sql import functions as F

    from layerhouse.jobs import CURRENT_CHARGES_SCHEMA
    from layerhouse.plans import billing, lake
    from layerhouse.sources.warehouse import Warehouse

    wh = Warehouse(spark, scratch_dir)
    wh.declare("current", CURRENT_CHARGES_SCHEMA, "period_year")
    charges = lake.typed_feed(spark, sf_dir, "billing")
    early = charges.where(F.col("created_at") < F.lit("2021-06-01").cast("timestamp_ntz"))
    late = charges.where(~(F.col("created_at") < F.lit("2021-06-01").cast("timestamp_ntz")) | F.col("created_at").isNull())
    billing.upsert_current_charges(wh, "current", early)
    merged = billing.upsert_current_charges(wh, "current", late).drop("period_year")
    assert_matches_sql(merged, duck, billing_sql.BILLING_CURRENT_CHARGES_SQL)
