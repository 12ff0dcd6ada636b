"""Anomalies, segments, churn scores and payment forecasts."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from layerhouse import jobs
from layerhouse.plans import predictive


def test_anomalies_equal_brute_force(spark, sf_dir):
    traffic = jobs._traffic(spark, sf_dir)
    days = predictive.daily_totals(traffic).collect()
    by_user: dict = {}
    for r in days:
        by_user.setdefault(r["user_id"], []).append((r["day"], r["bytes_received_total"]))

    def lower_median(xs):
        xs = sorted(xs)
        return xs[math.ceil(len(xs) / 2) - 1]

    medians = {user: lower_median([v for _, v in rows]) for user, rows in by_user.items()}
    usual = lower_median([abs(v - medians[u]) / medians[u] for u, rows in by_user.items() if medians[u] > 0 for _, v in rows])
    want = set()
    for user, rows in by_user.items():
        med, n = medians[user], len(rows)
        mad = lower_median([abs(v - med) for _, v in rows])
        spread = max((n * mad + predictive.PRIOR_DAYS * usual * med) / (n + predictive.PRIOR_DAYS), 1)
        for day, v in rows:
            if abs((v - med) / (predictive.MAD_SCALE * spread)) > predictive.ROBUST_Z:
                want.add((user, day))
    got = {(r["user_id"], r["day"]) for r in jobs.traffic_anomaly_users(spark, sf_dir).collect()}
    assert got == want


def test_steady_and_new_subscribers_are_judged(spark):
    """Traffic made up for the test: the last day of each subscriber stands out."""
    day = lambda i: datetime(2021, 1, 1) + timedelta(days=i)
    rows = [(1, day(i), 100) for i in range(39)] + [(1, day(39), 10**9)]
    rows += [(2, day(i), 100 + i) for i in range(4)] + [(2, day(4), 10**6)] + [(3, day(i), 100 + i * 7 % 20) for i in range(40)]
    table = spark.createDataFrame(rows, "user_id int, event_ts timestamp_ntz, bytes_received int")
    got = {(r["user_id"], r["day"]) for r in predictive.anomalous_days(table).collect()}
    assert got == {(1, day(39).date()), (2, day(4).date())}


def test_segments_recover_separated_groups(spark):
    # Usage profiles made up for the test: three tight, far-apart groups.
    rows = []
    for g, centre in enumerate([(1.0, 1.0, 1.0, 0.1), (10.0, 5.0, 3.0, 0.5), (20.0, 12.0, 8.0, 0.9)]):
        for i in range(30):
            jitter = (i % 5) * 0.01
            rows.append((g * 100 + i, 2020, *[c + jitter for c in centre], g))
    df = spark.createDataFrame(
        rows, "user_id int, year int, log_bytes double, log_records double, devices double, night_share double, g int"
    )
    out = predictive.segment(df, k=3).select("g", "segment").distinct().collect()
    assert len(out) == 3 and len({r["segment"] for r in out}) == 3


def test_churn_scores_hold_out(spark, sf_dir):
    features = predictive.churn_features(jobs.user_year_profile(spark, sf_dir))
    scored = predictive.churn_scores(features, last_train_year=2020)
    held_out = scored.where((F.col("year") == 2022) & F.col("churned_next_year").isNotNull()).select(
        F.col("churn_score"), F.col("churned_next_year").cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(held_out)
    assert auc > 0.6
    full = jobs.churn_prediction(spark, sf_dir)
    assert full.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    assert full.count() == full.select("user_id", "year").distinct().count()


PAYMENT = "user_id int, billing_period int, pay_date timestamp_ntz, sum decimal(20,2)"
CHARGE = "user_id int, billing_period int, service string, sum decimal(20,2)"


def test_payments_are_shared_out_over_charged_services(spark):
    """Charges and payments made up for the test."""
    at = datetime(2021, 5, 7)
    charges = [(1, 202105, " TV ", 30), (1, 202105, "tv", 30), (1, 202105, "voip", 20), (1, 202105, "cloud", -5), (1, 202104, "mobile", 80), (2, None, "tv", 5)]
    payments = [(1, 202105, at, 40), (1, 202106, at, 160), (1, None, at, 16), (2, 202105, at, 7), (3, 202105, at, 9), (None, 202105, at, 1), (1, 202105, at, None)]
    as_money = lambda rows, schema: spark.createDataFrame([(*r[:-1], None if r[-1] is None else Decimal(r[-1])) for r in rows], schema)
    got = predictive.attributed_payments(as_money(charges, CHARGE), as_money(payments, PAYMENT))
    total = {r["service"]: round(r["total"], 6) for r in got.groupBy("service").agg(F.sum("amount").alias("total")).collect()}
    assert total == {"tv": 30 + 60 + 6 + 7, "voip": 10 + 20 + 2, "mobile": 80 + 8, None: 10}


def test_forecast_follows_level_trend_and_season(spark):
    """Series made up for the test; None stands for payments without a service."""
    month = lambda year, m: year * 12 + m
    rows = [("steady", month(y, m), 500.0) for y in (2021, 2022, 2023) for m in range(12)]
    rows += [("growing", month(y, m), 1000.0 + 25.0 * (12 * (y - 2021) + m)) for y in (2021, 2022, 2023) for m in range(12)]
    rows += [(None, month(y, 11), 1200.0) for y in (2021, 2022, 2023)] + [("ending", month(2021, 0), 9e5)]
    got = {(r["service"], r["month"]): float(r["forecast_total"]) for r in predictive.forecast(spark.createDataFrame(rows, "service string, month int, amount double"), 2021, 2023).collect()}
    assert set(got) == {(s, 202401 + m) for s in ("steady", "growing", None, "ending") for m in range(12)}
    assert all(abs(got["steady", 202401 + m] - 500) < 0.01 and abs(got["growing", 202401 + m] - 1900 - 25 * m) < 0.01 for m in range(12))
    assert got[None, 202412] > 1000 and all(v >= 0 for v in got.values())


def test_forecast_on_feeds(spark, sf_dir):
    out = jobs.payment_amount_forecast(spark, sf_dir)
    per_service = {r["service"]: r["n"] for r in out.groupBy("service").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(per_service) > 3 and all(n == 12 for n in per_service.values())
    assert out.where("forecast_total is null").isEmpty() and dict(out.dtypes)["forecast_total"] == "decimal(30,2)"
