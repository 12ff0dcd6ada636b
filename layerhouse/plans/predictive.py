"""Scores, segments, anomalies and forecasts over the typed feeds.

- ``anomalous_days``: subscriber-days far outside the subscriber's own usual
  daily download volume (robust z-score against the median and MAD).
- ``usage_segments``: k-means segments of (user, year) usage profiles
  (volume, records, devices, night share), with Spark ML on standardised
  features.
- ``churn_scores``: logistic-regression probability that a subscriber active
  in a year has no charges and no traffic the next year, trained on years
  whose next year is observed.
- ``forecast``: each service's monthly payment total for the next year from a
  least-squares trend plus a calendar-month effect.

All features are built with partial aggregates; models are fitted by Spark
ML (distributed iterations) or by closed-form aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.parse import label
from layerhouse.session import stored

# Robust z-score above which a day is flagged (Iglewicz and Hoaglin, 1993).
ROBUST_Z = 3.5
# Scale that makes the MAD estimate the standard deviation of normal data.
MAD_SCALE = 1.4826
# Days of its own that outweigh what is usual for all subscribers.
PRIOR_DAYS = 14
SEGMENTS = 4
SEED = 17
QUANTILE_ACCURACY = 100_000


def daily_totals(traffic: DataFrame) -> DataFrame:
    return (
        traffic.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id", F.to_date("event_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.col("bytes_received").cast("long")), F.lit(0)).alias("bytes_received_total"),
        )
    )


def anomalous_days(traffic: DataFrame) -> DataFrame:
    """(user_id, day, records, bytes_received_total, baseline_median,
    baseline_mad, robust_z) for days with |robust z| above the threshold.

    ``baseline_median`` is the lower median of the user's daily totals and
    ``baseline_mad`` that of their distances from it. The spread that a day is
    measured by mixes the latter, weighted by the user's number of days, with
    the distance that is usual for all subscribers relative to their medians,
    which counts as ``PRIOR_DAYS``. So new and perfectly steady subscribers are
    judged too.
    """
    days = daily_totals(traffic)
    med = days.groupBy("user_id").agg(
        F.percentile_approx("bytes_received_total", 0.5, QUANTILE_ACCURACY).alias("baseline_median"),
        F.count(F.lit(1)).alias("_days"),
    )
    dev = days.join(med, "user_id").withColumn(
        "_dev", F.abs(F.col("bytes_received_total") - F.col("baseline_median"))
    )
    mad = dev.groupBy("user_id").agg(
        F.percentile_approx("_dev", 0.5, QUANTILE_ACCURACY).alias("baseline_mad")
    )
    usual = (
        dev.where("baseline_median > 0")
        .select(F.percentile_approx(F.col("_dev") / F.col("baseline_median"), 0.5, QUANTILE_ACCURACY))
        .scalar()
    )
    own, others = F.col("_days") * F.col("baseline_mad"), PRIOR_DAYS * F.coalesce(usual, F.lit(1.0)) * F.col("baseline_median")
    # At least a byte, for subscribers whose usual day has none.
    spread = F.greatest((own + others) / (F.col("_days") + PRIOR_DAYS), F.lit(1.0))
    scored = dev.join(mad, "user_id").withColumn(
        "robust_z", (F.col("bytes_received_total") - F.col("baseline_median")) / (F.lit(MAD_SCALE) * spread)
    )
    return scored.where(F.abs("robust_z") > ROBUST_Z).select(
        "user_id", "day", "records", "bytes_received_total", "baseline_median", "baseline_mad", "robust_z"
    )


def usage_profiles(traffic: DataFrame) -> DataFrame:
    """Per (user, year): log volume, log records, devices and night share."""
    hour = F.hour("event_ts")
    return (
        traffic.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("user_id", F.year("event_ts").alias("year"))
        .agg(
            F.log1p(F.coalesce(F.sum(F.col("bytes_received").cast("double")), F.lit(0.0))).alias("log_bytes"),
            F.log1p(F.count(F.lit(1)).cast("double")).alias("log_records"),
            F.count_distinct(F.lower("device_id")).cast("double").alias("devices"),
            F.avg(F.when(hour < 6, 1.0).otherwise(0.0)).alias("night_share"),
        )
    )


PROFILE_FEATURES = ["log_bytes", "log_records", "devices", "night_share"]


def segment(profiles: DataFrame, features: list[str] = PROFILE_FEATURES, k: int = SEGMENTS) -> DataFrame:
    """K-means segment of each profile row on standardised features.

    The profiles are computed once and stored, as fitting reads them many times.
    """
    profiles = stored(profiles, "profiles")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="_features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).drop("_raw", "_features").withColumn("segment", F.col("segment").cast("int"))


def churn_features(profile: DataFrame) -> DataFrame:
    """Per (user, year) activity features and the churn label of the next year.

    ``profile`` is the (user_id, year, charges, billed_total, payments,
    paid_total, traffic_records, bytes_received_total, issues_closed) table;
    a user is active in a year with a charge or a traffic record. It is computed
    once and stored, as the labels and every pass of the fitting read it.
    """
    profile = stored(profile, "year_profiles")
    active = profile.where((F.col("charges") > 0) | (F.col("traffic_records") > 0))
    nxt = active.select(
        "user_id", (F.col("year") - 1).alias("year"), F.lit(True).alias("_active_next")
    )
    last_year = profile.agg(F.max("year")).first()[0]
    return (
        active.join(nxt, ["user_id", "year"], "left")
        .select(
            "user_id",
            "year",
            F.when(F.col("year") < F.lit(last_year), F.col("_active_next").isNull().cast("double")).alias("label"),
            F.log1p(F.col("charges").cast("double")).alias("f_charges"),
            F.log1p(F.greatest(F.coalesce(F.col("billed_total").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("f_billed"),
            F.log1p(F.col("payments").cast("double")).alias("f_payments"),
            F.log1p(F.greatest(F.coalesce(F.col("paid_total").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("f_paid"),
            F.log1p(F.col("traffic_records").cast("double")).alias("f_records"),
            F.log1p(F.coalesce(F.col("bytes_received_total").cast("double"), F.lit(0.0))).alias("f_bytes"),
            F.log1p(F.col("issues_closed").cast("double")).alias("f_issues"),
        )
    )


CHURN_FEATURES = ["f_charges", "f_billed", "f_payments", "f_paid", "f_records", "f_bytes", "f_issues"]


def churn_model(train: DataFrame):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    return pipeline.fit(train)


def churn_scores(features: DataFrame, last_train_year: int) -> DataFrame:
    """(user_id, year, churn_score, label): the model is trained on labelled
    years up to ``last_train_year`` and scores every active (user, year)."""
    train = features.where(F.col("label").isNotNull() & (F.col("year") <= last_train_year))
    model = churn_model(train)
    return model.transform(features).select(
        "user_id",
        "year",
        vector_to_array("probability")[1].alias("churn_score"),
        F.col("label").cast("boolean").alias("churned_next_year"),
    )


def attributed_payments(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """(service, month, amount): payments shared out over the services they pay for.

    A payment goes to the services with positive charges to its user for its
    billing period, in proportion to them; without any, to all services with
    positive charges to its user; failing these too, to the service NULL. So the
    amounts add up to the payments. ``month`` counts months since year 0.
    """
    billed = (
        charges.where(F.col("user_id").isNotNull() & (F.col("sum") > 0))
        .groupBy("user_id", "billing_period", label("service").alias("service"))
        .agg(F.sum("sum").cast("double").alias("_billed"))
    )

    def shares(of: DataFrame, *key: str) -> DataFrame:
        by_service = F.collect_list(F.struct("service", "_billed"))
        return of.groupBy(*key).agg(by_service.alias(f"_by_{key[-1]}"))

    paid = payments.where(F.col("pay_date").isNotNull() & F.col("sum").isNotNull()).select(
        "user_id", "billing_period", _month("pay_date").alias("month"), F.col("sum").cast("double").alias("_paid")
    ).groupBy("user_id", "billing_period", "month").agg(F.sum("_paid").alias("_paid"))
    of_user = billed.groupBy("user_id", "service").agg(F.sum("_billed").alias("_billed"))
    nobody = F.array(F.struct(F.lit(None).cast("string").alias("service"), F.lit(1.0).alias("_billed")))
    split = (
        paid.join(shares(billed, "user_id", "billing_period"), ["user_id", "billing_period"], "left")
        .join(shares(of_user, "user_id"), "user_id", "left")
        .withColumn("_shares", F.coalesce("_by_billing_period", "_by_user_id", nobody))
        .withColumn("_whole", F.aggregate("_shares", F.lit(0.0), lambda whole, s: whole + s["_billed"]))
    )
    return split.select("month", "_paid", "_whole", F.inline("_shares")).select(
        "service", "month", (F.col("_paid") * F.col("_billed") / F.col("_whole")).alias("amount")
    )


def _month(c: str):
    return F.year(c) * 12 + F.month(c) - 1


def forecast(attributed: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(service, month, forecast_total) for each service and month (yyyyMM) of
    the year after ``last_year``.

    A service's history is its total in every month of ``first_year`` to
    ``last_year``, 0 where it has none. The forecast is its least-squares trend
    plus the mean residual of the calendar month, and never negative.
    """
    n = 12 * (last_year + 1 - first_year)
    middle, squares = (n - 1) / 2, n * (n * n - 1) / 12
    series = (
        attributed.groupBy("service", "month").agg(F.sum("amount").alias("total"))
        # At most one entry a month.
        .groupBy("service").agg(F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("totals"))
    )
    total = lambda month: F.coalesce(F.try_element_at("totals", month + 12 * first_year), F.lit(0.0))
    added = lambda values: F.aggregate(values, F.lit(0.0), lambda x, y: x + y)
    months = F.sequence(F.lit(0), F.lit(n - 1))
    fitted = series.withColumn("history", F.transform(months, total)).select(
        "service",
        "history",
        (added("history") / n).alias("mean"),
        (added(F.transform("history", lambda y, t: (t - middle) * y)) / squares).alias("slope"),
    )
    trend = lambda t: F.col("mean") + F.col("slope") * (t - middle)
    residuals = F.transform("history", lambda y, t: y - trend(t))
    future = fitted.withColumn("residuals", residuals).withColumn("next", F.explode(F.sequence(F.lit(0), F.lit(11))))
    seasonal = added(F.filter("residuals", lambda _, t: t % 12 == F.col("next"))) / (n // 12)
    return future.select(
        "service",
        (100 * (last_year + 1) + 1 + F.col("next")).cast("int").alias("month"),
        F.greatest(trend(F.col("next") + n) + seasonal, F.lit(0.0)).cast("decimal(30,2)").alias("forecast_total"),
    )
