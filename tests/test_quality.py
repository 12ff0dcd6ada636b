"""Staging profile, quarantine, repeat counts and raw-value dictionaries."""

from __future__ import annotations

import pytest

from layerhouse import jobs
from layerhouse.plans import quality_sql
from tests.compare import assert_matches_sql

CASES = [
    (jobs.staging_profile, quality_sql.STAGING_PROFILE_SQL),
    (jobs.staging_repeat_counts, quality_sql.STAGING_REPEAT_COUNTS_SQL),
    (jobs.billing_period_parse, quality_sql.BILLING_PERIOD_PARSE_SQL),
    (jobs.money_parse, quality_sql.MONEY_PARSE_SQL),
    (jobs.lenient_int_parse, quality_sql.LENIENT_INT_PARSE_SQL),
    (jobs.timestamp_text_parse, quality_sql.TIMESTAMP_TEXT_PARSE_SQL),
    (jobs.epoch_millis_parse, quality_sql.EPOCH_MILLIS_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql)


def test_bad_values(spark, sf_dir, duck, scratch_dir):
    df = jobs.staging_bad_values(spark, sf_dir, warehouse_dir=scratch_dir)
    assert_matches_sql(df, duck, quality_sql.STAGING_BAD_VALUES_SQL)


def test_documented_examples(spark):
    from pyspark.sql import functions as F

    from layerhouse.functions.parse import epoch_millis_text, int_text, money_text, period_text, time_text

    rows = [
        ("2019-03", "10.005", "007", "2019-03-04", "1356998399999"),
        ("201903", "-10.005", "12.7", "2019-02-30", "1356998400000"),
        ("2019/03", "1,5", "1e3", "2019-03", "0"),
        ("n/a", " 6.56 ", "3000000000", "04.03.2019", ""),
        (None, "18,09", " 42 ", "2019-03-04T10:11:12", "2021-09-29T07:03:10"),
    ]
    df = spark.createDataFrame(rows, "p string, m string, i string, t string, e string")
    got = df.select(
        period_text("p"), money_text("m").cast("string"), int_text("i"),
        time_text("t").cast("string"), epoch_millis_text("e").cast("string"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (201903, "10.01", 7, "2019-03-04 00:00:00", "2012-12-31 23:59:59"),
        (201903, "-10.01", 12, None, "2013-01-01 00:00:00"),
        (None, None, None, None, "1970-01-01 00:00:00"),
        (None, "6.56", None, None, None),
        (None, None, 42, "2019-03-04 10:11:12", None),
    ]
