"""Runnable jobs: each takes a session and the folder holding the tables.

``source_dir`` holds one ``<name>.parquet`` per staging feed and control
table. Jobs that write tables do so into ``warehouse_dir``; when it is not
given, a new folder under the session's shared folder
(``spark.checkpoint.dir``) is used, so repeated runs never collide. Every job
returns a DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from layerhouse import schemas
from layerhouse.functions.parse import epoch_millis_text, in_year, int_text, money_text, period_text, time_text
from layerhouse.plans import (
    billing,
    issues,
    lake,
    layers,
    mart,
    predictive,
    quality,
    retention,
    subscribers,
    traffic,
    vault,
    vault_checks,
)
from layerhouse.session import run_dir
from layerhouse.sources.staging import read_control, read_feed, read_text_feed
from layerhouse.streaming import payments as stream_payments
from layerhouse.streaming import traffic as stream_traffic
from layerhouse.streaming.feeds import feed_files
from layerhouse.sources.warehouse import Warehouse

DEFAULT_YEAR = 2021
LAST_YEAR = 2023

CURRENT_CHARGES_SCHEMA = StructType(
    [f for f in schemas.ODS_BILLING.fields if f.name != "year"]
    + [StructField("period_year", IntegerType(), True)]
)
TARIFF_HISTORY_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType(), True),
        StructField("service", StringType(), True),
        StructField("tariff", StringType(), True),
        StructField("valid_from", IntegerType(), True),
        StructField("valid_to", IntegerType(), True),
    ]
)
PHONE_HISTORY_SCHEMA = StructType(
    [
        StructField("user_id", IntegerType(), True),
        StructField("phone", StringType(), True),
        StructField("valid_from", schemas.TS, True),
        StructField("valid_to", schemas.TS, True),
        StructField("is_current", BooleanType(), True),
    ]
)
TRAFFIC_DEDUP_SCHEMA = StructType(
    list(schemas.ODS_TRAFFIC.fields) + [StructField("copies", LongType(), True)]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("feed", StringType(), True),
        StructField("column_name", StringType(), True),
        StructField("raw_value", StringType(), True),
        StructField("occurrences", LongType(), True),
    ]
)


def _lake(spark: SparkSession, name: str, warehouse_dir: str | None):
    return lake.lake_warehouse(spark, warehouse_dir or run_dir(spark, name))


# ---------------------------------------------------------------- lake


def ods_billing_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Typed billing rows of one year (by charge creation), written to ``ods_billing``."""
    return lake.load_ods_year(_lake(spark, "ods_billing", warehouse_dir), source_dir, "billing", year)


def ods_issue_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Typed tickets closed in one year, written to ``ods_issue``."""
    return lake.load_ods_year(_lake(spark, "ods_issue", warehouse_dir), source_dir, "issue", year)


def ods_payment_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Typed payments of one year (by payment date), written to ``ods_payment``."""
    return lake.load_ods_year(_lake(spark, "ods_payment", warehouse_dir), source_dir, "payment", year)


def ods_traffic_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Typed traffic of one year (UTC event time), written to ``ods_traffic``."""
    return lake.load_ods_year(_lake(spark, "ods_traffic", warehouse_dir), source_dir, "traffic", year)


def dm_traffic_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Per-user download statistics of one year, from the stored typed traffic."""
    wh = _lake(spark, "dm_traffic", warehouse_dir)
    lake.load_ods_year(wh, source_dir, "traffic", year)
    return lake.load_dm_traffic_year(wh, year)


def lake_load_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """One yearly lake run; returns that year's traffic mart."""
    return lake.lake_load_year(_lake(spark, "lake", warehouse_dir), source_dir, year)


def lake_load_year_text_feeds(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """The yearly lake run over feeds that come as delimited text."""
    return lake.lake_load_year(_lake(spark, "lake-text", warehouse_dir), source_dir, year, reader=read_text_feed)


def lake_backfill(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Every yearly lake run 2012..``last_year`` in one job; returns the traffic mart."""
    return lake.lake_backfill(_lake(spark, "lake-backfill", warehouse_dir), source_dir, last_year)


def lake_partition_audit(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Rows in each year partition of the lake filled up to ``last_year``, and feed rows in none."""
    wh = _lake(spark, "lake-audit", warehouse_dir)
    lake.lake_backfill(wh, source_dir, last_year)
    return lake.partition_audit(wh, source_dir, lake.FIRST_LAKE_YEAR, last_year)


def inactive_subscriber_purge(
    spark, source_dir, first_active_year=LAST_YEAR, last_lake_year=2025, warehouse_dir=None
) -> DataFrame:
    """Fill lake and vault, then erase subscribers without rows since ``first_active_year``."""
    wh = _vault(spark, "retention", warehouse_dir)
    lake.lake_backfill(wh, source_dir, last_lake_year)
    vault.backfill(wh, source_dir, LAST_YEAR)
    return retention.purge_inactive(wh, first_active_year)


def ods_partition_replace(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Load typed traffic for 2019, 2020, 2019 again and 2012; return the table.

    Shows that a yearly load replaces only its own partition and that a
    rerun never appends.
    """
    wh = _lake(spark, "ods-replace", warehouse_dir)
    for year in (2019, 2020, 2019, 2012):
        lake.load_ods_year(wh, source_dir, "traffic", year)
    return wh.read("ods_traffic")


# --------------------------------------------------------------- vault


def _vault(spark: SparkSession, name: str, warehouse_dir: str | None):
    return vault.vault_warehouse(spark, warehouse_dir or run_dir(spark, name))


def refresh_ods_payment_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Delete-and-reload of one year of typed payments; a rerun never doubles rows."""
    wh = _lake(spark, "ods-payment-refresh", warehouse_dir)
    return lake.load_ods_year(wh, source_dir, "payment", year)


def vault_hashed_stage_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Payments of one year with business keys, hash keys, hashdiffs and audit dates."""
    return vault.load_stage_year(_vault(spark, "stage", warehouse_dir), source_dir, year)


def _keys(spark, source_dir, last_year, warehouse_dir, table):
    wh = _vault(spark, table, warehouse_dir)
    vault.backfill(wh, source_dir, last_year, satellites=(), keys=(table,))
    return vault.vault_table(wh, table)


def hub_user(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Hub of subscribers seen in payments 2018..``last_year``, with first load dates."""
    return _keys(spark, source_dir, last_year, warehouse_dir, "dds_hub_user")


def hub_billing(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Hub of billing periods seen in payments 2018..``last_year``."""
    return _keys(spark, source_dir, last_year, warehouse_dir, "dds_hub_billing")


def hub_paydoctype(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Hub of payment document types seen in payments 2018..``last_year``."""
    return _keys(spark, source_dir, last_year, warehouse_dir, "dds_hub_paydoctype")


def hub_account(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Hub of accounts seen in payments 2018..``last_year``."""
    return _keys(spark, source_dir, last_year, warehouse_dir, "dds_hub_account")


def link_payment(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Link of subscriber, account, billing period and document type combinations."""
    return _keys(spark, source_dir, last_year, warehouse_dir, vault.LINK.table)


def _satellite(spark, source_dir, last_year, warehouse_dir, sat, history):
    wh = _vault(spark, f"{sat.table}-{history}", warehouse_dir)
    vault.backfill(wh, source_dir, last_year, histories=(history,), satellites=(sat,), keys=())
    table = sat.table if history == "cumulative" else f"{sat.table}_batch"
    return vault.vault_table(wh, table)


def sat_user_info(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Phone satellite after the yearly runs 2018..``last_year`` (cumulative rule)."""
    return _satellite(spark, source_dir, last_year, warehouse_dir, vault.SAT_USER, "cumulative")


def sat_link_payment(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Payment-detail satellite after the yearly runs (cumulative rule)."""
    return _satellite(spark, source_dir, last_year, warehouse_dir, vault.SAT_PAYMENT, "cumulative")


def sat_user_info_batch(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Phone satellite with repeatable yearly runs (each run compares only its year)."""
    return _satellite(spark, source_dir, last_year, warehouse_dir, vault.SAT_USER, "batch")


def sat_link_payment_batch(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Payment-detail satellite with repeatable yearly runs."""
    return _satellite(spark, source_dir, last_year, warehouse_dir, vault.SAT_PAYMENT, "batch")


def _vault_upto(wh, source_dir, year):
    """The runs of 2018..year-1 as a backfill, then that of ``year``."""
    known = vault.backfill(wh, source_dir, year - 1, ahead=year) if year > vault.FIRST_VAULT_YEAR else None
    vault.run_year(wh, source_dir, year, known)


def vault_load_year(spark, source_dir, year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """One yearly vault run (after the runs of 2018..year-1); rows each table gained."""
    wh = _vault(spark, "vault-year", warehouse_dir)
    _vault_upto(wh, source_dir, year)
    return vault.rows_added(wh, year, year).select("table_name", "rows_added")


def vault_load_year_rerun(spark, source_dir, year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Rows each vault table holds after the runs 2018..``year`` and gains when the last one is repeated."""
    wh = _vault(spark, "vault-rerun", warehouse_dir)
    _vault_upto(wh, source_dir, year)
    return vault.run_year_again(wh, source_dir, year)


def vault_backfill(spark, source_dir, last_year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Catch-up of the vault 2018..``last_year``; rows appended per table and run."""
    wh = _vault(spark, "vault-backfill", warehouse_dir)
    vault.backfill(wh, source_dir, last_year)
    return vault.rows_added(wh, vault.FIRST_VAULT_YEAR, last_year)


def _full_vault(spark, source_dir, warehouse_dir, name):
    wh = _vault(spark, name, warehouse_dir)
    vault.backfill(wh, source_dir, LAST_YEAR)
    return wh


def sat_latest_versions(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Current phone version(s) per subscriber from the phone satellite, ties kept."""
    wh = _vault(spark, "sat-latest", warehouse_dir)
    vault.backfill(wh, source_dir, LAST_YEAR, satellites=(vault.SAT_USER,), keys=())
    return vault_checks.latest_versions(vault.vault_table(wh, "dds_sat_user_info"))


def pit_user_year(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Point-in-time table: phone satellite load date in force at each year start."""
    wh = _vault(spark, "pit", warehouse_dir)
    vault.backfill(wh, source_dir, LAST_YEAR, satellites=(vault.SAT_USER,), keys=("dds_hub_user",))
    return vault_checks.point_in_time(
        vault.vault_table(wh, "dds_hub_user"),
        vault.vault_table(wh, "dds_sat_user_info"),
        vault.FIRST_VAULT_YEAR,
        LAST_YEAR,
    )


def vault_orphans(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Link and satellite keys without a parent row (empty when consistent)."""
    return vault_checks.orphans(_full_vault(spark, source_dir, warehouse_dir, "orphans"))


def vault_hash_collisions(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Hash keys standing for more than one business key."""
    typed = vault.typed_payments_years(spark, source_dir, vault.FIRST_VAULT_YEAR, LAST_YEAR)
    return vault_checks.hash_collisions(vault.hash_payments(typed))


def vault_reconciliation(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Per year: typed payments against the payment satellite, to catch loss or doubles."""
    wh = _vault(spark, "reconcile", warehouse_dir)
    vault.backfill(wh, source_dir, LAST_YEAR, satellites=(vault.SAT_PAYMENT,), keys=())
    return vault_checks.reconciliation(
        vault.stage_years(wh, vault.FIRST_VAULT_YEAR, LAST_YEAR),
        vault.vault_table(wh, vault.SAT_PAYMENT.table),
        vault.FIRST_VAULT_YEAR,
        LAST_YEAR,
    )


# --------------------------------------------------- layers and mart


def _layers(spark, source_dir, warehouse_dir, name, last_year, plan=None):
    wh = layers.warehouse_for_layers(spark, warehouse_dir or run_dir(spark, name))
    ctx = layers.LoadContext(spark, source_dir, wh)
    layers.warehouse_load_years(ctx, plan or layers.read_plan(spark, source_dir), vault.FIRST_VAULT_YEAR, last_year)
    return wh


def layer_step_plan(spark, source_dir) -> DataFrame:
    """Ordered steps the metadata-driven load runs, from the control tables."""
    plan = layers.read_plan(spark, source_dir)
    return plan.select(*[f.name for f in schemas.STEP_PLAN.fields])


def load_layer(spark, source_dir, year=DEFAULT_YEAR, layer="ods", warehouse_dir=None) -> DataFrame:
    """Run one layer's registered steps for ``year``; the steps run and table sizes."""
    wh = layers.warehouse_for_layers(spark, warehouse_dir or run_dir(spark, f"layer-{layer}"))
    ctx = layers.LoadContext(spark, source_dir, wh)
    plan = layers.read_plan(spark, source_dir)
    dated = year if layer in layers.DATED_LAYERS else None
    done = layers.load_layer(ctx, plan, layer, dated)
    out = spark.createDataFrame([], "layer string, tbl_id long, tbl_name string, action string, table_rows long")
    for d in done:
        labels = [F.lit(d[c]).cast(out.schema[c].dataType).alias(c) for c in ("layer", "tbl_id", "tbl_name", "action")]
        out = out.unionByName(wh.read(d["tbl_name"]).agg(F.count(F.lit(1)).alias("table_rows")).select(*labels, "table_rows"))
    return out


def warehouse_load_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Every layer for 2018..``year`` in order; returns the payment fact of ``year``."""
    wh = _layers(spark, source_dir, warehouse_dir, "warehouse", year)
    return wh.read(mart.FACT).where(F.col("year") == year)


def warehouse_table_year(spark, source_dir, table, layer, fill, clear=None, year=LAST_YEAR, warehouse_dir=None) -> DataFrame:
    """Register one more target table by its statements, run every layer for
    2018..``year`` and return that table; see ``layers.run_statements``."""
    tables, types = (read_control(spark, source_dir, name) for name in ("f_meta_tables", "f_meta_type"))
    plan = layers.step_plan(layers.with_table(tables, types, table, layer, fill, clear), types)
    return _layers(spark, source_dir, warehouse_dir, f"warehouse-{table}", year, plan).read(table)


def mart_stage_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Work table of one year's distinct payments with business keys."""
    wh = _layers(spark, source_dir, warehouse_dir, "mart-stage", year)
    return mart.work_table(wh).where(in_year(F.col("pay_date"), year))


def mart_dimensions(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Billing-period and document-type dimensions after the runs 2018..2023."""
    wh = _layers(spark, source_dir, warehouse_dir, "mart-dims", LAST_YEAR)
    return mart.dimensions_view(wh)


def mart_fact_year(spark, source_dir, year=DEFAULT_YEAR, warehouse_dir=None) -> DataFrame:
    """Payment fact of one year: count and total per billing period and document type."""
    wh = _layers(spark, source_dir, warehouse_dir, "mart-fact", year)
    return wh.read(mart.FACT).where(F.col("year") == year)


def payment_fact_rollup(spark, source_dir) -> DataFrame:
    """Payment totals by year and document type, with per-year and grand totals."""
    payments = mart.payments_of_years(spark, source_dir, vault.FIRST_VAULT_YEAR, LAST_YEAR)
    return mart.fact_rollup(payments)


# -------------------------------------------------------------- quality


def staging_profile(spark, source_dir) -> DataFrame:
    """Rows, NULLs, blanks and values failing their typing rule, per feed column."""
    return quality.all_feeds(spark, source_dir, quality.profile)


def staging_bad_values(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Quarantine list of raw values failing typing, written to ``staging_quarantine``."""
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, "quarantine"))
    wh.declare("staging_quarantine", QUARANTINE_SCHEMA)
    wh.replace(quality.all_feeds(spark, source_dir, quality.bad_values), "staging_quarantine")
    return wh.read("staging_quarantine")


def staging_repeat_counts(spark, source_dir) -> DataFrame:
    """Exact repeated rows per feed."""
    return quality.all_feeds(spark, source_dir, quality.repeat_counts)


def billing_period_parse(spark, source_dir) -> DataFrame:
    """Raw billing-period texts and the integer period each becomes."""
    cols = [("stg_billing", "billing_period"), ("stg_payment", "billing_period")]
    return quality.raw_dictionary(spark, source_dir, cols, period_text, "period")


def money_parse(spark, source_dir) -> DataFrame:
    """Raw amount texts and the decimal(20,2) each becomes."""
    cols = [("stg_billing", "sum"), ("stg_payment", "sum")]
    return quality.raw_dictionary(spark, source_dir, cols, money_text, "amount")


def lenient_int_parse(spark, source_dir) -> DataFrame:
    """Raw integer texts and the 32-bit integer each becomes."""
    cols = [
        ("stg_traffic", "bytes_sent"),
        ("stg_traffic", "bytes_received"),
        ("stg_payment", "pay_doc_num"),
        ("stg_issue", "user_id"),
    ]
    return quality.raw_dictionary(spark, source_dir, cols, int_text, "value")


def timestamp_text_parse(spark, source_dir) -> DataFrame:
    """Raw date-time texts and the timestamp each becomes."""
    cols = [
        ("stg_billing", "created_at"),
        ("stg_payment", "pay_date"),
        ("stg_issue", "start_time"),
        ("stg_issue", "end_time"),
    ]
    return quality.raw_dictionary(spark, source_dir, cols, time_text, "ts")


def epoch_millis_parse(spark, source_dir) -> DataFrame:
    """Raw traffic epoch texts and the UTC event time each becomes."""
    cols = [("stg_traffic", "timestamp")]
    return quality.raw_dictionary(spark, source_dir, cols, epoch_millis_text, "event_ts")


# ------------------------------------------------------------- billing


def _charges(spark, source_dir) -> DataFrame:
    return lake.typed_feed(spark, source_dir, "billing")


def _payments(spark, source_dir) -> DataFrame:
    return lake.typed_feed(spark, source_dir, "payment")


def monthly_billing_by_service(spark, source_dir) -> DataFrame:
    """Revenue mart: charges, total and users per billing month and service."""
    return billing.monthly_by_service(_charges(spark, source_dir))


def billing_payment_balance(spark, source_dir) -> DataFrame:
    """Billed against paid per subscriber and billing month."""
    return billing.payment_balance(_charges(spark, source_dir), _payments(spark, source_dir))


def billing_cross_year_charges(spark, source_dir) -> DataFrame:
    """Charges created in another year than the month they bill."""
    return billing.cross_year_charges(_charges(spark, source_dir))


def billing_current_charges(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Upsert all charges into the current-charges table; latest charge per key wins."""
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, "current-charges"))
    wh.declare("billing_current_charges", CURRENT_CHARGES_SCHEMA, "period_year")
    merged = billing.upsert_current_charges(wh, "billing_current_charges", _charges(spark, source_dir))
    return merged.drop("period_year")


def revenue_running_total(spark, source_dir) -> DataFrame:
    """Monthly charges per service with the running total since the first month."""
    return billing.running_totals(_charges(spark, source_dir))


def unpaid_periods(spark, source_dir) -> DataFrame:
    """Billing months with a positive bill and no payment for that month."""
    return billing.unpaid(_charges(spark, source_dir), _payments(spark, source_dir))


def tariff_history(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Type-2 tariff history per subscriber and service, written as a table."""
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, "tariff-history"))
    wh.declare("tariff_history", TARIFF_HISTORY_SCHEMA)
    wh.replace(billing.tariff_history(_charges(spark, source_dir)), "tariff_history")
    return wh.read("tariff_history")


def tariff_changes(spark, source_dir) -> DataFrame:
    """Tariff moves per year, service and (from, to) pair."""
    return billing.tariff_changes(billing.tariff_history(_charges(spark, source_dir)))


# -------------------------------------------------------------- issues


def _tickets(spark, source_dir) -> DataFrame:
    return lake.typed_feed(spark, source_dir, "issue")


def issue_resolution_stats(spark, source_dir) -> DataFrame:
    """Closed tickets per year and service and how long they took."""
    return issues.resolution_stats(_tickets(spark, source_dir), vault.FIRST_VAULT_YEAR, LAST_YEAR)


def open_issue_backlog(spark, source_dir) -> DataFrame:
    """Tickets still open at each year end 2018..2023, per service."""
    raw = read_feed(spark, source_dir, "stg_issue").distinct()
    return issues.backlog(lake.typed_issue(raw), vault.FIRST_VAULT_YEAR, LAST_YEAR)


def issue_title_counts(spark, source_dir) -> DataFrame:
    """Ticket volume per normalised subject and year opened."""
    return issues.title_counts(_tickets(spark, source_dir))


def issue_near_duplicates(spark, source_dir) -> DataFrame:
    """Pairs of one subscriber's tickets with nearly the same description."""
    return issues.near_duplicates(_tickets(spark, source_dir))


# ------------------------------------------------------------- traffic


def _traffic(spark, source_dir) -> DataFrame:
    return lake.typed_years(spark, source_dir, "traffic", vault.FIRST_VAULT_YEAR, LAST_YEAR)


def traffic_daily_usage(spark, source_dir) -> DataFrame:
    """Per subscriber and UTC day: records, bytes and devices."""
    return traffic.daily_usage(_traffic(spark, source_dir))


def traffic_top_users_year(spark, source_dir) -> DataFrame:
    """The ten heaviest downloaders of each year."""
    return traffic.top_users(_traffic(spark, source_dir))


def traffic_device_usage_year(spark, source_dir) -> DataFrame:
    """Per device and year: users, records, bytes and addresses."""
    return traffic.device_usage(_traffic(spark, source_dir))


def traffic_sessions(spark, source_dir) -> DataFrame:
    """Usage sessions per subscriber (gaps of at most 30 minutes)."""
    return traffic.usage_sessions(_traffic(spark, source_dir))


def traffic_distinct_devices_approx(spark, source_dir) -> DataFrame:
    """Approximate distinct devices per subscriber and year."""
    return traffic.distinct_devices_approx(_traffic(spark, source_dir))


def traffic_bytes_quantiles_approx(spark, source_dir) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bytes received per year."""
    return traffic.bytes_quantiles_approx(_traffic(spark, source_dir))


def traffic_daily_active_users_approx(spark, source_dir) -> DataFrame:
    """Approximate distinct active subscribers per UTC day."""
    return traffic.daily_active_users_approx(_traffic(spark, source_dir))


def traffic_dedup(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Typed traffic 2018..2023 with exact repeats collapsed, written by year."""
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, "traffic-dedup"))
    wh.declare("traffic_dedup", TRAFFIC_DEDUP_SCHEMA, "year")
    years = range(vault.FIRST_VAULT_YEAR, LAST_YEAR + 1)
    wh.overwrite_partitions(traffic.dedup(_traffic(spark, source_dir)), "traffic_dedup", years)
    return wh.read("traffic_dedup")


def user_phone_scd2(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Type-2 phone history per subscriber from payments 2018..2023, written as a table."""
    wh = Warehouse(spark, warehouse_dir or run_dir(spark, "phone-history"))
    wh.declare("user_phone_scd2", PHONE_HISTORY_SCHEMA)
    payments = vault.typed_payments_years(spark, source_dir, vault.FIRST_VAULT_YEAR, LAST_YEAR)
    wh.replace(subscribers.phone_history(payments), "user_phone_scd2")
    return wh.read("user_phone_scd2")


def traffic_by_phone_version(spark, source_dir) -> DataFrame:
    """Traffic attributed to the phone each subscriber had at event time."""
    payments = vault.typed_payments_years(spark, source_dir, vault.FIRST_VAULT_YEAR, LAST_YEAR)
    return traffic.by_phone_version(_traffic(spark, source_dir), subscribers.phone_history(payments))


# --------------------------------------------------------- subscribers


def user_year_profile(spark, source_dir) -> DataFrame:
    """One row per subscriber and year: charges, payments, traffic, closed tickets."""
    return subscribers.year_profile(
        _charges(spark, source_dir),
        _payments(spark, source_dir),
        lake.typed_feed(spark, source_dir, "traffic"),
        _tickets(spark, source_dir),
        vault.FIRST_VAULT_YEAR,
        LAST_YEAR,
    )


def shared_identity_groups(spark, source_dir) -> DataFrame:
    """Subscribers tied together by shared accounts or phone numbers."""
    return subscribers.shared_identity_groups(read_feed(spark, source_dir, "stg_payment"))


def payment_doc_conflicts(spark, source_dir) -> DataFrame:
    """Payment documents sent more than once with different amounts."""
    return subscribers.doc_conflicts(_payments(spark, source_dir))


# ----------------------------------------------------------- streaming


def traffic_stream_to_ods(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Stream raw traffic into the typed, year-partitioned table (quarantining
    unreadable times); returns the typed table once the feed is read."""
    wh = stream_traffic.stream_warehouse(spark, warehouse_dir or run_dir(spark, "traffic-stream"))
    stream_traffic.run_all(stream_traffic.ingest(wh, feed_files(source_dir, "stg_traffic")))
    return wh.read(stream_traffic.ODS)


def traffic_hourly_usage_stream(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Streaming hourly usage per subscriber; late records count in their own hour."""
    wh = stream_traffic.stream_warehouse(spark, warehouse_dir or run_dir(spark, "hourly-stream"))
    stream_traffic.run_all([stream_traffic.hourly_usage(wh, feed_files(source_dir, "stg_traffic"))])
    return stream_traffic.hourly_view(wh)


def dm_traffic_stream(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """The per-user yearly traffic mart kept current from the traffic stream."""
    wh = stream_traffic.stream_warehouse(spark, warehouse_dir or run_dir(spark, "mart-stream"))
    stream_traffic.run_all([stream_traffic.traffic_mart(wh, feed_files(source_dir, "stg_traffic"))])
    return wh.read(stream_traffic.MART)


def payment_stream_dedup(spark, source_dir, warehouse_dir=None) -> DataFrame:
    """Stream payments into the typed table, dropping exact resends."""
    wh = stream_payments.stream_warehouse(spark, warehouse_dir or run_dir(spark, "payment-stream"))
    stream_traffic.run_all([stream_payments.ingest_distinct(wh, feed_files(source_dir, "stg_payment"))])
    return wh.read(stream_payments.ODS)


# ---------------------------------------------------------- predictive


def traffic_anomaly_users(spark, source_dir) -> DataFrame:
    """Subscriber-days whose download volume is far outside their own usual days."""
    return predictive.anomalous_days(_traffic(spark, source_dir))


def traffic_user_clusters(spark, source_dir) -> DataFrame:
    """K-means usage segments of (subscriber, year) profiles."""
    return predictive.segment(predictive.usage_profiles(_traffic(spark, source_dir)))


def churn_prediction(spark, source_dir, last_train_year=LAST_YEAR - 2) -> DataFrame:
    """Probability that a subscriber active in a year has no charges or traffic the next year."""
    profile = user_year_profile(spark, source_dir)
    return predictive.churn_scores(predictive.churn_features(profile), last_train_year)


def payment_amount_forecast(spark, source_dir, last_year=LAST_YEAR) -> DataFrame:
    """Each service's payment total in every month after ``last_year``, from 2018 on."""
    payments = vault.typed_payments_years(spark, source_dir, vault.FIRST_VAULT_YEAR, last_year)
    attributed = predictive.attributed_payments(_charges(spark, source_dir), payments)
    return predictive.forecast(attributed, vault.FIRST_VAULT_YEAR, last_year)


def staging_feed(spark, source_dir, feed="stg_traffic") -> DataFrame:
    """One raw feed read under its declared text schema (no inference)."""
    return read_feed(spark, source_dir, feed)
