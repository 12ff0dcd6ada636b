"""Data Vault over payments: hashed stage, hubs, payment link, satellites.

A yearly run refreshes the year's typed payments, replaces the year of the
hashed stage (load date 1 January of the year), appends new keys to the four
hubs and new combinations to the link, then appends to both satellites.

Hubs, the link and satellites are append-only tables partitioned by the run
that appended the rows. Hubs and the link append only keys they do not hold
yet, so repeating a run adds nothing.

Runs of satellites are numbered, 202301 being the first run of 2023. A run
writes its own partition from the rows of finished runs, and is recorded as
finished afterwards. So trying a failed run again replaces what it left, while
running a finished year once more is a run of its own, which appends what the
satellite rule then yields.

The satellite rule (``history="cumulative"``) follows the yearly loads it
replaces: the source is every stage row loaded up to the run date, the
"latest" rows are the satellite rows of keys in the source having the key's
newest load date (ties kept), and every distinct source row whose (key,
hashdiff) is not among them is appended. A value that was superseded is
therefore appended again by every later run, with its old load date.
``history="batch"`` compares only the run's own year with what was loaded
before it, so each run is repeatable.

The first backfill of a satellite works out all its cumulative runs at once, as
they follow from the stage alone; see ``satellite_runs``.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from layerhouse import schemas
from layerhouse.functions.hashing import business_key, hash_of, key_hash, keys_hash, packed, unpacked
from layerhouse.functions.parse import in_years
from layerhouse.operators.latest import latest_pairs
from layerhouse.plans import lake
from layerhouse.session import stored
from layerhouse.sources.warehouse import COMPRESSION, Warehouse

FIRST_VAULT_YEAR = 2018
RECORD_SOURCE = "stg_payment"
STAGE = "ods_payment_hashed"


@dataclass(frozen=True)
class Hub:
    table: str
    pk: str
    key: str
    entity: str


@dataclass(frozen=True)
class Link:
    table: str
    pk: str
    hub_pks: tuple[str, ...]


@dataclass(frozen=True)
class Satellite:
    table: str
    key: str
    hashdiff: str
    payload: tuple[str, ...]


HUBS = (
    Hub("dds_hub_user", "user_pk", "user_key", "user"),
    Hub("dds_hub_billing", "billing_period_pk", "billing_period_key", "billing_period"),
    Hub("dds_hub_paydoctype", "pay_doc_type_pk", "pay_doc_type_key", "pay_doc_type"),
    Hub("dds_hub_account", "account_pk", "account_key", "account"),
)
LINK = Link(
    "dds_link_payment",
    "pay_pk",
    ("user_pk", "account_pk", "billing_period_pk", "pay_doc_type_pk"),
)
SAT_USER = Satellite("dds_sat_user_info", "user_pk", "user_hashdiff", ("phone",))
SAT_PAYMENT = Satellite(
    "dds_sat_link_payment", "pay_pk", "pay_hashdiff", ("pay_doc_num", "pay_date", "sum")
)
SATELLITES = (SAT_USER, SAT_PAYMENT)
KEY_TABLES = tuple(h.table for h in HUBS) + (LINK.table,)
VAULT_TABLES = KEY_TABLES + tuple(s.table for s in SATELLITES)
#: The finished runs: a row for each table, year and repetition.
FINISHED = "dds_finished_runs"

_S = StringType()
_TS = schemas.TS
_RUN = StructField("run_year", IntegerType(), True)
_NUMBERED_RUN = StructField("run", IntegerType(), True)

STAGE_SCHEMA = StructType(
    [f for f in schemas.ODS_PAYMENT.fields if f.name != "year"]
    + [
        StructField(n, _S, True)
        for n in (
            "user_key",
            "user_pk",
            "billing_period_key",
            "billing_period_pk",
            "pay_doc_type_key",
            "pay_doc_type_pk",
            "account_key",
            "account_pk",
            "pay_pk",
            "user_hashdiff",
            "pay_hashdiff",
        )
    ]
    + [
        StructField("effective_date", _TS, True),
        StructField("load_date", _TS, True),
        StructField("record_source", _S, True),
        StructField("year", IntegerType(), True),
    ]
)

_AUDIT = [
    StructField("load_date", _TS, True),
    StructField("record_source", _S, True),
]


def _hub_schema(h: Hub) -> StructType:
    return StructType([StructField(h.pk, _S, True), StructField(h.key, _S, True), *_AUDIT, _RUN])


LINK_SCHEMA = StructType(
    [StructField(LINK.pk, _S, True)] + [StructField(p, _S, True) for p in LINK.hub_pks] + _AUDIT + [_RUN]
)


def _sat_schema(s: Satellite) -> StructType:
    types = {f.name: f.dataType for f in schemas.ODS_PAYMENT.fields}
    return StructType(
        [StructField(s.key, _S, True), StructField(s.hashdiff, _S, True)]
        + [StructField(p, types[p], True) for p in s.payload]
        + [StructField("effective_date", _TS, True)]
        + _AUDIT
        + [_NUMBERED_RUN]
    )


def declare_vault(wh: Warehouse) -> None:
    lake.declare_lake(wh)
    wh.declare(STAGE, STAGE_SCHEMA, "year")
    for h in HUBS:
        wh.declare(h.table, _hub_schema(h), "run_year")
    wh.declare(LINK.table, LINK_SCHEMA, "run_year")
    wh.declare(FINISHED, StructType([StructField("table_name", _S, True), _RUN]))
    for s in SATELLITES:
        wh.declare(s.table, _sat_schema(s), "run")
        wh.declare(f"{s.table}_batch", _sat_schema(s), "run")


def vault_warehouse(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root)
    declare_vault(wh)
    return wh


def public_columns(wh: Warehouse, table: str) -> list[str]:
    """A vault table's columns without its run partition."""
    return [f.name for f in wh.schema(table).fields if f.name not in ("run_year", "run")]


# ------------------------------------------------------------------ stage


def hash_payments(typed: DataFrame) -> DataFrame:
    """Business keys, hash keys, hashdiffs and audit columns of typed payments.

    ``typed`` has the typed payment columns and ``year`` (the pay_date year);
    the load date is 1 January of that year.
    """
    user_key = business_key(F.col("user_id"))
    period_key = business_key(F.col("billing_period"))
    doc_type_key = business_key(F.col("pay_doc_type"))
    account_key = business_key(F.col("account"))
    keyed = typed.select(
        *[F.col(f.name) for f in schemas.ODS_PAYMENT.fields if f.name != "year"],
        user_key.alias("user_key"),
        period_key.alias("billing_period_key"),
        doc_type_key.alias("pay_doc_type_key"),
        account_key.alias("account_key"),
        F.col("year"),
    )
    return keyed.select(
        *[F.col(f.name) for f in schemas.ODS_PAYMENT.fields if f.name != "year"],
        "user_key",
        key_hash(F.col("user_key")).alias("user_pk"),
        "billing_period_key",
        key_hash(F.col("billing_period_key")).alias("billing_period_pk"),
        "pay_doc_type_key",
        key_hash(F.col("pay_doc_type_key")).alias("pay_doc_type_pk"),
        "account_key",
        key_hash(F.col("account_key")).alias("account_pk"),
        keys_hash(
            F.col("user_key"), F.col("account_key"), F.col("billing_period_key"), F.col("pay_doc_type_key")
        ).alias("pay_pk"),
        hash_of(F.col("phone")).alias("user_hashdiff"),
        hash_of(
            F.col("pay_doc_num"), (F.col("pay_date"), _TS), (F.col("sum"), schemas.MONEY)
        ).alias("pay_hashdiff"),
        F.col("pay_date").alias("effective_date"),
        F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias(
            "load_date"
        ),
        F.lit(RECORD_SOURCE).alias("record_source"),
        F.col("year"),
    )


def by_user(payments: DataFrame) -> DataFrame:
    """Each task's payments by year and subscriber: equal keys and hashes that
    stand together take little room in files. Tables partitioned by year need
    the first part of that order anyway."""
    return payments.sortWithinPartitions("year", "user_id", "account", "phone")


def load_stage_year(wh: Warehouse, source_dir: str, year: int) -> DataFrame:
    """Refresh year ``year`` of ``ods_payment``, then of the hashed stage."""
    lake.load_ods_year(wh, source_dir, "payment", year)
    ods = wh.read("ods_payment").where(F.col("year") == year)
    wh.overwrite_partition(hash_payments(by_user(ods)), STAGE, year)
    return wh.read(STAGE).where(F.col("year") == year)


def load_stage_years(wh: Warehouse, source_dir: str, first: int, last: int) -> None:
    """Refresh years ``first..last`` of ``ods_payment`` and the stage, one scan each."""
    years = range(first, last + 1)
    rows = lake.typed_years(wh.spark, source_dir, "payment", first, last)
    # Each task writes a file a year; dealing the rows by year would shuffle them all.
    wh.overwrite_partitions(by_user(rows), "ods_payment", years, clustered=True)
    ods = wh.read("ods_payment").where(F.col("year").between(first, last))
    wh.overwrite_partitions(hash_payments(by_user(ods)), STAGE, years, clustered=True)


# -------------------------------------------------------------- hubs, link


def _stage_upto(wh: Warehouse, run_year: int) -> DataFrame:
    return wh.read(STAGE).where(F.col("year") <= run_year)


def _new_keys(wh: Warehouse, stage: DataFrame, table: str, pk: str, cols: list[str]) -> DataFrame:
    """Keys of ``stage`` the table does not hold yet, with their first load."""
    hashes = [c for c in cols if c.endswith("_pk")]
    rows = stage.where(F.col(pk).isNotNull()).select(*cols, "load_date").withColumns(packed(*hashes))
    if pk == LINK.pk:
        # Combinations seldom repeat: one shuffle serves the grouping and the join.
        rows = rows.repartition(pk)
    cand = (
        rows.groupBy(*cols)
        .agg(F.min("load_date").alias("load_date"))
        # Not aggregated: a text would make Spark sort the keys instead of hashing them.
        .withColumn("record_source", F.lit(RECORD_SOURCE))
    )
    existing = wh.read(table).select(pk).withColumns(packed(pk))
    # The first load has nothing to compare with, and a join would shuffle its keys again.
    new = cand.join(existing, on=pk, how="left_anti") if existing.inputFiles() else cand
    return new.withColumns(unpacked(*hashes))


def _load_keys(wh: Warehouse, table: str, pk: str, cols: list[str], first: int | None, last: int | None) -> None:
    """Append the keys of stage years ``first..last`` (None: all) that a table
    does not hold, each under the run of its first load year."""
    stage = wh.read(STAGE)
    if first is not None:
        stage = stage.where(F.col("year").between(first, last))
    new = _new_keys(wh, stage, table, pk, cols)
    wh.append(new.withColumn("run_year", F.year("load_date")), table)


def load_hub(wh: Warehouse, hub: Hub, first: int | None, last: int | None) -> None:
    """Append the business keys that stage years ``first..last`` bring."""
    _load_keys(wh, hub.table, hub.pk, [hub.pk, hub.key], first, last)


def load_link(wh: Warehouse, first: int | None, last: int | None) -> None:
    """Append the key combinations that stage years ``first..last`` bring."""
    _load_keys(wh, LINK.table, LINK.pk, [LINK.pk, *LINK.hub_pks], first, last)


# ------------------------------------------------------------- satellites


def _sat_source(stage: DataFrame, sat: Satellite) -> DataFrame:
    cols = [sat.key, sat.hashdiff, *sat.payload, "effective_date", "load_date", "record_source"]
    return stage.where(F.col(sat.key).isNotNull()).select(*cols).withColumns(packed(sat.key, sat.hashdiff))


def satellite_delta(
    stage: DataFrame, existing: DataFrame, sat: Satellite, run_year: int, history: str = "cumulative"
) -> DataFrame:
    """Rows run ``run_year`` appends to a satellite.

    ``stage`` is the hashed stage, ``existing`` the satellite rows of earlier runs.
    """
    key, hd = sat.key, sat.hashdiff
    existing = existing.withColumns(packed(key, hd))
    if history == "cumulative":
        run_date = F.make_timestamp_ntz(F.lit(run_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        source = _sat_source(stage.where(F.col("load_date") <= run_date), sat)
        newest_source = source.select(F.max("load_date")).scalar()
        in_scope = existing.where(F.col("load_date") <= newest_source).join(
            source.select(key).distinct(), on=key, how="left_semi"
        )
    elif history == "batch":
        source = _sat_source(stage.where(F.col("year") == run_year), sat)
        in_scope = existing
    else:
        raise ValueError(f"unknown history mode: {history}")
    latest = latest_pairs(in_scope, key, hd, "load_date")
    # Repeats are removed last: they are together after the join already.
    return source.join(latest, on=[key, hd], how="left_anti").distinct().withColumns(unpacked(key, hd))


def satellite_runs(stage: DataFrame, sat: Satellite, years: list[int]) -> DataFrame:
    """Distinct rows of ``stage`` with ``runs``: which of the cumulative runs
    ``years`` (ascending) append them to a satellite that is empty before.

    A run appends all rows so far of the (key, hashdiff) pairs that are not among
    the key's latest. All of this follows from the rows of one key, so they are
    shuffled once, by key.
    """
    key, hd = sat.key, sat.hashdiff
    rows = _sat_source(stage, sat).repartition(key).distinct().withColumn("_load", F.year("load_date"))
    of_pair, of_key = Window.partitionBy(key, hd), Window.partitionBy(key)
    # Of each row's pair: its newest load up to each run, then the newest one held.
    rows = rows.withColumns({f"_newest_{y}": F.max(F.when(F.col("_load") <= y, F.col("_load"))).over(of_pair) for y in years})
    rows = rows.withColumn("_held", F.lit(None).cast("int"))
    for y in years:
        rows = rows.withColumn("_latest", F.max("_held").over(of_key))
        lacking = F.col(f"_newest_{y}").isNotNull() & (F.col("_held").isNull() | (F.col("_held") < F.col("_latest")))
        rows = rows.withColumn(f"_run_{y}", F.when(lacking, F.lit(y)))
        rows = rows.withColumn("_held", F.when(F.col(f"_run_{y}").isNotNull(), F.col(f"_newest_{y}")).otherwise(F.col("_held")))
    runs = F.filter(F.array_compact(F.array(*[f"_run_{y}" for y in years])), lambda run: run >= F.col("_load"))
    return rows.withColumn("runs", runs).where(F.size("runs") > 0).drop(*[c for c in rows.columns if c.startswith("_")])


def first_runs(stage: DataFrame, sat: Satellite, years: list[int]) -> DataFrame:
    """``satellite_runs``, stored for the runs that will append the rows."""
    return stored(satellite_runs(stage, sat, years), f"{sat.table}-runs", compression=COMPRESSION)


def finished_runs(wh: Warehouse, table: str) -> Counter[int]:
    """How often each year has run for a table."""
    return Counter(r["run_year"] for r in wh.read(FINISHED).where(F.col("table_name") == table).collect())


def load_satellite(
    wh: Warehouse, sat: Satellite, run_year: int, history: str = "cumulative", known: DataFrame | None = None
) -> None:
    """Append what run ``run_year`` adds to a satellite.

    A year that finished before runs once more under the next number. With
    ``history="batch"`` it replaces its rows instead, compared with earlier years.
    ``known`` are rows of ``satellite_runs``, if they were worked out before.
    """
    table = sat.table if history == "cumulative" else f"{sat.table}_batch"
    runs = finished_runs(wh, table)
    if history == "cumulative":
        run = 100 * run_year + runs[run_year] + 1
        earlier = F.col("run").isin([100 * year + i + 1 for year, n in runs.items() for i in range(n)])
    else:
        run = 100 * run_year + 1
        earlier = F.col("run") < 100 * run_year
    if known is None:
        delta = satellite_delta(_stage_upto(wh, run_year), wh.read(table).where(earlier), sat, run_year, history)
    else:
        delta = known.where(F.array_contains("runs", run_year)).withColumns(unpacked(sat.key, sat.hashdiff))
    wh.overwrite_partition(delta, table, run)
    wh.append(wh.spark.createDataFrame([(table, run_year)], wh.schema(FINISHED)), FINISHED)


# ------------------------------------------------------------------- runs


def run_year(wh: Warehouse, source_dir: str, year: int, known: dict[Satellite, DataFrame] | None = None) -> None:
    """One yearly vault run; earlier years must have run already.

    After a failure between the satellites the next call finishes that run.
    ``known`` is what a backfill returned that looked ahead to this year.
    """
    load_stage_year(wh, source_dir, year)
    for h in HUBS:
        load_hub(wh, h, year, year)
    load_link(wh, year, year)
    runs = {s: finished_runs(wh, s.table)[year] for s in SATELLITES}
    for s in SATELLITES:
        if runs[s] == min(runs.values()):
            load_satellite(wh, s, year, known=(known or {}).get(s))


def run_year_again(wh: Warehouse, source_dir: str, year: int) -> DataFrame:
    """Repeat the finished run of ``year``; (table_name, rows_before, rows_added)."""
    before = wh.sizes(VAULT_TABLES)
    run_year(wh, source_dir, year)
    after = wh.sizes(VAULT_TABLES)
    rows = [(table, before[table], after[table] - before[table]) for table in VAULT_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before long, rows_added long")


def backfill(
    wh: Warehouse,
    source_dir: str,
    last: int,
    first: int = FIRST_VAULT_YEAR,
    histories: tuple[str, ...] = ("cumulative",),
    satellites: tuple[Satellite, ...] = SATELLITES,
    keys: tuple[str, ...] = KEY_TABLES,
    ahead: int | None = None,
) -> dict[Satellite, DataFrame]:
    """Every yearly run ``first..last`` in order, for the given tables.

    The typed payments, the stage, the hubs and the link are loaded for all
    years in one pass each; satellites depend on the order of the runs, so
    they are loaded year by year, ascending. Finished years of all tables are
    recorded: after a failure the next call continues with the first other one.

    ``ahead`` is the year after ``last``, if its run follows: its stage is loaded
    too, so that a first backfill works out that run of the satellites with its
    own ones. They are returned for ``run_year``.
    """
    done = {(r["table_name"], r["run_year"]) for r in wh.read(FINISHED).collect()}
    tables = {(s, h): s.table if h == "cumulative" else f"{s.table}_batch" for s in satellites for h in histories}
    left = [(y, s, h) for y in range(first, last + 1) for (s, h), t in tables.items() if (t, y) not in done]
    keys_left = [(t, y) for t in keys for y in range(first, last + 1) if (t, y) not in done]
    if satellites and not left and not keys_left:
        return {}
    if satellites:
        first = min([y for y, _, _ in left] + [y for _, y in keys_left])
    load_stage_years(wh, source_dir, first, ahead or last)
    for h in HUBS:
        if h.table in keys:
            load_hub(wh, h, first, last)
    if LINK.table in keys:
        load_link(wh, first, last)
    if keys_left:
        wh.append(wh.spark.createDataFrame(keys_left, wh.schema(FINISHED)), FINISHED)
    known = {}
    for s in satellites:
        runs = [y for y, of, h in left if of == s and h == "cumulative"] + ([ahead] if ahead else [])
        if len(runs) > 1 and not finished_runs(wh, s.table):
            known[s] = first_runs(_stage_upto(wh, runs[-1]), s, runs)
    for y, s, h in left:
        load_satellite(wh, s, y, h, known.get(s) if h == "cumulative" else None)
    return known


def rows_added(wh: Warehouse, first: int, last: int, tables=VAULT_TABLES) -> DataFrame:
    """(table_name, run_year, rows_added) for every table and run, zeros included."""
    spark = wh.spark
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("run_year"))
    parts = []
    for t in tables:
        rows = wh.read(t)
        numbered = "run" in rows.columns
        counts = (
            (rows.select((F.col("run") / 100).cast("int").alias("run_year")) if numbered else rows)
            .where(F.col("run_year").between(first, last))
            .groupBy("run_year")
            .agg(F.count(F.lit(1)).alias("rows_added"))
        )
        parts.append(
            years.join(counts, on="run_year", how="left").select(
                F.lit(t).alias("table_name"),
                F.col("run_year"),
                F.coalesce(F.col("rows_added"), F.lit(0)).cast("long").alias("rows_added"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vault_table(wh: Warehouse, table: str) -> DataFrame:
    """A vault table as users see it (without its run partition)."""
    return wh.read(table).select(*public_columns(wh, table))


def stage_years(wh: Warehouse, first: int, last: int) -> DataFrame:
    """Stage rows of years ``first..last``."""
    return wh.read(STAGE).where(F.col("year").between(first, last))


def typed_payments_years(spark: SparkSession, source_dir: str, first: int, last: int) -> DataFrame:
    """Typed payments with pay_date years ``first..last`` (not stored)."""
    return lake.typed_feed(spark, source_dir, "payment").where(in_years(F.col("pay_date"), first, last))
