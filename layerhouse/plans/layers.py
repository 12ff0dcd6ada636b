"""Metadata-driven warehouse load: the control tables decide what runs.

``f_meta_type`` names the layers and ``f_meta_tables`` registers each target
table under a layer with a fill statement and an optional clear statement.
A layer runs its registered tables in ascending id: a table with a clear
statement is cleared and refilled (its year, or whole), one without is
appended to; a table without a fill statement stops the run with an error
naming the table and the statement, leaving the earlier tables written.

Tables whose load is more than a statement (the typed store, the vault, the
mart) are bound to a Spark job, see ``STEPS``; their control rows decide which
jobs run, in what order, and whether they clear first. Any other table needs
nothing but its control row: its own statements run as Spark SQL over the
warehouse's tables, which are read by name. Only the control rows (a handful)
reach the driver.

Layers run in the order ods, hub, link, satellite, dmtmp, dmdim, dmfct;
ods, satellite, dmtmp and dmfct receive the run date, the others act on
everything loaded so far.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from layerhouse.plans import lake, mart, vault
from layerhouse.sources.staging import read_control
from layerhouse.sources.warehouse import Warehouse

LAYER_ORDER = ("ods", "hub", "link", "satellite", "dmtmp", "dmdim", "dmfct")
DATED_LAYERS = ("ods", "satellite", "dmtmp", "dmfct")


#: How statements name their target; the rest is a query or a condition for Spark.
FILL = re.compile(r"\s*insert\s+into\s+(?:table\s+)?\S+\s+((?:select|with)\b.*)", re.IGNORECASE | re.DOTALL)
CLEAR = re.compile(r"\s*(?:delete\s+from\s+\S+(?:\s+where\b(?P<condition>.*))?|truncate\s+(?:table\s+)?\S+)\s*", re.IGNORECASE | re.DOTALL)


class LayerStepError(RuntimeError):
    """A registered step could not run; names the table and its statement."""


def step_plan(meta_tables: DataFrame, meta_type: DataFrame) -> DataFrame:
    """Ordered steps of every layer: (layer, layer_order, tbl_id, tbl_name, step, action, dated).

    Tables registered under a layer that does not exist are never run.
    """
    order = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LAYER_ORDER, start=1))):
        order = F.when(F.col("type_name") == name, F.lit(i)).otherwise(order)
    joined = meta_tables.join(meta_type, meta_tables.tbl_type_id == meta_type.type_id, "inner")
    action = (
        F.when(F.col("tbl_fill_query").isNull(), "fail")
        .when(F.col("tbl_del_query").isNotNull(), "clear_fill")
        .otherwise("fill")
    )
    by_layer = Window.partitionBy("type_name").orderBy("tbl_id")
    return joined.select(
        F.col("type_name").alias("layer"),
        order.alias("layer_order"),
        "tbl_id",
        "tbl_name",
        F.rank().over(by_layer).cast("int").alias("step"),
        action.alias("action"),
        F.col("type_name").isin(*DATED_LAYERS).alias("dated"),
        "tbl_fill_query",
        "tbl_del_query",
    )


@dataclass
class LoadContext:
    """What a step job needs: the session, the feeds and the warehouse."""

    spark: SparkSession
    source_dir: str
    warehouse: Warehouse
    #: The year that the run's stage step loaded last; undated steps follow it.
    staged_year: int | None = None
    #: Satellite rows of first runs, by table, if they were worked out at once.
    known: dict[str, DataFrame] = field(default_factory=dict)


StepJob = Callable[[LoadContext, "int | None", bool], None]


def _ods_payment(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
    rows = lake.typed_year(ctx.spark, ctx.source_dir, "payment", run_year)
    if clear:
        ctx.warehouse.overwrite_partition(rows, "ods_payment", run_year)
    else:
        ctx.warehouse.append(rows, "ods_payment")


def _stage(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
    wh, ctx.staged_year = ctx.warehouse, run_year
    rows = vault.hash_payments(vault.by_user(wh.read("ods_payment").where(F.col("year") == run_year)))
    if clear:
        wh.overwrite_partition(rows, vault.STAGE, run_year)
    else:
        wh.append(rows, vault.STAGE)


def _key_years(ctx: LoadContext, table: str, run_year: int | None, clear: bool) -> tuple[int | None, int | None]:
    """The stage years that a key table loads: the run's own, as it holds
    earlier ones already; all, if it is cleared or no year was staged."""
    if clear:
        ctx.warehouse.clear(table)
    year = None if clear else run_year or ctx.staged_year
    return year, year


def _hub(hub: vault.Hub) -> StepJob:
    def job(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
        vault.load_hub(ctx.warehouse, hub, *_key_years(ctx, hub.table, run_year, clear))

    return job


def _link(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
    vault.load_link(ctx.warehouse, *_key_years(ctx, vault.LINK.table, run_year, clear))


def _satellite(sat: vault.Satellite) -> StepJob:
    def job(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
        if clear:
            ctx.warehouse.clear(sat.table)
        vault.load_satellite(ctx.warehouse, sat, run_year, known=ctx.known.get(sat.table))

    return job


def _work_table(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
    mart.load_work_year(ctx.warehouse, run_year, clear)


def _dimension(name: str) -> StepJob:
    def job(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
        if clear:
            ctx.warehouse.clear(mart.DIMENSIONS[name][0])
        mart.load_dimension(ctx.warehouse, name)

    return job


def _fact(ctx: LoadContext, run_year: int | None, clear: bool) -> None:
    mart.load_fact(ctx.warehouse, run_year)


STEPS: dict[str, StepJob] = {
    "ods_payment": _ods_payment,
    "ods_payment_hashed": _stage,
    **{h.table: _hub(h) for h in vault.HUBS},
    vault.LINK.table: _link,
    **{s.table: _satellite(s) for s in vault.SATELLITES},
    mart.WORK: _work_table,
    **{table: _dimension(name) for name, (table, _) in mart.DIMENSIONS.items()},
    mart.FACT: _fact,
}


def run_statements(ctx: LoadContext, table: str, fill: str, clear: str | None, run_year: int | None) -> None:
    """Clear and fill a table by its own statements.

    ``fill`` is ``insert into <table> select ...``, ``clear`` is ``delete from
    <table> [where ...]`` or ``truncate <table>``, both in Spark SQL. ``{0}``
    stands for the schema that holds the warehouse's tables and ``{1}`` for the
    run's timestamp, 1 January of its year, which undated layers do not have. The query's
    column names and types are those of the table; one with a column ``year``
    is partitioned by it.
    """
    wh = ctx.warehouse
    wh.publish(*wh.named_in(fill))
    names = [wh.database] + ([f"{run_year}-01-01 00:00:00"] if run_year else [])
    query = FILL.fullmatch(fill.format(*names))
    cleared = clear and CLEAR.fullmatch(clear.format(*names))
    if not query or (clear and not cleared):
        raise ValueError("fill by 'insert into ... select', clear by 'delete from' or 'truncate'")
    if not wh.declared(table):
        fields = ctx.spark.sql(query[1]).schema.fields
        wh.declare(table, StructType([StructField(f.name, f.dataType) for f in fields]), "year" if any(f.name == "year" for f in fields) else None)
    if cleared and cleared["condition"]:
        wh.delete_where(table, cleared["condition"])
    elif cleared:
        wh.clear(table)
    wh.publish(table)
    # Inserts bind by position.
    wh.append(ctx.spark.sql(query[1]).toDF(*wh.schema(table).names), table)


def with_table(meta_tables: DataFrame, meta_type: DataFrame, table: str, layer: str, fill: str, clear: str | None = None) -> DataFrame:
    """The control table with one more row, which registers ``table`` as the last
    step of ``layer``. See ``run_statements`` for ``fill`` and ``clear``."""
    last = meta_tables.agg(F.coalesce(F.max("tbl_id"), F.lit(0)).alias("last"))
    row = meta_type.where(F.col("type_name") == layer).crossJoin(last).select(
        (F.col("last") + 1).alias("tbl_id"), F.lit(table).alias("tbl_name"), F.col("type_id").alias("tbl_type_id"),
        F.lit(fill).alias("tbl_fill_query"), F.lit(clear).cast("string").alias("tbl_del_query"),
    )
    return meta_tables.unionByName(row)


def warehouse_for_layers(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root)
    vault.declare_vault(wh)
    mart.declare_mart(wh)
    return wh


def read_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return step_plan(
        read_control(spark, source_dir, "f_meta_tables"),
        read_control(spark, source_dir, "f_meta_type"),
    )


def plan_rows(plan: DataFrame) -> list:
    """The control rows of a step plan, in id order (a handful of rows)."""
    return plan.orderBy("tbl_id").select("layer", "tbl_id", "tbl_name", "action", "tbl_fill_query", "tbl_del_query").collect()


def load_layer(ctx: LoadContext, plan, layer: str, run_year: int | None) -> list[dict]:
    """Run one layer's steps in id order; returns what ran.

    ``plan`` is a step-plan DataFrame or its collected rows. A step without a
    fill statement raises before anything of it is cleared; the steps before
    it stay written.
    """
    rows = plan if isinstance(plan, list) else plan_rows(plan)
    steps = [r for r in rows if r["layer"] == layer]
    done = []
    for s in steps:
        if s["action"] == "fail":
            raise LayerStepError(
                f"fill statement of {s['tbl_name']} is empty; statement: {s['tbl_fill_query']!r}"
            )
        job = STEPS.get(s["tbl_name"])
        try:
            if job is None:
                run_statements(ctx, s["tbl_name"], s["tbl_fill_query"], s["tbl_del_query"], run_year)
            else:
                job(ctx, run_year, s["action"] == "clear_fill")
        except Exception as exc:
            raise LayerStepError(
                f"step for {s['tbl_name']} failed: {exc}; statement: {s['tbl_fill_query']!r}"
            ) from exc
        done.append({"layer": layer, "tbl_id": s["tbl_id"], "tbl_name": s["tbl_name"], "action": s["action"]})
    return done


def warehouse_load(ctx: LoadContext, plan, run_year: int) -> list[dict]:
    """One run of every layer in order for ``run_year``."""
    rows = plan if isinstance(plan, list) else plan_rows(plan)
    done = []
    for layer in LAYER_ORDER:
        dated = run_year if layer in DATED_LAYERS else None
        done.extend(load_layer(ctx, rows, layer, dated))
    return done


def _first_satellite_runs(ctx: LoadContext, rows: list, first: int, last: int) -> dict[str, DataFrame]:
    """The satellites' rows of the runs ``first..last``, where these follow from
    the feed alone: the warehouse is empty, and the plan stages payments before
    it appends to a satellite. Other satellites compare each run with what they hold."""
    wh = ctx.warehouse

    def steps(*names: str) -> list[tuple[str, str]]:
        return [(r["layer"], r["tbl_name"]) for r in rows if r["tbl_name"] in names and r["layer"] in LAYER_ORDER]

    staged = steps("ods_payment", vault.STAGE) == [("ods", "ods_payment"), ("ods", vault.STAGE)]
    if last == first or not staged or not wh.read("ods_payment").isEmpty() or not wh.read(vault.STAGE).isEmpty():
        return {}
    stage = vault.hash_payments(lake.typed_years(ctx.spark, ctx.source_dir, "payment", first, last))
    appended = {r["tbl_name"] for r in rows if r["action"] == "fill"}
    return {
        s.table: vault.first_runs(stage, s, list(range(first, last + 1)))
        for s in vault.SATELLITES
        if steps(s.table) == [("satellite", s.table)] and s.table in appended and not vault.finished_runs(wh, s.table)
    }


def warehouse_load_years(ctx: LoadContext, plan, first: int, last: int) -> None:
    """The runs of every layer for ``first..last``, year by year.

    In an empty warehouse the satellites' rows of all these runs are worked out
    once, as each run would compare all payments so far with the satellites.
    """
    rows = plan if isinstance(plan, list) else plan_rows(plan)
    ctx.known = _first_satellite_runs(ctx, rows, first, last)
    for year in range(first, last + 1):
        warehouse_load(ctx, rows, year)
    ctx.known = {}
