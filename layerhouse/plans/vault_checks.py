"""Reads and integrity checks over a loaded vault.

- ``latest_versions``: current satellite version(s) per key, ties kept.
- ``point_in_time``: for each hub key and year end, the satellite load date in force.
- ``orphans``: child keys without a parent row.
- ``hash_collisions``: hash keys standing for more than one business key.
- ``reconciliation``: per year, typed payments against satellite rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.hashing import packed, unpacked
from layerhouse.operators.latest import latest_rows
from layerhouse.plans import vault
from layerhouse.sources.warehouse import Warehouse


def _jan1(year_col) -> F.Column:
    return F.make_timestamp_ntz(year_col, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def latest_versions(sat_user: DataFrame) -> DataFrame:
    """Distinct phone versions of each user_pk having its newest load date."""
    rows = sat_user.select("user_pk", "user_hashdiff", "phone", "effective_date", "load_date")
    return latest_rows(rows, "user_pk", "load_date")


def point_in_time(hub_user: DataFrame, sat_user: DataFrame, first: int, last: int) -> DataFrame:
    """One row per hub key and snapshot year whose 1 January follows the key's load.

    ``sat_load_date`` is the newest satellite load date at or before that
    1 January (NULL if none). Each key meets only its own few load dates.
    """
    first_snapshot = F.year("load_date") + F.when(
        F.col("load_date") > _jan1(F.year("load_date")), 1
    ).otherwise(0)
    # A sequence would count downwards for keys that were loaded after the last snapshot.
    grid = hub_user.where(first_snapshot <= last).select(
        "user_pk",
        F.explode(F.sequence(F.greatest(F.lit(first), first_snapshot), F.lit(last))).alias(
            "snapshot_year"
        ),
    )
    loads = sat_user.select("user_pk", F.col("load_date").alias("sat_load_date")).distinct()
    cond = (grid.user_pk == loads.user_pk) & (loads.sat_load_date <= _jan1(grid.snapshot_year))
    return (
        grid.join(loads, cond, "left")
        .groupBy(grid.user_pk, grid.snapshot_year)
        .agg(F.max("sat_load_date").alias("sat_load_date"))
        .select("user_pk", F.col("snapshot_year").cast("int"), "sat_load_date")
    )


def orphans(wh: Warehouse) -> DataFrame:
    """(child_table, column_name, pk, rows) for child keys missing their parent."""
    link = vault.vault_table(wh, vault.LINK.table)
    checks = []
    hub_by_pk = {h.pk: h for h in vault.HUBS}
    for col in vault.LINK.hub_pks:
        parent = vault.vault_table(wh, hub_by_pk[col].table).select(F.col(col))
        checks.append(("link_payment", col, link, parent))
    hub_user = vault.vault_table(wh, "dds_hub_user").select(F.col("user_pk"))
    checks.append(("sat_user_info", "user_pk", vault.vault_table(wh, "dds_sat_user_info"), hub_user))
    link_pk = link.select(F.col("pay_pk"))
    checks.append(
        ("sat_link_payment", "pay_pk", vault.vault_table(wh, "dds_sat_link_payment"), link_pk)
    )
    out = None
    for child_table, col, child, parent in checks:
        # Counted first, so that a key that many rows share is compared once.
        missing = (
            child.where(F.col(col).isNotNull())
            .select(F.col(col).alias("pk"))
            .withColumns(packed("pk"))
            .groupBy("pk")
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(parent.toDF("pk").withColumns(packed("pk")), "pk", "left_anti")
            .withColumns(unpacked("pk"))
            .select(F.lit(child_table).alias("child_table"), F.lit(col).alias("column_name"), "pk", "rows")
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def hash_collisions(stage: DataFrame) -> DataFrame:
    """(entity, pk, keys) for hash keys computed from two or more business keys."""
    parts = [(h.entity, h.pk, [h.key]) for h in vault.HUBS] + [
        ("payment", "pay_pk", ["user_key", "account_key", "billing_period_key", "pay_doc_type_key"])
    ]
    out = None
    for entity, pk, keys in parts:
        found = (
            stage.where(F.col(pk).isNotNull())
            .select(pk, *keys)
            .distinct()
            .groupBy(pk)
            .agg(F.count(F.lit(1)).alias("keys"))
            .where(F.col("keys") > 1)
            .select(F.lit(entity).alias("entity"), F.col(pk).alias("pk"), "keys")
        )
        out = found if out is None else out.unionByName(found)
    return out


def reconciliation(stage: DataFrame, sat_payment: DataFrame, first: int, last: int) -> DataFrame:
    """Per year: typed rows, keyed rows, distinct payments and their total,
    and the payment-satellite rows loaded for that year."""
    spark = stage.sparkSession
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    rows = stage.groupBy("year").agg(
        F.count(F.lit(1)).alias("ods_rows"),
        F.count("pay_pk").alias("keyed_rows"),
    )
    distinct = (
        stage.where(F.col("pay_pk").isNotNull())
        .select("year", "pay_pk", "pay_hashdiff", "effective_date", "sum")
        .distinct()
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("distinct_payments"),
            F.sum("sum").cast("decimal(30,2)").alias("distinct_total"),
        )
    )
    loaded = (
        sat_payment.groupBy(F.year("load_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("sat_rows_loaded"))
    )
    out = years.join(rows, "year", "left").join(distinct, "year", "left").join(loaded, "year", "left")
    return out.select(
        "year",
        F.coalesce("ods_rows", F.lit(0)).cast("long").alias("ods_rows"),
        F.coalesce("keyed_rows", F.lit(0)).cast("long").alias("keyed_rows"),
        F.coalesce("distinct_payments", F.lit(0)).cast("long").alias("distinct_payments"),
        F.coalesce("sat_rows_loaded", F.lit(0)).cast("long").alias("sat_rows_loaded"),
        "distinct_total",
    )
