"""Retention: erase subscribers without recent activity from lake and vault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.functions.hashing import business_key, key_hash
from layerhouse.plans import lake, vault
from layerhouse.session import stored
from layerhouse.sources.warehouse import Warehouse

#: What a purge reports on. The hashed stage is purged too, as later vault runs read it.
REPORTED = (*lake.ODS_SCHEMAS, "dm_traffic", "dds_hub_user", vault.LINK.table, vault.SAT_USER.table, vault.SAT_PAYMENT.table)


def inactive_subscribers(wh: Warehouse, first_active_year: int) -> DataFrame:
    """(user_id) of the subscribers whose rows in the typed tables are all of
    years before ``first_active_year``. Rows without a subscriber tell nothing."""
    seen = None
    for table in lake.ODS_SCHEMAS:
        rows = wh.read(table).select("user_id", "year")
        seen = rows if seen is None else seen.union(rows)
    latest = seen.where("user_id is not null").groupBy("user_id").agg(F.max("year").alias("latest"))
    return latest.where(F.col("latest") < first_active_year).select("user_id")


def purge_inactive(wh: Warehouse, first_active_year: int) -> DataFrame:
    """Erase all rows of inactive subscribers; (table_name, rows_before, rows_erased).

    Partitions without such rows are not rewritten. The typed tables, which tell
    who is inactive, come last and the tables that others are found through come
    after those, so a purge that failed halfway can be run again.
    """
    before = wh.sizes(REPORTED)
    users = stored(inactive_subscribers(wh, first_active_year), "inactive")
    user_pks = stored(users.select(key_hash(business_key(F.col("user_id"))).alias("user_pk")), "inactive_keys")
    pay_pks = stored(wh.read(vault.LINK.table).join(user_pks, "user_pk", "left_semi").select("pay_pk"), "inactive_links")
    wh.delete_keys(vault.SAT_PAYMENT.table, "pay_pk", pay_pks)
    for table in (vault.SAT_USER.table, vault.LINK.table, "dds_hub_user", vault.STAGE):
        wh.delete_keys(table, "user_pk", user_pks)
    for table in ("dm_traffic", *lake.ODS_SCHEMAS):
        wh.delete_keys(table, "user_id", users)
    after = wh.sizes(REPORTED)
    rows = [(table, before[table], before[table] - after[table]) for table in REPORTED]
    return wh.spark.createDataFrame(rows, "table_name string, rows_before long, rows_erased long")
