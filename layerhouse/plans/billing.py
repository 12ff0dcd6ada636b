"""Billing analytics: revenue marts, balances, re-issued charges, tariff history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.parse import label
from layerhouse.operators.history import change_versions
from layerhouse.operators.latest import latest_rows
from layerhouse.session import cut_lineage
from layerhouse.sources.warehouse import Warehouse

MONEY_TOTAL = "decimal(30,2)"


def monthly_by_service(charges: DataFrame) -> DataFrame:
    """Charges per billing month and normalised service (NULL service is a group)."""
    return (
        charges.where(F.col("billing_period").isNotNull())
        .groupBy("billing_period", label("service").alias("service"))
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.sum("sum").cast(MONEY_TOTAL).alias("total"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def payment_balance(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Billed and paid per (user, month) present in either feed; one shuffle.

    Both sides are tagged and unioned, then aggregated once, instead of a
    full outer join of two aggregates.
    """
    key_present = F.col("user_id").isNotNull() & F.col("billing_period").isNotNull()
    billed = charges.where(key_present).select(
        "user_id", "billing_period", F.col("sum").alias("_billed"), F.lit(None).cast("decimal(20,2)").alias("_paid")
    )
    paid = payments.where(key_present).select(
        "user_id", "billing_period", F.lit(None).cast("decimal(20,2)").alias("_billed"), F.col("sum").alias("_paid")
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    out = billed.unionByName(paid).groupBy("user_id", "billing_period").agg(
        F.coalesce(F.sum("_billed").cast(MONEY_TOTAL), zero).alias("billed"),
        F.coalesce(F.sum("_paid").cast(MONEY_TOTAL), zero).alias("paid"),
    )
    return out.withColumn("balance", (F.col("paid") - F.col("billed")).cast(MONEY_TOTAL))


def cross_year_charges(charges: DataFrame) -> DataFrame:
    """Charges whose creation year differs from the year of the month billed."""
    period_year = (F.col("billing_period") / 100).cast("int")
    month = F.col("billing_period") % 100
    typed = charges.where(F.col("billing_period").isNotNull() & F.col("created_at").isNotNull()).select(
        "user_id",
        period_year.alias("period_year"),
        month.alias("_month"),
        F.year("created_at").alias("created_year"),
        F.to_date("created_at").alias("_created_day"),
    )
    valid_year = F.col("period_year").between(1, 9998)
    month_after = F.add_months(
        F.make_date(F.col("period_year"), F.lit(1), F.lit(1)), F.col("_month")
    )
    days_after = F.when(valid_year, F.datediff(F.col("_created_day"), month_after))
    return (
        typed.where(F.col("period_year") != F.col("created_year"))
        .groupBy("period_year", "created_year")
        .agg(
            F.count(F.lit(1)).alias("charges"),
            F.count_distinct("user_id").alias("users"),
            F.max(days_after).cast("int").alias("max_days_after"),
        )
    )


def current_charges(charges: DataFrame) -> DataFrame:
    """Latest issued charge(s) per (user, month, service); exact repeats once."""
    keyed = charges.select(
        "user_id", "billing_period", label("service").alias("service"), "tariff", "sum", "created_at"
    ).where(
        F.col("user_id").isNotNull()
        & F.col("billing_period").isNotNull()
        & F.col("service").isNotNull()
        & F.col("created_at").isNotNull()
    )
    keyed = keyed.withColumn("_key", F.struct("user_id", "billing_period", "service"))
    return latest_rows(keyed, "_key", "created_at").drop("_key")


def upsert_current_charges(wh: Warehouse, table: str, incoming: DataFrame) -> DataFrame:
    """Merge charges into the current-charges table: per (user, month, service)
    only the latest issued charge stays.

    The table is partitioned by the billed year (``period_year``); only the
    years the incoming charges touch are read, merged and replaced. The merge
    is checkpointed into the shared folder first, so the write never reads
    the files it overwrites.
    """
    period_year = (F.col("billing_period") / 100).cast("int")
    years = [
        r[0]
        for r in incoming.where(F.col("billing_period").isNotNull())
        .select(period_year.alias("y"))
        .distinct()
        .collect()
    ]
    if not years:
        return wh.read(table)
    keyed = current_charges(incoming).withColumn("period_year", period_year)
    existing = wh.read(table).where(F.col("period_year").isin(*years))
    cols = [f.name for f in wh.schema(table).fields]
    merged = current_charges(existing.select(*cols).unionByName(keyed.select(*cols))).withColumn(
        "period_year", (F.col("billing_period") / 100).cast("int")
    )
    wh.overwrite_partitions(cut_lineage(merged), table, years)
    return wh.read(table)


def running_totals(charges: DataFrame) -> DataFrame:
    """Monthly totals per service with their running total since the first month."""
    monthly = (
        charges.where(F.col("billing_period").isNotNull())
        .groupBy(label("service").alias("service"), "billing_period")
        .agg(F.coalesce(F.sum("sum"), F.lit(0)).cast(MONEY_TOTAL).alias("month_total"))
    )
    upto = (
        Window.partitionBy("service")
        .orderBy("billing_period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("running_total", F.sum("month_total").over(upto).cast(MONEY_TOTAL))


def unpaid(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """(user, month) with a positive bill and no payment row for that month."""
    present = F.col("user_id").isNotNull() & F.col("billing_period").isNotNull()
    billed = (
        charges.where(present)
        .groupBy("user_id", "billing_period")
        .agg(F.sum("sum").cast(MONEY_TOTAL).alias("billed"))
        .where(F.col("billed") > 0)
    )
    paid = payments.where(present).select("user_id", "billing_period").distinct()
    return billed.join(paid, ["user_id", "billing_period"], "left_anti")


def tariff_history(charges: DataFrame) -> DataFrame:
    """Type-2 tariff versions per (user, service) by billing month."""
    pairs = (
        charges.select(
            "user_id", label("service").alias("service"), label("tariff").alias("tariff"), "billing_period"
        )
        .where(
            F.col("user_id").isNotNull()
            & F.col("billing_period").isNotNull()
            & F.col("service").isNotNull()
            & F.col("tariff").isNotNull()
        )
        .distinct()
    )
    versions = change_versions(
        pairs, ["user_id", "service"], ["billing_period", "tariff"], "tariff", "billing_period"
    )
    return versions.select("user_id", "service", "tariff", "valid_from", "valid_to")


def tariff_changes(history: DataFrame) -> DataFrame:
    """Moves from one tariff to another per year of the new version."""
    w = Window.partitionBy("user_id", "service").orderBy("valid_from", "tariff")
    moves = history.withColumn("from_tariff", F.lag("tariff").over(w)).where(
        F.col("from_tariff").isNotNull()
    )
    return moves.groupBy(
        (F.col("valid_from") / 100).cast("int").alias("year"),
        "service",
        "from_tariff",
        F.col("tariff").alias("to_tariff"),
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_id").alias("users"))
