"""Dimensional payment mart fed from the vault.

- Work table ``dm_tmp_payment``: the year's distinct payments flattened from
  the payment satellite, the link and the hubs (business keys as text).
- Dimensions ``dm_dim_billing_period`` and ``dm_dim_pay_doc_type``: append
  the values not seen before; ``first_year`` is the run that first saw them.
- Fact ``dm_fct_payment``: payment count and total per billing period and
  document type, one partition per year.

A payment is a distinct (user, account, billing period, document type,
document number, date, amount); exact resends count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from layerhouse import schemas
from layerhouse.functions.hashing import business_key, hash_of, packed
from layerhouse.functions.parse import in_year, in_years
from layerhouse.plans import lake, vault
from layerhouse.session import stored
from layerhouse.sources.warehouse import Warehouse

WORK = "dm_tmp_payment"
FACT = "dm_fct_payment"
DIMENSIONS = {
    "billing_period": ("dm_dim_billing_period", "billing_period_key"),
    "pay_doc_type": ("dm_dim_pay_doc_type", "pay_doc_type_key"),
}

_S = StringType()
WORK_SCHEMA = StructType(
    [
        StructField("user_key", _S, True),
        StructField("account_key", _S, True),
        StructField("billing_period_key", _S, True),
        StructField("pay_doc_type_key", _S, True),
        StructField("pay_doc_num", IntegerType(), True),
        StructField("pay_date", schemas.TS, True),
        StructField("sum", schemas.MONEY, True),
    ]
)
DIM_SCHEMA = StructType(
    [
        StructField("dim_pk", _S, True),
        StructField("key_value", _S, True),
        StructField("first_year", IntegerType(), True),
        StructField("run_year", IntegerType(), True),
    ]
)
FACT_SCHEMA = StructType(
    [
        StructField("billing_period_pk", _S, True),
        StructField("pay_doc_type_pk", _S, True),
        StructField("billing_period", IntegerType(), True),
        StructField("pay_doc_type", _S, True),
        StructField("payment_count", LongType(), True),
        StructField("payment_total", schemas.DecimalType(30, 2), True),
        StructField("year", IntegerType(), True),
    ]
)


def declare_mart(wh: Warehouse) -> None:
    wh.declare(WORK, StructType([*WORK_SCHEMA.fields, StructField("run_year", IntegerType(), True)]), "run_year")
    for table, _ in DIMENSIONS.values():
        wh.declare(table, DIM_SCHEMA, "run_year")
    wh.declare(FACT, FACT_SCHEMA, "year")


def stage_from_vault(wh: Warehouse, year: int) -> DataFrame:
    """Distinct payments of ``year`` flattened from satellite, link and hubs.

    Most of a year's payments have links that came with that year. Only the others
    are joined with older links, so those need no shuffle while the others are few.
    """
    payments = (
        vault.vault_table(wh, vault.SAT_PAYMENT.table)
        .where(in_year(F.col("effective_date"), year))
        .select("pay_pk", "pay_doc_num", "pay_date", "sum")
        .withColumns(packed("pay_pk"))
        .repartition("pay_pk")
        .distinct()
    )
    keys = ("pay_pk", *vault.LINK.hub_pks)
    links = wh.read(vault.LINK.table)
    own, older = (links.where(of_year).select(*keys).withColumns(packed(*keys)) for of_year in (F.col("run_year") == year, F.col("run_year") != year))
    # Stored, so that the join is planned by how many they are.
    others = stored(payments.join(own, "pay_pk", "left_anti"), "payments-of-older-links")
    flat = payments.join(own, "pay_pk").unionByName(others.join(older, "pay_pk"))
    # Hubs of few keys first: they need no shuffle and shorten the rows for the next ones.
    for h in sorted(vault.HUBS, key=lambda h: h.entity in ("user", "account")):
        hub = vault.vault_table(wh, h.table).select(h.pk, h.key).withColumns(packed(h.pk))
        flat = flat.join(hub, h.pk)
    return flat.select(*[f.name for f in WORK_SCHEMA.fields])


def load_work_year(wh: Warehouse, year: int, clear: bool) -> None:
    """Put the payments of ``year`` into the work table, in place of all its
    rows (``clear``) or of those of an earlier run of that year."""
    rows = stage_from_vault(wh, year).withColumn("run_year", F.lit(year))
    if clear:
        wh.replace(rows, WORK)
    else:
        wh.overwrite_partition(rows, WORK, year)


def work_table(wh: Warehouse) -> DataFrame:
    """The work table without its run partition."""
    return wh.read(WORK).drop("run_year")


def distinct_payments(typed: DataFrame) -> DataFrame:
    """Distinct payments among typed payments whose four keys are present.

    Keys are trimmed text (user and period as their integer text); the
    amounts, dates and document numbers stay typed.
    """
    keyed = typed.select(
        business_key(F.col("user_id")).alias("user_key"),
        business_key(F.col("account")).alias("account_key"),
        business_key(F.col("billing_period")).alias("billing_period_key"),
        business_key(F.col("pay_doc_type")).alias("pay_doc_type_key"),
        "pay_doc_num",
        "pay_date",
        "sum",
    )
    present = (
        F.col("user_key").isNotNull()
        & F.col("account_key").isNotNull()
        & F.col("billing_period_key").isNotNull()
        & F.col("pay_doc_type_key").isNotNull()
    )
    return keyed.where(present).distinct()


def load_dimension(wh: Warehouse, dimension: str) -> None:
    """Append values of one dimension in the work table that it does not hold.

    A new value's ``first_year`` is the earliest payment year of that value in
    the work table, so the result is the same whether the work table holds
    one run's year or has been appended to across runs. Values already held
    are left out, so a run can repeat.
    """
    table, key = DIMENSIONS[dimension]
    work = wh.read(WORK)
    values = (
        work.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.min(F.year("pay_date")).alias("first_year"))
    )
    held = wh.read(table).select("key_value")
    new = values.join(held, "key_value", "left_anti").select(
        hash_of(F.col("key_value")).alias("dim_pk"),
        "key_value",
        "first_year",
        F.col("first_year").alias("run_year"),
    )
    wh.append(new, table)


def load_fact(wh: Warehouse, year: int) -> DataFrame:
    """Replace year ``year`` of the fact from the work table and the dimensions."""
    work = wh.read(WORK).where(in_year(F.col("pay_date"), year))
    agg = work.groupBy("billing_period_key", "pay_doc_type_key").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("sum").cast("decimal(30,2)").alias("payment_total"),
    )
    periods = wh.read(DIMENSIONS["billing_period"][0]).select(
        F.col("key_value").alias("billing_period_key"), F.col("dim_pk").alias("billing_period_pk")
    )
    doc_types = wh.read(DIMENSIONS["pay_doc_type"][0]).select(
        F.col("key_value").alias("pay_doc_type_key"), F.col("dim_pk").alias("pay_doc_type_pk")
    )
    fact = (
        agg.join(periods, "billing_period_key")
        .join(doc_types, "pay_doc_type_key")
        .select(
            "billing_period_pk",
            "pay_doc_type_pk",
            F.col("billing_period_key").cast("int").alias("billing_period"),
            F.col("pay_doc_type_key").alias("pay_doc_type"),
            "payment_count",
            "payment_total",
            F.lit(year).alias("year"),
        )
    )
    wh.overwrite_partition(fact, FACT, year)
    return wh.read(FACT).where(F.col("year") == year)


def dimensions_view(wh: Warehouse) -> DataFrame:
    """Both dimensions as (dimension, key_value, dim_pk, first_year)."""
    out = None
    for name, (table, _) in DIMENSIONS.items():
        d = wh.read(table).select(
            F.lit(name).alias("dimension"), "key_value", "dim_pk", "first_year"
        )
        out = d if out is None else out.unionByName(d)
    return out


def fact_rollup(payments: DataFrame) -> DataFrame:
    """Payment count and total by year and document type, per year, and overall."""
    grouped = payments.rollup(
        F.year("pay_date").alias("year"), F.col("pay_doc_type_key").alias("pay_doc_type")
    ).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("sum").cast("decimal(30,2)").alias("payment_total"),
        F.grouping_id().alias("_level"),
    )
    level = (
        F.when(F.col("_level") == 0, "type").when(F.col("_level") == 1, "year").otherwise("all")
    )
    return grouped.select(
        level.alias("level"),
        F.col("year").cast("int").alias("year"),
        "pay_doc_type",
        "payment_count",
        "payment_total",
    )


def payments_of_years(spark, source_dir: str, first: int, last: int) -> DataFrame:
    """Distinct payments with pay_date years ``first..last`` straight from the feed."""
    typed = lake.typed_feed(spark, source_dir, "payment").where(in_years(F.col("pay_date"), first, last))
    return distinct_payments(typed)
