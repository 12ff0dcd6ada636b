"""Newest rows per key, keeping ties, without a per-key sort of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_pairs(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Distinct (key, value) pairs held by a row with its key's largest ``order``.

    Equal to ranking each key's rows by ``order`` descending and keeping every
    rank-1 row, then projecting (key, value); ties are kept. The pairs are
    reduced by a partial aggregate first, so a key with very many rows never
    lands whole in one window partition: only its distinct values do.
    """
    pairs = df.groupBy(key, value).agg(F.max(order).alias("_pair_max"))
    per_key = Window.partitionBy(key)
    return (
        pairs.withColumn("_key_max", F.max("_pair_max").over(per_key))
        .where(F.col("_pair_max") == F.col("_key_max"))
        .select(key, value)
    )


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows with their key's largest ``order`` (ties kept), as distinct rows.

    Repeats are removed first; the per-key maximum is a partial aggregate and
    the rows are matched back with an equi-join, so no key is ever collected
    into one task.
    """
    rows = df.distinct()
    newest = rows.groupBy(key).agg(F.max(order).alias("_key_max"))
    return (
        rows.join(newest, on=key, how="inner")
        .where(F.col(order) == F.col("_key_max"))
        .drop("_key_max")
    )
