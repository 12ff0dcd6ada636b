"""As-of (validity interval) join with salting against heavy keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    ts: str,
    salt_from: list[Column | str],
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Match each event to the interval of its key with
    ``valid_from <= ts`` and (``valid_to`` NULL or ``ts < valid_to``).

    The event side may hold a key with a third of all rows, so it is split
    into ``salts`` slices by a hash of ``salt_from``; the interval side (a few
    rows per key) is copied once per slice. Each slice of a heavy key then
    goes to its own task. Events without a matching interval are dropped.
    """
    ev = events.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), F.lit(salts)).cast("int"))
    iv = intervals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    cond = (
        (ev[key] == iv[key])
        & (ev["_salt"] == iv["_salt"])
        & (iv["valid_from"] <= ev[ts])
        & (iv["valid_to"].isNull() | (ev[ts] < iv["valid_to"]))
    )
    return ev.join(iv, cond, "inner").drop(iv[key]).drop(ev["_salt"]).drop(iv["_salt"])
