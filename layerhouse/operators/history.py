"""Type-2 histories and sessions built from windows over bounded partitions.

``change_versions`` turns ordered observations into versions with validity
intervals. ``sessions`` cuts each key's events into runs with bounded gaps;
it never sorts one key's events in a single task: events are windowed per
(key, time bucket) and only one summary row per bucket is carried across
buckets, so a key holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerhouse.functions.parse import hour_start, seconds_between
from layerhouse.session import stored


def change_versions(
    df: DataFrame, keys: list[str], order: list[str], value: str, start: str
) -> DataFrame:
    """Versions of ``value`` per ``keys``: one row where the value first appears
    or differs from the previous observation (in ``order``), with
    ``valid_from`` (the row's ``start``) and ``valid_to`` (the next version's).

    ``df`` should hold the distinct observations; a value taken again later
    starts a new version.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    starts = df.withColumn("_prev", F.lag(value).over(w)).where(
        ~F.col("_prev").eqNullSafe(F.col(value))
    )
    return starts.select(
        *keys,
        value,
        F.col(start).alias("valid_from"),
        F.lead(start).over(w).alias("valid_to"),
        *[c for c in order if c not in (start, value)],
    )


def sessions(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    measures: dict[str, Column],
    bucket=hour_start,
) -> DataFrame:
    """Sessions of ``events`` per ``key``: a new one starts at a key's first
    event and at every event more than ``gap_seconds`` after the previous one
    (a gap of exactly ``gap_seconds`` continues it).

    Returns ``key``, ``session_start``, ``session_end``, ``records`` and the
    given aggregate ``measures``. Events with NULL key or time are skipped.
    ``bucket`` maps a time to its bucket and must not decrease with time.
    """
    ev = events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).withColumn(
        "_bucket", bucket(F.col(ts))
    )
    # 1. Inside each (key, bucket): gaps to the previous event of the bucket.
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag(ts).over(in_bucket)
    gap_break = seconds_between(prev, ts) > gap_seconds
    marked = ev.withColumn("_break_at", F.when(prev.isNotNull() & gap_break, F.col(ts)))
    #    The last break at or before each event (a range frame, so events at the
    #    same instant agree). Stored, so that events are prepared and sorted once.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = stored(marked.withColumn("_inner", F.max("_break_at").over(running)), "session_events")
    # 2. One summary row per (key, bucket): first and last event, last inner break.
    summary = marked.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.max("_break_at").alias("_last_break"),
    )
    # 3. Across a key's buckets: does the bucket's first event open a session,
    #    and which session start is still open when the bucket ends.
    across = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(across)
    opens = prev_last.isNull() | (seconds_between(prev_last, "_first") > gap_seconds)
    summary = summary.withColumn("_opens_at", F.when(opens, F.col("_first")))
    summary = summary.withColumn(
        "_open_at_end", F.coalesce(F.col("_last_break"), F.col("_opens_at"))
    )
    upto_prev = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.last("_open_at_end", ignorenulls=True).over(upto_prev)
    summary = summary.withColumn("_carry_in", F.coalesce(F.col("_opens_at"), carry)).select(
        key, "_bucket", "_carry_in"
    )
    # 4. Each event's session start: the last inner break at or before it, else
    #    the session carried into its bucket.
    with_start = marked.join(summary, [key, "_bucket"])
    with_start = with_start.withColumn("session_start", F.coalesce("_inner", "_carry_in"))
    aggs = [F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("records")]
    aggs += [m.alias(name) for name, m in measures.items()]
    return with_start.groupBy(key, "session_start").agg(*aggs)
