"""A subscriber holding a third of all rows: results stay exact."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from layerhouse.operators.asof import interval_join
from layerhouse.operators.history import sessions


def _events():
    # Usage events made up for the test; user 1 holds a third of them.
    rnd = random.Random(11)
    t0 = datetime(2020, 12, 31, 20, 0)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rnd.randint(2, 200)
        ts = t0 + timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 5000]) * rnd.randint(0, 60))
        rows.append((user, ts, rnd.randint(0, 10_000)))
    rows.append((1, t0, None))
    return rows


def test_sessions_equal_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "user_id int, event_ts timestamp_ntz, bytes int")
    got = sessions(df, "user_id", "event_ts", 1800, {"total": F.sum(F.col("bytes").cast("long"))})
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["records"], r["total"]) for r in got.collect())
    want = []
    by_user: dict = {}
    for u, ts, b in rows:
        by_user.setdefault(u, []).append((ts, b))
    for u, evs in by_user.items():
        evs.sort(key=lambda e: e[0])
        start, last, n, total = evs[0][0], evs[0][0], 0, None
        for ts, b in evs:
            if (ts - last).total_seconds() > 1800:
                want.append((u, start, last, n, total))
                start, n, total = ts, 0, None
            last, n = ts, n + 1
            total = b if total is None else (total + b if b is not None else total)
        want.append((u, start, last, n, total))
    assert got == sorted(want)


def test_salted_interval_join_equals_brute_force(spark):
    rows = _events()
    events = spark.createDataFrame(rows, "user_id int, event_ts timestamp_ntz, bytes int")
    t0 = datetime(2020, 12, 31, 20, 0)
    versions = [
        (1, "A", t0, t0 + timedelta(hours=3)),
        (1, "B", t0 + timedelta(hours=3), None),
        (2, "C", t0 + timedelta(hours=1), None),
    ]
    iv = spark.createDataFrame(versions, "user_id int, phone string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = interval_join(events, iv, "user_id", "event_ts", ["event_ts", "bytes"])
    got = sorted((r["user_id"], r["event_ts"], r["phone"]) for r in got.collect())
    want = sorted(
        (u, ts, p)
        for u, ts, _ in rows
        for vu, p, vf, vt in versions
        if u == vu and vf <= ts and (vt is None or ts < vt)
    )
    assert got == want
