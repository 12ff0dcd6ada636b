"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _sort_key(row):
    return tuple((k, round(x, 3) if isinstance(x, float) else x) for k, x in row)


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def same_rows(left, right, rel: float = 1e-6) -> tuple[bool, str]:
    """Compare two row lists as multisets; floats within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs: {x} vs {y}"
    return True, ""


def assert_matches_sql(df, con, sql: str, rel: float = 1e-6) -> None:
    """The DataFrame equals the DuckDB query result, as a multiset."""
    got = [tuple(r) for r in df.collect()]
    want = con.execute(sql).fetchall()
    ok, msg = same_rows(got, want, rel)
    assert ok, msg


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, through SQL ``EXPLAIN``."""
    df.createOrReplaceTempView("plan_probe")
    return df.sparkSession.sql("EXPLAIN FORMATTED SELECT * FROM plan_probe").first()[0]
