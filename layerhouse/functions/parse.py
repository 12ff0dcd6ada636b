"""Lenient typing rules for the text columns of the staging feeds.

Each rule is a plain column expression (regex check, then ``try_cast``), so it
runs inside whole-stage code generation and never raises on bad text: a value
that does not follow the rule becomes NULL. Nothing depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a value: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
# Integer text: optional sign, digits, optional fraction that is cut off.
INT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Money text: optional sign, digits, optional fraction; no exponent or comma.
MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Time text: a full date, optionally ' ' or 'T' and a time with optional fraction.
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"
# Epoch milliseconds that map into timestamps of years 0001..9999.
EPOCH_MS_MIN = -62135596800000
EPOCH_MS_MAX = 253402300799999
EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends (a character set, not a regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty text as NULL."""
    s = strip_space(c)
    return F.when(s != "", s)


def label(c: Column | str) -> Column:
    """Trimmed, lower-cased label (services, tariffs); NULL stays NULL."""
    return F.lower(strip_space(c))


def int_text(c: Column | str, type_name: str = "int") -> Column:
    """Integer text to ``type_name``: '007'->7, ' 12.7 '->12, '1e3'->NULL.

    The fraction is cut toward zero; values out of range give NULL.
    """
    s = strip_space(c)
    return F.when(s.rlike(INT_TEXT), F.substring_index(s, ".", 1).try_cast(type_name))


def period_text(c: Column | str) -> Column:
    """Billing period: remove every '-', then the integer rule ('2019-03'->201903)."""
    return int_text(F.replace(_col(c), F.lit("-"), F.lit("")))


def money_text(c: Column | str) -> Column:
    """Plain decimal text to decimal(20,2), half away from zero; else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(MONEY_TEXT), s.try_cast("decimal(20,2)"))


def time_text(c: Column | str) -> Column:
    """'yyyy-MM-dd[( |T)HH:mm:ss[.f]]' to timestamp_ntz; impossible dates NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT), F.translate(c, "T", " ").try_cast("timestamp_ntz"))


def epoch_ms_value(c: Column | str) -> Column:
    """Epoch milliseconds as a long, by the integer rule."""
    return int_text(c, "bigint")


def epoch_millis_text(c: Column | str) -> Column:
    """Epoch-millisecond text to the UTC time of its whole seconds.

    Milliseconds are cut toward zero (1356998399999 -> 2012-12-31 23:59:59).
    The arithmetic is on zone-less timestamps, so the session zone is never used.
    """
    ms = epoch_ms_value(c)
    whole = ms - ms % 1000
    return F.when(
        ms.between(EPOCH_MS_MIN, EPOCH_MS_MAX),
        F.timestamp_add("MILLISECOND", whole, F.lit(EPOCH_NTZ).cast("timestamp_ntz")),
    )


def year_start(year: int) -> Column:
    """1 January of ``year`` at 00:00 as a zone-less timestamp literal."""
    return F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_year(ts: Column | str, year: int) -> Column:
    """Half-open range test on a timestamp, so it can be pushed to the scan."""
    ts = _col(ts)
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def in_years(ts: Column | str, first: int, last: int) -> Column:
    """``first <= year(ts) <= last`` as a half-open range."""
    ts = _col(ts)
    return (ts >= year_start(first)) & (ts < year_start(last + 1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one zone-less timestamp to another, built from their own
    fields (``timestamp_diff`` would pass through the session time zone)."""

    def of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts)

    start, end = _col(start), _col(end)
    days = F.date_diff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86400 + of_day(end) - of_day(start)


def hour_start(ts: Column | str) -> Column:
    """Start of the hour of a zone-less timestamp, built from its own fields
    (``date_trunc`` would pass through the session time zone)."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
