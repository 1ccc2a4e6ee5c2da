"""Calendar keys of epoch seconds, independent of the session time zone.

Spark's ``from_unixtime`` and ``TIMESTAMP`` casts read the session zone, so a
job's days would move with the cluster's settings. These expressions go
through ``TIMESTAMP_NTZ`` (wall-clock time with no zone attached) or plain
integer arithmetic instead, which gives the same answer in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utc(tz: str) -> bool:
    return tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC", "UTC+0", "GMT+0", "+00:00")


def local_datetime(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` of epoch seconds in zone ``tz``."""
    utc_wall = F.timestamp_add("SECOND", _col(epoch_s), F.expr(_EPOCH_NTZ))
    if is_utc(tz):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def epoch_day(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of epoch seconds in ``tz``; null for null input.

    In UTC this is integer arithmetic on the seconds (floor division by a
    day), which stays inside generated code and never builds a timestamp.
    """
    e = _col(epoch_s)
    if is_utc(tz):
        days = F.floor(e / F.lit(SECONDS_PER_DAY)).cast("int")
        return F.date_from_unix_date(days)
    return local_datetime(e, tz).cast("date")


def weekday_name(day: Column | str) -> Column:
    """Full English weekday name of a date, capitalised (``Saturday``); null for null.

    A CASE over ``dayofweek`` rather than an array lookup: indexing a literal
    array with a null index returns its last element in generated code, which
    would name every null day a Saturday.
    """
    dow = F.dayofweek(_col(day))
    expr = F.when(dow == F.lit(1), F.lit(WEEKDAY_NAMES[0]))
    for i, name in enumerate(WEEKDAY_NAMES[1:], start=2):
        expr = expr.when(dow == F.lit(i), F.lit(name))
    return expr


def local_time_text(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of epoch seconds in ``tz``.

    A ``TIMESTAMP_NTZ`` cast to text never consults the session zone, and
    whole seconds print without a fraction.
    """
    return local_datetime(epoch_s, tz).cast("string")


def day_iso(day: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a date."""
    return _col(day).cast("string")


def day_compact(day: Column | str) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.replace(_col(day).cast("string"), F.lit("-"), F.lit(""))


def hour_start(epoch_s: Column | str) -> Column:
    """Epoch seconds rounded down to a whole UTC hour."""
    e = _col(epoch_s)
    return e - F.pmod(e, F.lit(SECONDS_PER_HOUR))
