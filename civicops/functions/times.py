"""Time helpers that do not depend on the session time zone.

Day keys are derived from epoch microseconds, so a report gives the same UTC
dates whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant of UTC midnight at the start of ``day``."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse ``'YYYY-MM-DD HH:MM:SS'`` (UTC unless an offset is given) into an aware datetime."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime) -> int:
    moment = parse_instant(value)
    delta = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def day_start_before(as_of: str | dt.datetime, days: int) -> dt.datetime:
    """UTC midnight ``days`` days before the UTC date of ``as_of``."""
    moment = parse_instant(as_of)
    day = moment.date() - dt.timedelta(days=days)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def epoch_millis_to_ts(millis: Column) -> Column:
    return F.timestamp_millis(millis)


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format an instant as UTC text regardless of the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_day_key(ts: Column) -> Column:
    """The UTC date of an instant as the integer yyyyMMdd."""
    day = utc_date(ts)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
