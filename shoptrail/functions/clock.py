"""Date and time arithmetic on TIMESTAMP_NTZ columns.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_date,
    weekday,
    year,
)

GRAINS = ("day", "week", "month")
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def date_key(time: Column) -> Column:
    """Return `time` as an integer key in YYYYMMDDHH format."""
    day_key = (year(time).cast("bigint") * 100 + month(time)) * 100 + dayofmonth(time)
    return day_key * 100 + hour(time)


def day_name(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(DAY_NAMES)), weekday(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating fractional seconds."""
    return (end - start).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return ((time - timestamp_ntz_lit(_EPOCH)).cast("decimal(20,6)") * 1_000_000).cast(
        "bigint"
    )


def bucket_number(time: Column, width: timedelta) -> Column:
    """Return the index of the tumbling window containing `time`, counted from the Unix epoch.

    `width` is the window duration and must be a whole number of seconds.
    """
    day = time.cast("date")
    since_midnight = seconds_between(day.cast("timestamp_ntz"), time)
    epoch_seconds = unix_date(day).cast("bigint") * 86_400 + since_midnight
    return floor(epoch_seconds / int(width.total_seconds()))


def period_start(day: Column, grain: str) -> Column:
    """Truncate the date `day` to the start of its day, week (Monday) or month."""
    _validate_grain(grain)
    return day if grain == "day" else trunc(day, grain)


def periods_between(start: Column, end: Column, grain: str) -> Column:
    """Return the signed number of `grain` boundaries between the dates `start` and `end`."""
    _validate_grain(grain)
    if grain == "month":
        return (year(end) - year(start)) * 12 + month(end) - month(start)
    days = datediff(period_start(end, grain), period_start(start, grain))
    return days if grain == "day" else (days / 7).cast("int")


def _validate_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
