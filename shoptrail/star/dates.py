"""Calendar columns for the hourly date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    month,
    weekday,
    year,
)

from shoptrail.functions.clock import date_key


def date_columns(sunday_first: bool) -> list[Column]:
    """Derive the `dim_date` columns from `event_hour`.

    `day_of_week` starts at 0 on Sunday if `sunday_first` is true, and on Monday otherwise.
    """
    event_hour = col("event_hour")
    date_parts = {
        "year": year(event_hour),
        "month": month(event_hour),
        "day": dayofmonth(event_hour),
        "hour": hour(event_hour),
        "day_of_week": (
            dayofweek(event_hour) - 1 if sunday_first else weekday(event_hour)
        ),
    }
    return [
        date_key(event_hour).alias("date_key"),
        event_hour,
        *(part.cast("smallint").alias(name) for name, part in date_parts.items()),
        coalesce(weekday(event_hour) >= 5, lit(False)).alias("is_weekend"),
    ]
