"""Volume anomaly detection for feed outages and spikes, which row-level rules cannot catch."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    greatest,
    hour,
    lit,
    sort_array,
    transform,
    when,
)

from shoptrail.functions.clock import hour_start, timestamp_ntz_lit
from shoptrail.schemas import EVENT_TYPES

_ONE_HOUR = timedelta(hours=1)


def compute_volume_alerts(
    events: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    days: int = 21,
    limit: float = 5,
) -> DataFrame:
    """Compare hourly counts per event type with the same hour of day over the preceding `days`.

    `expected` is the median count of those hours, including hours with no events, and `spread` is
    their median absolute deviation (MAD), floored at 1. An hour is a `spike` or a `drop` if it
    deviates by more than `limit * spread`. For an even number of days, the upper median is used.
    """
    start = first_hour - timedelta(days=days)
    hour_spine = events.sparkSession.range((last_hour - start) // _ONE_HOUR + 1).select(
        (timestamp_ntz_lit(start) + col("id") * _ONE_HOUR).alias("event_hour"),
        explode(lit(list(EVENT_TYPES))).alias("event_type"),
        lit(0).alias("events"),
    )
    hourly_counts = (
        events.select(hour_start(col("event_time")).alias("event_hour"), "event_type")
        .where(
            col("event_hour").between(
                timestamp_ntz_lit(start), timestamp_ntz_lit(last_hour)
            )
        )
        .where(col("event_type").isin(*EVENT_TYPES))
        .withColumn("events", lit(1))
        .union(hour_spine)
        .groupBy("event_hour", "event_type")
        .agg(F.sum("events").alias("events"))
    )

    def median(values: Column | str) -> Column:
        return get(sort_array(values), days // 2)

    same_hour_window = Window.partitionBy("event_type", hour("event_hour")).orderBy(
        "event_hour"
    )
    history = collect_list("events").over(same_hour_window.rowsBetween(-days, -1))
    abs_deviations = transform("history", lambda count: F.abs(count - col("expected")))
    delta = col("events") - col("expected")
    threshold = limit * col("spread")
    status = (
        when(delta > threshold, "spike")
        .when(-delta > threshold, "drop")
        .otherwise("normal")
    )
    return (
        hourly_counts.withColumn("history", history)
        .where(col("event_hour") >= timestamp_ntz_lit(first_hour))
        .withColumn("expected", median("history"))
        .withColumn("spread", greatest(median(abs_deviations), lit(1)))
        .withColumn("verdict", status)
        .drop("history")
    )
