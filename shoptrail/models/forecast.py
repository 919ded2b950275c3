"""Hourly traffic forecasting per main category."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    weekday,
    zeroifnull,
)

from shoptrail.functions.clock import hour_start, timestamp_ntz_lit, seconds_between
from shoptrail.functions.money import sum_where
from shoptrail.models.outcome import Predictions, report
from shoptrail.storage.scratch import materialize

LEVEL_WINDOW = timedelta(days=28)

_HOUR = timedelta(hours=1)
_WEEK = timedelta(days=7)
_KEYS = ["main_category", "event_hour"]


def forecast_hourly_traffic(
    facts: DataFrame, products: DataFrame, categories: DataFrame, start: datetime
) -> Predictions:
    """Forecast one week of hourly traffic from `start`, which must be aligned to the hour.

    Only events before `start` are used for training. Each forecast is the category's mean over the
    trailing `LEVEL_WINDOW`, multiplied by hour-of-day and day-of-week seasonal factors. The factors
    are computed across all categories, because per-category hourly counts are too noisy. Reports
    the mean absolute error of the model and of two baselines: the previous week and the flat mean.
    """
    hourly = materialize(
        facts.groupBy("product_id", hour_start(col("event_time")).alias("event_hour"))
        .count()
        .join(products.join(categories, "category_id"), "product_id")
        .groupBy("main_category", "event_hour")
        .agg(F.sum("count").alias("events"))
    )
    forecasts = materialize(
        _build_forecasts(
            hourly.where(col("event_hour") < timestamp_ntz_lit(start)), start
        )
        .join(hourly, _KEYS, "left")
        .withColumn("actual_events", zeroifnull("events"))
    )
    errors = forecasts.agg(
        _mean_absolute_error("forecast_events").alias("error"),
        _mean_absolute_error("week_before").alias("week_before_error"),
        _mean_absolute_error("flat_mean").alias("flat_mean_error"),
    )
    result = forecasts.select(*_KEYS, "actual_events", "forecast_events")
    return report("hourly traffic", result, errors.first().asDict())


def _build_forecasts(history: DataFrame, start: datetime) -> DataFrame:
    """Compute the model forecast and both baselines for each category and hour of the week."""
    hour = col("event_hour")
    window_hours = LEVEL_WINDOW / _HOUR
    history_hours = history.agg(
        seconds_between(F.min(hour), timestamp_ntz_lit(start)) / 3_600
    ).scalar()
    level = col("recent") / least(history_hours, lit(window_hours))
    return (
        history.groupBy("main_category")
        .agg(
            sum_where(
                col("events"), hour >= timestamp_ntz_lit(start - LEVEL_WINDOW)
            ).alias("recent")
        )
        .withColumn(
            "event_hour", _explode_hours(timestamp_ntz_lit(start), start + _WEEK)
        )
        .withColumns(_seasonal_columns())
        .join(_seasonal_factors(history, start, "hour"), "hour", "left")
        .join(_seasonal_factors(history, start, "weekday"), "weekday", "left")
        .fillna(1.0, ["hour_factor", "weekday_factor"])
        .join(history.withColumn("event_hour", hour + _WEEK), _KEYS, "left")
        .select(
            *_KEYS,
            (level * col("hour_factor") * col("weekday_factor")).alias(
                "forecast_events"
            ),
            zeroifnull("events").alias("week_before"),
            (col("recent") / window_hours).alias("flat_mean"),
        )
    )


def _mean_absolute_error(prediction_col: str) -> Column:
    return avg(F.abs(col(prediction_col) - col("actual_events")))


def _seasonal_columns() -> dict[str, Column]:
    return {"hour": F.hour("event_hour"), "weekday": weekday("event_hour")}


def _explode_hours(start: Column, end: datetime) -> Column:
    return explode(sequence(start, timestamp_ntz_lit(end - _HOUR), lit(_HOUR)))


def _seasonal_factors(history: DataFrame, end: datetime, season: str) -> DataFrame:
    """Compute shop-wide mean hourly events per `season` value, normalized to average 1."""
    first_hour = history.agg(F.min("event_hour").alias("first"))
    # Zero-fill hours with no events so that they count towards the means.
    all_hours = first_hour.select(_explode_hours(col("first"), end), lit(0))
    means = (
        history.select("event_hour", "events")
        .union(all_hours)
        .groupBy(_seasonal_columns()[season].alias(season))
        .agg((F.sum("events") / count_distinct("event_hour")).alias("mean"))
    )
    factor = col("mean") / means.agg(avg("mean")).scalar()
    return means.select(season, factor.alias(f"{season}_factor"))
