"""Minimal cleaning for analyses that need to retain nearly all events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, isnan, isnotnull, to_date

from shoptrail.functions.clock import day_name
from shoptrail.functions.money import amount, has_amount
from shoptrail.schemas import EVENT_COLUMNS, UNKNOWN


def clean_events(events_df: DataFrame) -> DataFrame:
    """Drop events with a null or NaN price.

    Duplicates, invalid event types and zero or negative prices are retained.
    """
    return events_df.where(isnotnull("price") & ~isnan("price"))


def clean_amounts(events_df: DataFrame) -> DataFrame:
    """Keep events whose price is a valid amount, rounding it to cents so that sums are exact."""
    price = col("price")
    return events_df.where(has_amount(price)).withColumn("price", amount(price))


def drop_exact_duplicates(events_df: DataFrame) -> DataFrame:
    """Select the nine event columns and deduplicate on all of them."""
    return events_df.select(*EVENT_COLUMNS).distinct()


def fill_unknown(events_df: DataFrame) -> DataFrame:
    """Fill null brands and category codes with the `UNKNOWN` placeholder."""
    return events_df.fillna(UNKNOWN, ["brand", "category_code"])


def add_time_features(events_df: DataFrame) -> DataFrame:
    """Add `event_date`, `event_hour` (0-23) and `day_of_week` (English day name)."""
    event_time = col("event_time")
    return events_df.withColumns(
        {
            "event_date": to_date(event_time),
            "event_hour": hour(event_time),
            "day_of_week": day_name(event_time),
        }
    )


def enrich(events_df: DataFrame) -> DataFrame:
    """Drop exact duplicates, fill null brands and category codes, and add time features."""
    return add_time_features(fill_unknown(drop_exact_duplicates(events_df)))
