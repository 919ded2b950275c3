"""Activity reports by user, brand, product and time. `events` can be raw events or facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.events import is_event_type, purchase_revenue, stage_counts
from shoptrail.functions.money import percent
from shoptrail.operators.ranking import ranking_order, top_k
from shoptrail.schemas import SESSION_KEY


def get_earliest_events(raw_events: DataFrame, k: int = 10) -> DataFrame:
    """Return the first `k` raw events by event time (nulls last), then by arrival order."""
    return raw_events.orderBy(asc_nulls_last("event_time"), "row_seq").limit(k)


def event_type_counts(events: DataFrame) -> DataFrame:
    """Count events per type, including unrecognized and null types."""
    return _count_by(events, "event_type", "total_events")


def top_users(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` users by event count across all types. Crawlers are not excluded."""
    return top_k(
        _count_by(events, "user_id", "total_events"), k, "total_events", "user_id"
    )


def top_brands(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` brands by event count, excluding null brands."""
    brand_counts = _count_by(events.dropna(subset="brand"), "brand", "total_events")
    return top_k(brand_counts, k, "total_events", "brand")


def top_viewed_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by view count. Null product ids are ranked as one group."""
    view_counts = _count_by(events.where(is_event_type("view")), "product_id", "views")
    return top_k(view_counts, k, "views", "product_id")


def hourly_activity(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count events per hour of day, sorted by hour."""
    return _count_by_hour(facts, dates, "total_events").orderBy("hour")


def hourly_purchases(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Count purchases per hour of day, sorted by count descending."""
    hourly_counts = _count_by_hour(
        facts.where(is_event_type("purchase")), dates, "purchase_count"
    )
    return hourly_counts.orderBy(*ranking_order("purchase_count", "hour"))


def weekday_hour_activity(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute distinct users, funnel stage counts, revenue and conversion per weekday and hour."""
    return (
        facts.join(dates, "date_key")
        .groupBy("day_of_week", "hour")
        .agg(
            count_distinct("user_id").alias("users"),
            *stage_counts(),
            purchase_revenue().alias("revenue"),
        )
        .withColumn("conversion_pct", percent(col("purchases"), col("views")))
    )


def session_summary(facts: DataFrame) -> DataFrame:
    """Compute duration, event counts and revenue per session. No inactivity timeout is applied."""
    start = F.min("event_time")
    end = F.max("event_time")
    return facts.groupBy(*SESSION_KEY).agg(
        start.alias("started_at"),
        end.alias("ended_at"),
        seconds_between(start, end).alias("duration_sec"),
        count("*").alias("events"),
        *stage_counts(),
        purchase_revenue().alias("revenue"),
    )


def _count_by(events: DataFrame, key: str, output_col: str) -> DataFrame:
    return events.groupBy(key).agg(count("*").alias(output_col))


def _count_by_hour(facts: DataFrame, dates: DataFrame, output_col: str) -> DataFrame:
    """Count facts per hour, pre-aggregating by `date_key` before joining the date dimension.

    The result (at most 24 rows) is coalesced to one partition so sorting it needs no shuffle.
    """
    by_hour = (
        _count_by(facts, "date_key", output_col).join(dates, "date_key").groupBy("hour")
    )
    return by_hour.agg(F.sum(output_col).alias(output_col)).coalesce(1)
