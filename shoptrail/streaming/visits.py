"""Sessionize each user's events into visits by inactivity gap. No session token is needed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.clock import bucket_number
from shoptrail.functions.events import is_event_type, purchase_revenue
from shoptrail.functions.money import amount
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.streaming.journals import Journal, IntervalSet
from shoptrail.streaming.store import StreamStore

IDLE_TIMEOUT = timedelta(minutes=30)

VISITS = Journal.of(
    "visits",
    {
        "user_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "events": "bigint",
        "purchases": "bigint",
        "revenue": "decimal(28,2)",
    },
    "started_at",
    "ended_at",
    retracts=True,
)


def track_visits(
    feed: DataFrame, store: StreamStore, idle_limit: timedelta = IDLE_TIMEOUT
) -> DataStreamWriter:
    """Maintain `VISITS`, replacing any stored visits that late rows extend or merge."""
    start = col("started_at")
    end = col("ended_at")

    def stage_batch(batch_df: DataFrame, scratch: Scratch) -> Change:
        partial_visits = scratch.keep(aggregate_partial_visits(batch_df, idle_limit))
        intervals = IntervalSet.of(partial_visits, start - idle_limit, end + idle_limit)
        existing_visits = scratch.keep(
            store.read_near(VISITS, intervals, partial_visits.select("user_id"))
        )
        merged = merge_visits(existing_visits.union(partial_visits), idle_limit)
        return store.stage_entries(VISITS, merged, replacing=existing_visits)

    return store.writer(
        feed.select("user_id", "event_time", "event_type", "price"), stage_batch
    )


def aggregate_partial_visits(
    events: DataFrame, idle_limit: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Pre-aggregate each user's raw events into `idle_limit` buckets, too short to span two visits.

    This leaves at most one row per user and bucket to sort, regardless of event volume.
    """
    return (
        events.dropna(subset=["user_id", "event_time"])
        .withColumn("price", when(is_event_type("purchase"), amount(col("price"))))
        .groupBy("user_id", bucket_number(col("event_time"), idle_limit))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("events"),
            count_if(is_event_type("purchase")).alias("purchases"),
            purchase_revenue().alias("revenue"),
        )
        .select(*VISITS.values.columns)
    )


def merge_visits(visits: DataFrame, idle_limit: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Merge each user's partial and full visits that overlap or are at most `idle_limit` apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        visits.withColumn(
            "after_pause", col("started_at") > max_previous_end + idle_limit
        )
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("events", "purchases", "revenue")),
        )
    )
    return VISITS.values.conform(merged)
