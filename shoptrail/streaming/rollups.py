"""Streaming aggregate tables that account for late-arriving rows."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.analytics import revenue
from shoptrail.functions.clock import hour_start
from shoptrail.functions.events import is_event_type
from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.ranking import ranking_order, top_k_per_group
from shoptrail.plans.working_tables import DAILY_ROLLUP
from shoptrail.schemas import UNKNOWN, Table
from shoptrail.star.cleaning import clean_amounts
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.streaming.journals import Journal, IntervalSet
from shoptrail.streaming.store import StreamStore

HOURLY_CATEGORY_REVENUE = Table(
    "hourly_category_revenue",
    {
        "event_hour": "timestamp_ntz",
        "main_category": "string",
        "purchases": "bigint",
        "revenue": "decimal(28,2)",
    },
)
TRENDING_PRODUCTS = Table(
    "trending_products",
    {
        "window_start": "timestamp_ntz",
        "position": "int",
        "product_id": "bigint",
        "views": "bigint",
    },
)
_PANE_VIEWS = Journal.of(
    "pane_views",
    {"pane_start": "timestamp_ntz", "product_id": "bigint", "views": "bigint"},
    "pane_start",
)


def daily_rollup(feed: DataFrame, store: StreamStore) -> DataStreamWriter:
    """Maintain `DAILY_ROLLUP` so that it matches the batch rollup of all events received so far.

    Spark keeps the running totals in state, bounded by the number of days, and emits updated rows.
    """

    def stage_batch(batch_df: DataFrame, scratch: Scratch) -> Change:
        updated_totals = scratch.keep(batch_df)
        return store.stage_upsert(
            DAILY_ROLLUP,
            updated_totals,
            updated_totals.select("event_date", "event_type"),
        )

    return store.writer(revenue.daily_rollup(clean_amounts(feed)), stage_batch)


def category_revenue(
    feed: DataFrame, store: StreamStore, products: DataFrame, categories: DataFrame
) -> DataStreamWriter:
    """Maintain `HOURLY_CATEGORY_REVENUE`. Purchases with no dimension match fall under `UNKNOWN`.

    Each batch is pre-aggregated by product before the lookup, so hot keys do not skew the join.
    """
    category_lookup = products.join(categories, "category_id").select(
        "product_id", "main_category"
    )

    def stage_batch(purchases: DataFrame, _: Scratch) -> Change:
        increments = (
            purchases.groupBy(
                hour_start(col("event_time")).alias("event_hour"), "product_id"
            )
            .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
            .join(category_lookup, "product_id", "left")
            .fillna(UNKNOWN, "main_category")
        )
        return store.stage_increments(
            HOURLY_CATEGORY_REVENUE, increments, ["event_hour", "main_category"]
        )

    purchases = clean_amounts(feed).where(
        is_event_type("purchase") & isnotnull("event_time")
    )
    return store.writer(
        purchases.select("event_time", "product_id", "price"), stage_batch
    )


def trending_products(
    feed: DataFrame,
    store: StreamStore,
    k: int = 10,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
) -> DataStreamWriter:
    """Maintain the `k` most viewed products per sliding window in `TRENDING_PRODUCTS`.

    View counts are stored once per pane, a tumbling window of length `slide`. Each batch appends
    its counts, and the affected windows are re-ranked from their panes.
    """
    if length % slide:
        raise ValueError("a window's length must be a multiple of its slide")
    start = col("window_start")
    window_start_expr = _window_start(col("pane_start"), length, slide).alias(
        "window_start"
    )

    def stage_batch(batch_df: DataFrame, scratch: Scratch) -> Change:
        pane_start_expr = _window_start(col("event_time"), slide, slide).alias(
            "pane_start"
        )
        counts = batch_df.groupBy(pane_start_expr, "product_id").agg(
            count("*").alias("views")
        )
        new_counts = scratch.keep(counts)
        affected_windows = scratch.keep(new_counts.select(window_start_expr).distinct())
        window_counts = (
            store.read_near(
                _PANE_VIEWS,
                IntervalSet.of(affected_windows, start, start + length - slide),
            )
            .union(new_counts)
            .select(window_start_expr, "product_id", "views")
            .join(affected_windows, "window_start", "left_semi")
            .groupBy("window_start", "product_id")
            .agg(F.sum("views").alias("views"))
        )
        ranked = top_k_per_group(
            window_counts, k, ["window_start"], ranking_order("views", "product_id")
        )
        writes = [
            partial(store.stage_entries, _PANE_VIEWS, new_counts),
            partial(store.stage_upsert, TRENDING_PRODUCTS, ranked, affected_windows),
        ]
        return sum(run_concurrently(store.spark, writes), Change())

    views = (
        feed.where(is_event_type("view")).select("event_time", "product_id").dropna()
    )
    return store.writer(views, stage_batch)


def _window_start(timestamp: Column, length: timedelta, slide: timedelta) -> Column:
    durations = (
        f"{duration.total_seconds():.0f} seconds" for duration in (length, slide)
    )
    return window(timestamp, *durations)["start"]
