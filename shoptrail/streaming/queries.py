"""The streaming jobs, backfilled from a data folder's raw events.

Each query replays the events in several deliveries, restarting the job in between, and returns the
final state of the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.plans.run_log import count_rows_by_run
from shoptrail.plans.working_tables import DAILY_ROLLUP
from shoptrail.sources.tables import DataFolder
from shoptrail.storage.scratch import scratch_path
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import carts, feed, ingest, rollups, visits
from shoptrail.streaming.store import StreamStore


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files into an empty warehouse as they arrive, and return the row counts each one added."""
    root = scratch_path(spark)
    deliveries = feed.split_by_file(DataFolder(spark, data_dir).raw_events)
    feed.replay(
        deliveries, lambda stream: ingest.load_star(stream, Warehouse(spark, root))
    )
    return count_rows_by_run(Warehouse(spark, root))


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first occurrence of each event."""
    return _backfill(spark, data_dir, ingest.drop_repeats).read(
        ingest.DEDUPLICATED_EVENTS
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows to the accepted or quarantine table, and return the running counts per file."""
    return _backfill(spark, data_dir, ingest.monitor_quality).read(ingest.FILE_QUALITY)


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by day and event type, updating earlier days when late rows arrive."""
    return _backfill(spark, data_dir, rollups.daily_rollup).read(DAILY_ROLLUP)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly revenue per main category, using the stored dimension tables."""
    data = DataFolder(spark, data_dir)
    job = partial(
        rollups.category_revenue, products=data.products, categories=data.categories
    )
    return _backfill(spark, data_dir, job).read(rollups.HOURLY_CATEGORY_REVENUE)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed products per 24-hour window, sliding every six hours."""
    return _backfill(spark, data_dir, rollups.trending_products).read(
        rollups.TRENDING_PRODUCTS
    )


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits, split at inactivity gaps of over 30 minutes."""
    return _backfill(spark, data_dir, visits.track_visits).read(visits.VISITS)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts with no purchase in the following 24 hours, as of the end of the feed."""
    return (
        _backfill(spark, data_dir, carts.track_open_carts)
        .read(carts.OPEN_CARTS)
        .drop("row_seq")
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, StreamStore], DataStreamWriter],
) -> StreamStore:
    root = scratch_path(spark)
    deliveries = feed.split_by_arrival(DataFolder(spark, data_dir).raw_events)
    feed.replay(deliveries, lambda stream: job(stream, StreamStore(spark, root)))
    return StreamStore(spark, root)
