"""Retention policy: erase the events of long-inactive users and keep aggregates without user IDs."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from shoptrail.operators.lookups import look_up
from shoptrail.plans.compaction import find_unused_folders
from shoptrail.schemas import FACT_EVENTS, Table
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.storage.warehouse import LAST_EVENT_ID, Warehouse

log = logging.getLogger(__name__)

_GROUP_COLUMNS = {"event_date": "date", "product_id": "bigint", "event_type": "string"}

ERASED_TOTALS = Table(
    "erased_totals", {**_GROUP_COLUMNS, "events": "bigint", "value": "decimal(20,2)"}
)


def erase_inactive_users(
    warehouse: Warehouse, max_inactivity: timedelta = timedelta(days=30)
) -> list[str]:
    """Erase the facts of users last seen more than `max_inactivity` before the latest event overall.

    Their totals are appended to `ERASED_TOTALS` in the same commit, so an interruption or rerun
    never double-counts. Only folders containing erased rows are rewritten.

    Returns the warehouse's unreferenced fact folders. Erased rows remain on disk until those are
    deleted, which is left to their owner because a reader or a clone may still use them.
    """
    with Scratch(warehouse.spark) as scratch:
        last_seen = F.max("event_time").alias("last_seen")
        users_df = scratch.keep(warehouse.facts.groupBy("user_id").agg(last_seen))
        is_inactive = (
            col("last_seen")
            < users_df.agg(F.max("last_seen")).scalar() - max_inactivity
        )
        inactive_users_df = scratch.keep(users_df.where(is_inactive).select("user_id"))

        def join_inactive_users(
            facts_df: DataFrame, how: str = "left_semi"
        ) -> DataFrame:
            return look_up(facts_df, inactive_users_df, "user_id", "event_id", how)

        erased_counts = warehouse.count_by_part(
            FACT_EVENTS, warehouse.parts(FACT_EVENTS), join_inactive_users
        )
        if affected_parts := tuple(
            part for part, row_count in erased_counts.items() if row_count
        ):
            totals_df = _aggregate_daily_totals(
                join_inactive_users(warehouse.read_parts(FACT_EVENTS, affected_parts))
            )
            try:
                warehouse.publish(
                    warehouse.stage(ERASED_TOTALS, totals_df)
                    + warehouse.stage_rewrite(
                        FACT_EVENTS,
                        affected_parts,
                        lambda df: join_inactive_users(df, "anti"),
                    )
                    + Change(marks={LAST_EVENT_ID: warehouse.last_event_id()})
                )
            finally:
                warehouse.discard_unpublished()
    log.info("erased %d facts", sum(erased_counts.values()))
    return find_unused_folders(warehouse, [FACT_EVENTS])


def get_sales_history(warehouse: Warehouse) -> DataFrame:
    """Return totals of retained and erased facts by date, product and event type."""
    totals_df = _aggregate_daily_totals(warehouse.facts).withColumn("fate", lit("kept"))
    totals_df = totals_df.union(
        warehouse.read(ERASED_TOTALS).withColumn("fate", lit("erased"))
    )
    metrics = (
        F.sum(when(col("fate") == status, col(metric)).otherwise(0))
        .cast(ERASED_TOTALS.columns[metric])
        .alias(f"{status}_{metric}")
        for status in ("kept", "erased")
        for metric in ("events", "value")
    )
    return totals_df.groupBy(*_GROUP_COLUMNS).agg(*metrics)


def _aggregate_daily_totals(facts_df: DataFrame) -> DataFrame:
    grouped = facts_df.withColumn("event_date", to_date("event_time")).groupBy(
        *_GROUP_COLUMNS
    )
    return grouped.agg(count("*").alias("events"), F.sum("price").alias("value"))
