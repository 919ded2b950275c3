"""Flat tables for analysts, alongside the star schema. Each job creates or replaces its tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shoptrail.analytics import revenue
from shoptrail.schemas import EVENT_COLUMNS, RAW_EVENTS, Table
from shoptrail.star import cleaning
from shoptrail.storage.filesystem import Location, ManagedFolder
from shoptrail.storage.table_store import TableStore

_EXPORT_MARKER = "_EXPORT"

_TOTAL_COLUMNS = {"total_events": "bigint", "total_revenue": "decimal(28,2)"}

STAGING_EVENTS = Table("staging_events", RAW_EVENTS.columns)
CLEAN_EVENTS = Table("clean_events", {**EVENT_COLUMNS, "price": "decimal(18,2)"})
ENRICHED_EVENTS = Table(
    "enriched_events",
    {
        **EVENT_COLUMNS,
        "event_date": "date",
        "event_hour": "int",
        "day_of_week": "string",
    },
)
DAILY_SALES = Table("daily_sales", {"event_date": "date", **_TOTAL_COLUMNS})
DAILY_ROLLUP = Table(
    "daily_rollup", {"event_date": "date", "event_type": "string", **_TOTAL_COLUMNS}
)


def build_enriched_events(store: TableStore, events: DataFrame) -> DataFrame:
    """Enrich raw events, write them, and return the stored table."""
    return store.replace(ENRICHED_EVENTS, cleaning.enrich(events))


def build_daily_sales(store: TableStore, events: DataFrame) -> DataFrame:
    """Drop exact duplicates from raw events, write daily sales, and return the stored table."""
    return store.replace(
        DAILY_SALES, revenue.daily_sales(cleaning.drop_exact_duplicates(events))
    )


def build_daily_rollup(store: TableStore, events: DataFrame) -> DataFrame:
    """Stage raw events, then write the cleaned events and their rollup by day and event type."""
    return clean_and_roll_up(store, store.replace(STAGING_EVENTS, events))


def clean_and_roll_up(store: TableStore, staged_events: DataFrame) -> DataFrame:
    """Clean the staged events, then write them and their rollup by day and event type."""
    clean_events = store.replace(CLEAN_EVENTS, cleaning.clean_amounts(staged_events))
    return store.replace(DAILY_ROLLUP, revenue.daily_rollup(clean_events))


def export_parquet(store: TableStore, table: Table, path: str) -> None:
    """Export a stored table to `path` as a plain Parquet directory for external tools.

    Data is written to a temporary sibling directory and renamed once complete. A previous export
    is kept as a backup with a `_replaced` prefix. Raises `FileExistsError` if `path` is non-empty
    and is not a previous export.
    """
    target = Location(store.spark, path)
    parent, _, name = str(target).rpartition("/")
    is_non_empty = target.exists() and (target.file_names() or target.folder_names())
    if is_non_empty and not (target / _EXPORT_MARKER).exists():
        raise FileExistsError(f"{target} holds something other than an export")

    temp_dir = ManagedFolder(store.spark, parent, f"_draft-{name}-")
    try:
        store.read(table).write.parquet(str(temp_dir))
        (temp_dir / _EXPORT_MARKER).create_text(table.name)
        if target.exists():
            target.move_to(
                Location(store.spark, f"{parent}/_replaced-{name}-{uuid.uuid4().hex}")
            )
        temp_dir.move_to(target)
    finally:
        temp_dir.delete()
