"""Streaming ingestion jobs: loading, validation and deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.frames import any_of
from shoptrail.operators.ranking import first_per_group
from shoptrail.plans.incremental import Loader
from shoptrail.quality.rules import DEFAULT_RULES, ROW_FLAGS, QualityRules
from shoptrail.schemas import EVENT_KEY, RAW_EVENTS, Table
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming.journals import Journal, IntervalSet
from shoptrail.streaming.store import StreamStore, create_checkpointed_writer

DEDUPLICATED_EVENTS = Journal.of("first_copies", RAW_EVENTS.columns, "event_time")
ACCEPTED_EVENTS = Table("accepted_events", RAW_EVENTS.columns)
QUARANTINED_EVENTS = Table(
    "quarantined_events", {**RAW_EVENTS.columns, **dict.fromkeys(ROW_FLAGS, "boolean")}
)

_COUNT_COLUMNS = ("rows_accepted", "rows_quarantined", *ROW_FLAGS)
FILE_QUALITY = Table(
    "file_quality", {"source_file": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
)


def load_star(
    feed: DataFrame, warehouse: Warehouse, rules: QualityRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Load each source file into the star schema on arrival. A file must not span deliveries.

    Batch retries are idempotent: files marked complete in the load log are skipped.
    """
    loader = Loader(warehouse, rules)
    return create_checkpointed_writer(feed, warehouse).foreachBatch(
        lambda batch_df, _: loader.load_events(batch_df)
    )


def drop_repeats(feed: DataFrame, store: StreamStore) -> DataStreamWriter:
    """Append each event's first occurrence to `DEDUPLICATED_EVENTS`, however late duplicates arrive.

    Deliveries must arrive in `row_seq` order. Each batch is compared only with stored events that
    match one of its event times.
    """
    event_time = col("event_time")

    def stage_batch(batch_df: DataFrame, scratch: Scratch) -> Change:
        batch_times = scratch.keep(batch_df.select(event_time).distinct())
        existing_keys = store.read_near(
            DEDUPLICATED_EVENTS,
            IntervalSet.of(batch_times, event_time, event_time),
            batch_times,
        ).select(*EVENT_KEY)
        # Existing keys get a null `row_seq`, so they sort before their duplicates in the batch.
        candidates = existing_keys.unionByName(batch_df, allowMissingColumns=True)
        new_events = first_per_group(candidates, EVENT_KEY, ["row_seq"]).dropna(
            subset="row_seq"
        )
        return store.stage_entries(DEDUPLICATED_EVENTS, new_events)

    return store.writer(feed, stage_batch)


def monitor_quality(
    feed: DataFrame, store: StreamStore, rules: QualityRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Route each row to `ACCEPTED_EVENTS` or `QUARANTINED_EVENTS`, and count both in `FILE_QUALITY`.

    Only row-level rules apply, so duplicates are not treated as violations.
    """
    is_invalid = any_of(map(col, ROW_FLAGS))

    def stage_batch(batch_df: DataFrame, _: Scratch) -> Change:
        counts = batch_df.groupBy("source_file").agg(
            *map(count_if, (~is_invalid, is_invalid, *ROW_FLAGS))
        )
        counts = counts.toDF(*FILE_QUALITY.columns)
        writes = [
            partial(store.stage, ACCEPTED_EVENTS, batch_df.where(~is_invalid)),
            partial(store.stage, QUARANTINED_EVENTS, batch_df.where(is_invalid)),
            partial(store.stage_increments, FILE_QUALITY, counts, ["source_file"]),
        ]
        return sum(run_concurrently(store.spark, writes), Change())

    return store.writer(feed.withColumns(rules.row_flags()), stage_batch)
