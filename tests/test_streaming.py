"""Test late data, batch boundaries and crash recovery. Full feeds are covered in `test_queries`."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from shoptrail.plans.compaction import compact
from shoptrail.plans.working_tables import DAILY_ROLLUP
from shoptrail.schemas import DIM_CATEGORY, DIM_PRODUCT, FACT_EVENTS
from shoptrail.sql_definitions import get_sql_definition
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import carts, ingest, queries, rollups, visits
from shoptrail.streaming.feed import process_available_data, read_feed, replay
from shoptrail.streaming.journals import IntervalSet
from shoptrail.streaming.store import StreamStore
from tests.support import (
    assert_same_rows,
    at,
    event,
    raw_events,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)


class StreamingJobHarness:
    """Write event batches to a feed folder and restart a streaming job for each delivery."""

    def __init__(self, spark, folder, job, open_store=None):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.open_store = open_store or partial(StreamStore, period_days=1)
        self.first_seqs = count(0, 1_000)

    @property
    def store(self):
        return self.open_store(self.spark, self.folder / "store")

    def land(self, *events):
        first_seq = next(self.first_seqs)
        raw_events(self.spark, events, first_seq).write.parquet(
            f"{self.folder}/feed/{first_seq}"
        )

    def run(self, store=None):
        process_available_data(
            self.job(read_feed(self.spark, f"{self.folder}/feed"), store or self.store)
        )

    def deliver(self, *events):
        self.land(*events)
        self.run()

    def crash(self, table, after_publishing):
        """Run the job and inject a failure as it publishes `table`, before Spark commits the batch."""
        store = self.store
        original_publish = store.publish

        def publish_with_failure(change):
            should_fail = any(part.table == table.name for part in change.add)
            if after_publishing or not should_fail:
                original_publish(change)
            if should_fail:
                raise OSError("the machine went away")

        store.publish = publish_with_failure
        with pytest.raises(StreamingQueryException):
            self.run(store)


def revenue_without_dimensions(stream, store):
    return rollups.category_revenue(
        stream, store, *map(store.read, (DIM_PRODUCT, DIM_CATEGORY))
    )


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    "job, table, event_type, counted",
    [
        (rollups.daily_rollup, DAILY_ROLLUP, "view", "total_events"),
        (ingest.monitor_quality, ingest.FILE_QUALITY, "view", "rows_accepted"),
        (visits.track_visits, visits.VISITS, "view", "events"),
        (
            revenue_without_dimensions,
            rollups.HOURLY_CATEGORY_REVENUE,
            "purchase",
            "purchases",
        ),
        (rollups.trending_products, rollups.TRENDING_PRODUCTS, "view", "avg(views)"),
        (ingest.drop_repeats, ingest.DEDUPLICATED_EVENTS, "view", "count(*)"),
        (carts.track_open_carts, carts.OPEN_CARTS, "cart", "count(*)"),
        (ingest.load_star, FACT_EVENTS, "view", "count(*)"),
    ],
    ids=[
        "rollup",
        "quality",
        "visits",
        "revenue",
        "trending",
        "dedup",
        "carts",
        "star",
    ],
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, job, table, event_type, counted, after_publishing
):
    events = [event(event_type=event_type, event_time=at(seconds=n)) for n in range(3)]
    harness = StreamingJobHarness(
        spark, tmp_path, job, Warehouse if table is FACT_EVENTS else None
    )
    harness.land(*events[:2])
    harness.crash(table, after_publishing)
    harness.deliver(
        events[2] | {"source_file": "b.csv" if table is FACT_EVENTS else "a.csv"}
    )
    assert collect_sorted_rows(harness.store.read(table).selectExpr(counted)) == [(3,)]


@pytest.mark.parametrize(
    "job, table, query",
    [
        (visits.track_visits, visits.VISITS, queries.stream_user_visits),
        (carts.track_open_carts, carts.OPEN_CARTS, queries.stream_abandoned_carts),
        (
            rollups.trending_products,
            rollups.TRENDING_PRODUCTS,
            queries.stream_trending_products,
        ),
    ],
    ids=["visits", "carts", "trending"],
)
def test_result_is_independent_of_arrival_order(rough, tmp_path, job, table, query):
    store = StreamStore(rough.spark, tmp_path, period_days=1)
    out_of_order_events = rough.raw_events.withColumn(
        "delivery", pmod(F.hash("row_seq"), 4)
    )
    replay(out_of_order_events, lambda stream: job(stream, store))
    columns, expected = run_sql(get_sql_definition(query), rough.path)
    assert_same_rows(collect_sorted_rows(store.read(table), *columns), expected)


def test_redelivered_file_is_loaded_once(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.load_star, Warehouse)
    harness.deliver(event())
    harness.deliver(event(), event(source_file="b.csv"))
    assert collect_sorted_rows(harness.store.facts, "event_id", "run_id") == [
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_values(harness.store.load_log, "status") == [
        "success",
        "success",
    ]


def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.drop_repeats)
    harness.deliver(event(), event(price=1.0), event(event_time=None, user_id=None))
    harness.deliver(event(event_time=at(days=300)))
    harness.deliver(
        event(price=2.0), event(event_time=None, user_id=None), event(event_type="View")
    )
    assert collect_sorted_values(
        harness.store.read(ingest.DEDUPLICATED_EVENTS), "row_seq"
    ) == [0, 2, 1_000, 2_002]


def test_each_row_is_either_accepted_or_quarantined(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ingest.monitor_quality)
    harness.deliver(event(), event(), event(price=-1.0), event(price=float("nan")))
    assert collect_sorted_values(
        harness.store.read(ingest.ACCEPTED_EVENTS), "row_seq"
    ) == [0, 1]
    quarantined = harness.store.read(ingest.QUARANTINED_EVENTS)
    flags = collect_sorted_rows(
        quarantined, "row_seq", "bad_price", "null_critical_fields"
    )
    assert flags == [(2, True, False), (3, False, True)]


def test_late_event_merges_two_visits_without_rewriting_other_days(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, visits.track_visits)
    harness.deliver(
        *(event(event_time=time) for time in (at(), at(minutes=60), at(days=9)))
    )
    parts_before = set(harness.store.parts(visits.VISITS))
    harness.deliver(event(event_time=at(minutes=30), event_type="purchase"))
    assert collect_sorted_rows(harness.store.read(visits.VISITS)) == [
        (100, at(), at(minutes=60), 3, 1, 10),
        (100, at(days=9), at(days=9), 1, 0, 0),
    ]
    assert len(parts_before ^ set(harness.store.parts(visits.VISITS))) == 1


@pytest.mark.parametrize(
    "retention, folders", [(timedelta(), 2), (timedelta(hours=1), 3)]
)
def test_job_deletes_only_its_own_replaced_folders_after_retention_period(
    spark, tmp_path, retention, folders
):
    harness = StreamingJobHarness(spark, tmp_path, ingest.monitor_quality)
    harness.deliver(event())
    store = StreamStore(spark, tmp_path / "store", retention=retention)
    for _ in range(2):
        harness.land(event())
        harness.run(store)
    assert len(list(tmp_path.glob("store/file_quality/*"))) == folders
    assert collect_sorted_values(
        harness.store.read(ingest.FILE_QUALITY), "rows_accepted"
    ) == [3]


def test_new_event_extends_multi_day_visit(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, visits.track_visits)
    harness.deliver(*(event(event_time=at(minutes=30 * step)) for step in range(200)))
    harness.deliver(event(event_time=at(minutes=30 * 200)))
    assert collect_sorted_rows(
        harness.store.read(visits.VISITS), "started_at", "events"
    ) == [(at(), 201)]


def test_purchase_closes_carts_regardless_of_arrival_order(spark, tmp_path):
    def make_cart(product_id, **offset):
        return event(event_type="cart", product_id=product_id, event_time=at(**offset))

    def make_purchase(product_id, **offset):
        return make_cart(product_id, **offset) | {"event_type": "purchase"}

    harness = StreamingJobHarness(spark, tmp_path, carts.track_open_carts)
    harness.deliver(
        make_cart(1),
        make_cart(1, hours=2),
        make_purchase(2, hours=24),
        make_cart(3),
        make_cart(4),
    )
    assert collect_sorted_values(
        harness.store.read(carts.OPEN_CARTS), "product_id"
    ) == [1, 1, 3, 4]
    too_late = make_purchase(3, hours=24, microseconds=1)
    too_early = make_purchase(4, seconds=-1)
    harness.deliver(make_purchase(1, hours=24), make_cart(2), too_late, too_early)
    harness.deliver(make_cart(1), make_cart(3) | {"price": 1.0})
    open_carts = collect_sorted_rows(
        harness.store.read(carts.OPEN_CARTS), "product_id", "price"
    )
    assert open_carts == [(3, 10.0), (4, 10.0)]


def test_late_views_move_unranked_product_into_top_k(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, partial(rollups.trending_products, k=1)
    )
    harness.deliver(event(), event(), event(product_id=2))
    harness.deliver(event(event_time=at(days=30)))
    harness.deliver(event(product_id=2), event(product_id=2))
    ranked = collect_sorted_rows(harness.store.read(rollups.TRENDING_PRODUCTS))
    assert ranked[:4] == [(at(hours=hours), 1, 2, 3) for hours in (-21, -15, -9, -3)]
    assert [row[1:] for row in ranked[4:]] == [(1, 1, 1)] * 4


@pytest.mark.parametrize(
    "job, table",
    [
        (visits.track_visits, visits.VISITS),
        (carts.track_open_carts, carts.OPEN_CARTS),
        (ingest.drop_repeats, ingest.DEDUPLICATED_EVENTS),
    ],
    ids=["visits", "carts", "dedup"],
)
def test_single_event_reads_one_part_and_writes_one_row_despite_always_active_crawler(
    spark, tmp_path, job, table
):
    def make_cart(user_id, **offset):
        return event(event_type="cart", user_id=user_id, event_time=at(**offset))

    harness = StreamingJobHarness(spark, tmp_path, job, StreamStore)
    crawler_events = (make_cart(1, minutes=30 * step) for step in range(48 * 56))
    harness.deliver(*crawler_events, *(make_cart(2, days=day) for day in range(40)))
    store, scanned_parts = harness.store, set()
    parts_before = set(store.parts(table))
    read_parts = store.read_parts
    store.read_parts = lambda t, parts: scanned_parts.update(
        parts := set(parts)
    ) or read_parts(t, parts)

    harness.land(make_cart(2, days=55))
    harness.run(store)
    parts_after = set(store.parts(table))
    assert (
        len(parts_before) > 6
        and parts_before < parts_after
        and len(parts_before & scanned_parts) == 1
    )
    assert read_parts(table, parts_after - parts_before).count() == 1


def test_compaction_removes_retracted_rows_and_job_resumes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, visits.track_visits)
    harness.land(event())
    harness.land(event(event_time=at(minutes=30)))
    process_available_data(
        visits.track_visits(
            read_feed(spark, f"{tmp_path}/feed", batch_bytes=1), harness.store
        )
    )
    assert compact(harness.store) == 1
    assert (
        harness.store.read_parts(
            visits.VISITS, harness.store.parts(visits.VISITS)
        ).count()
        == 1
    )
    harness.deliver(event(event_time=at(minutes=60)))
    assert collect_sorted_rows(
        harness.store.read(visits.VISITS), "started_at", "events"
    ) == [(at(), 3)]


def test_interval_set_caps_interval_count_and_covers_all_rows(spark):
    times = [at(hours=n * n) for n in range(100)]
    events = raw_events(spark, [event(event_time=time) for time in times])
    intervals = IntervalSet.of(events, col("event_time"), col("event_time"))
    seconds = [intervals.stretches[0][0] + 3600 * n * n for n in range(100)]
    assert len(intervals.stretches) == 32 and all(
        intervals.touches((s, s)) for s in seconds
    )
    assert not intervals.touches((seconds[-2] + 1, seconds[-1] - 1))
