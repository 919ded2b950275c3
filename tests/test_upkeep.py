"""Test the stored output and idempotency of maintenance jobs that rewrite tables."""

from __future__ import annotations

import shutil

import duckdb
import pytest

from shoptrail.operators.frames import create_local_df
from shoptrail.plans import rebuild, retention, upkeep, working_tables
from shoptrail.plans.incremental import Loader
from shoptrail.quality.constraints import ConstraintError, require_valid
from shoptrail.quality.gate import QualityGate
from shoptrail.schemas import DIM_CATEGORY, DIM_DATE, DIM_PRODUCT, EVENT_KEY
from shoptrail.star import strict
from shoptrail.storage.table_store import TableStore
from tests.support import (
    at,
    event,
    raw_events,
    collect_sorted_rows,
    collect_sorted_values,
    read_published_star,
)


def test_recovery_marks_unfinished_runs_failed_and_removes_only_their_facts(rough):
    warehouse = rough.warehouse_copy()
    assert [run.run_id for run in upkeep.recover_unfinished_runs(warehouse)] == [2]
    reader = warehouse.reopen()
    assert collect_sorted_rows(reader.facts) == collect_sorted_rows(
        rough.facts.where("run_id <> 2")
    )
    other_runs = [
        collect_sorted_rows(log.where("run_id <> 2"))
        for log in (reader.load_log, rough.load_log)
    ]
    assert other_runs[0] == other_runs[1]
    [failed_run] = reader.load_log.where("run_id = 2").collect()
    assert failed_run.status == "failed"
    assert (
        failed_run.rows_extracted,
        failed_run.rows_dropped,
        failed_run.rows_loaded,
    ) == (0, 0, 0)
    assert failed_run.run_ended_at and failed_run.error_message
    assert upkeep.recover_unfinished_runs(reader) == []


def test_deduplication_leaves_other_facts_unchanged(rough):
    warehouse = rough.warehouse_copy()
    removed = upkeep.deduplicate_facts(warehouse)
    remaining = collect_sorted_rows(warehouse.reopen().facts)
    assert remaining == collect_sorted_rows(
        rough.facts.join(removed, "event_id", "left_anti")
    )
    assert len(remaining) == rough.facts.select(*EVENT_KEY).distinct().count()
    assert warehouse.last_event_id() == remaining[-1][0]
    assert upkeep.deduplicate_facts(warehouse).isEmpty()


def test_merging_latest_prices_is_idempotent(rough):
    warehouse = rough.warehouse_copy()
    valid_events = QualityGate(rough.raw_events).passed()
    upkeep.merge_latest_prices(warehouse, valid_events)
    after_first_merge = collect_sorted_rows(warehouse.products)
    upkeep.merge_latest_prices(warehouse, valid_events)
    assert (
        collect_sorted_rows(warehouse.products)
        == after_first_merge
        != collect_sorted_rows(rough.products)
    )


def test_inserting_existing_products_or_empty_input_is_noop(rough):
    warehouse = rough.warehouse_copy()
    incoming = strict.dim_product(QualityGate(rough.raw_events).passed())
    upkeep.insert_new_rows(warehouse, {DIM_PRODUCT: incoming})
    after_first_insert = collect_sorted_rows(warehouse.products)
    for df in (incoming, incoming.limit(0)):
        upkeep.insert_new_rows(warehouse, {DIM_PRODUCT: df})
    assert (
        collect_sorted_rows(warehouse.products)
        == after_first_insert
        != collect_sorted_rows(rough.products)
    )


def test_monthly_partitioning_stores_each_fact_once_and_supports_pruning(
    rough, tmp_path
):
    store = TableStore(rough.spark, tmp_path)
    for _ in range(2):
        stored = upkeep.write_partitioned_by_month(store, rough.facts)
    assert collect_sorted_rows(stored) == collect_sorted_rows(rough.facts)
    october = upkeep.read_month(store, 2019, 10)
    assert collect_sorted_rows(october) == collect_sorted_rows(
        rough.facts.where("month(event_time) = 10")
    )
    assert all("/year=2019/month=10/" in file for file in october.inputFiles())


def test_second_export_overwrites_first_with_identical_rows(rough, tmp_path):
    spark = rough.spark
    rollup = working_tables.DAILY_ROLLUP
    store = TableStore(spark, tmp_path / "tables")
    exports = []
    for _ in range(2):
        working_tables.build_daily_rollup(store, rough.raw_events)
        working_tables.export_parquet(store, rollup, tmp_path / "export")
        exports.append(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/export")))
    assert exports[0] == exports[1] == collect_sorted_rows(store.read(rollup))
    assert (
        sum(row[2] for row in exports[1])
        == store.read(working_tables.CLEAN_EVENTS).count()
    )


def test_refresh_fully_replaces_existing_star_schema(rough, warehouse):
    populated_warehouse = rough.warehouse_copy()
    for target in (populated_warehouse, warehouse):
        rebuild.refresh_lenient(target, rough.raw_events)
    assert read_published_star(populated_warehouse) == read_published_star(warehouse)
    assert collect_sorted_values(
        populated_warehouse.read(rebuild.QUARANTINE_TABLES[DIM_DATE]), "date_key"
    ) == [None]
    assert not populated_warehouse.read(
        rebuild.QUARANTINE_TABLES[DIM_CATEGORY]
    ).isEmpty()


def test_draft_load_publishes_all_four_tables_atomically(spark, warehouse):
    valid_events = [event(), event(product_id=2)]
    success_report = rebuild.load_draft(warehouse, raw_events(spark, valid_events))
    assert collect_sorted_values(success_report, "stored_rows") == [1, 1, 2, 2]
    star_tables = read_published_star(warehouse)
    assert list(map(len, star_tables.values())) == [1, 2, 1, 2]

    failure_report = rebuild.load_draft(
        warehouse, raw_events(spark, [*valid_events, event(user_id=None)])
    )
    assert collect_sorted_rows(failure_report)[-1] == ("fact_events", 3, 1, 0)
    assert read_published_star(warehouse) == star_tables
    assert collect_sorted_rows(warehouse.load_log, "run_id", "status") == [
        (1, "success"),
        (2, "failed"),
    ]


@pytest.mark.parametrize(
    "products, complaint",
    [
        ([(2, 10), (2, 10)], "product_id: 1 rows break unique"),
        ([(1, 10)], "product_id: 1 rows break unique"),
        ([(2, 11), (3, 11)], "category_id: 2 rows break foreign_key"),
        ([(2, None)], "category_id: 1 rows break not_null"),
    ],
)
def test_new_rows_are_validated_within_batch_and_against_stored_rows(
    spark, products, complaint
):
    def make_products(id_pairs):
        return create_local_df(
            spark, [(*pair, None, None) for pair in id_pairs], DIM_PRODUCT.ddl
        )

    stored = {
        DIM_CATEGORY: create_local_df(
            spark, [(10, None, "unknown", None)], DIM_CATEGORY.ddl
        ),
        DIM_PRODUCT: make_products([(1, 10), (8, 99), (8, 99)]),
    }
    require_valid({DIM_PRODUCT: make_products([(5, 10)])}, stored)
    with pytest.raises(ConstraintError, match=f"^dim_product.{complaint}$"):
        require_valid({DIM_PRODUCT: make_products(products)}, stored)


def test_erasure_is_idempotent_and_returns_all_folders_with_erased_rows(
    spark, warehouse, tmp_path
):
    events = [
        event(user_id=1),
        event(user_id=2),
        event(user_id=2, event_time=at(days=40)),
    ]
    Loader(warehouse).load_events(raw_events(spark, events))
    november_files = warehouse.facts_of_month(2019, 11).inputFiles()
    stale_folders = retention.erase_inactive_users(warehouse.reopen())
    assert retention.erase_inactive_users(warehouse.reopen()) == stale_folders

    for folder in stale_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    on_disk = duckdb.sql(
        f"SELECT user_id FROM '{tmp_path}/warehouse/fact_events/**/*.parquet'"
    )
    reader = warehouse.reopen()
    assert (
        on_disk.fetchall()
        == collect_sorted_rows(reader.facts, "user_id")
        == [(2,), (2,)]
    )
    assert collect_sorted_rows(reader.read(retention.ERASED_TOTALS)) == [
        (at().date(), 1, "view", 1, 10)
    ]
    assert reader.facts_of_month(2019, 11).inputFiles() == november_files
