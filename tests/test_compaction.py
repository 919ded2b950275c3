from __future__ import annotations

from pyspark.sql.functions import col

from shoptrail.plans import queries, upkeep
from shoptrail.plans.compaction import compact, find_unused_folders
from shoptrail.plans.incremental import Loader
from shoptrail.schemas import (
    DIM_PRODUCT,
    FACT_EVENTS,
    LOAD_LOG,
    WAREHOUSE_TABLES,
    Table,
)
from shoptrail.storage.table_store import TableStore
from tests.support import (
    collect_sorted_rows,
    collect_sorted_values,
    read_published_star,
)

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})


def test_compaction_merges_parts_with_same_label_and_lists_unused_folders(
    spark, tmp_path
):
    store = TableStore(spark, tmp_path)
    for _ in range(3):
        store.publish(
            store.stage(NUMBERS_TABLE, spark.range(2), by={"number": col("id")})
        )
    old_folders = {part.path.rsplit("/", 1)[0] for part in store.parts(NUMBERS_TABLE)}
    assert find_unused_folders(store) == []

    assert compact(store) == 4
    reader = TableStore(spark, tmp_path)
    assert collect_sorted_values(reader.read(NUMBERS_TABLE, [(1,)]), "id") == [1, 1, 1]
    assert set(find_unused_folders(reader)) == old_folders
    assert compact(reader) == 0


def test_compacted_warehouse_preserves_rows_and_supports_load_and_recovery(rough):
    warehouse = rough.warehouse_copy()
    Loader(warehouse).load_events(rough.raw_events)
    warehouse.split_facts_by_month()
    before = (
        read_published_star(warehouse),
        collect_sorted_rows(warehouse.load_log),
        collect_sorted_rows(warehouse.facts),
    )

    compact(warehouse)
    after = (
        read_published_star(warehouse),
        collect_sorted_rows(warehouse.load_log),
        collect_sorted_rows(warehouse.facts),
    )
    assert after == before
    months = [part.label[1] for part in warehouse.parts(FACT_EVENTS)]
    assert len(months) == len(set(months))
    october_rows = collect_sorted_rows(
        warehouse.facts.where("date_key DIV 10000 = 201910")
    )
    assert (
        october_rows
        and collect_sorted_rows(warehouse.reopen().facts_of_month(2019, 10))
        == october_rows
    )
    assert len(warehouse.parts(DIM_PRODUCT)) == len(warehouse.parts(LOAD_LOG)) == 1
    assert {
        load.status for load in Loader(warehouse).load_events(rough.raw_events)
    } == {"skipped"}
    assert len(upkeep.recover_unfinished_runs(warehouse)) == 1
    assert warehouse.load_log.count() == len(before[1])


def test_forced_reload_replaces_facts_after_compaction(rough, warehouse):
    Loader(warehouse, force=True).load_events(rough.raw_events)
    before = collect_sorted_rows(warehouse.facts.drop("event_id", "run_id"))
    assert compact(warehouse, small_rows=1) == 0 < compact(warehouse)
    Loader(warehouse, force=True).load_events(rough.raw_events)
    assert collect_sorted_rows(warehouse.facts.drop("event_id", "run_id")) == before


def test_compaction_report_shows_fewer_files_and_no_changed_rows(rough):
    rows = queries.warehouse_compaction(rough.spark, rough.path).collect()
    report = {row.table_name: row for row in rows}
    for table in WAREHOUSE_TABLES:
        row, keys = report[f"wh_{table.name}"], collect_sorted_values(
            rough.read(table), table.key
        )
        assert row[1:5] == (len(keys), len(keys), sum(keys), 0)
        assert row.small_folders_after == row.folders_after < row.folders_before
        assert row.files_after < row.files_before
