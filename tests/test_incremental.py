from __future__ import annotations

import gzip
from decimal import Decimal

import pytest

from shoptrail.plans import drills, rebuild, run_log, upkeep
from shoptrail.plans.incremental import Loader, LoadListener
from shoptrail.quality.constraints import violating_rows
from shoptrail.quality.rules import QualityRules
from shoptrail.schemas import STAR_TABLES
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.storage.warehouse import Warehouse
from tests.support import (
    at,
    event,
    raw_events,
    collect_sorted_rows,
    collect_sorted_values,
    read_published_star,
)
from tests.test_csv_files import HEADER, line

FIRST_FILE_EVENTS = [
    event(),
    *[event(event_type="purchase")] * 2,
    event(price=0.0, user_id=7),
]
SECOND_FILE_EVENTS = [
    event(source_file="b.csv", price=99.0, brand="other", category_code="renamed"),
    event(source_file="b.csv", product_id=2, category_id=20, event_time=at(hours=1)),
    event(source_file="b.csv", product_id=3, category_id=None),
]


@pytest.fixture(scope="module")
def first_loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("first"))
    Loader(warehouse).load_events(raw_events(spark, FIRST_FILE_EVENTS))
    return warehouse


@pytest.fixture
def loaded(first_loaded, tmp_path):
    """Return an isolated warehouse clone with the first file loaded as run 1."""
    return first_loaded.clone(tmp_path / "clone")


def read_load_log(warehouse):
    columns = (
        "run_id",
        "source_file",
        "status",
        "rows_extracted",
        "rows_dropped",
        "rows_loaded",
    )
    return collect_sorted_rows(warehouse.reopen().load_log, *columns)


def test_second_file_continues_id_sequence_and_preserves_existing_rows(spark, loaded):
    skipped_load, second_load = Loader(loaded).load_events(
        raw_events(spark, FIRST_FILE_EVENTS + SECOND_FILE_EVENTS)
    )
    assert skipped_load.status == "skipped"
    assert (
        second_load.new_categories,
        second_load.new_products,
        second_load.new_hours,
    ) == (1, 1, 1)
    assert second_load.rows_orphaned == 1
    assert second_load.quality["pass_rate_pct"] == 100
    assert read_load_log(loaded) == [
        (1, "a.csv", "success", 4, 2, 2),
        (2, "b.csv", "success", 3, 0, 2),
    ]
    facts = collect_sorted_rows(loaded.facts, "event_id", "run_id", "price")
    assert facts == [(1, 1, 10), (2, 1, 10), (3, 2, 99), (4, 2, 10)]
    assert collect_sorted_rows(loaded.products) == [
        (1, 10, "acme", 10),
        (2, 20, "acme", 10),
    ]
    assert (
        collect_sorted_values(loaded.categories, "category_code")
        == ["garden.mower"] * 2
    )
    star_tables = {table: loaded.read(table) for table in STAR_TABLES}
    assert collect_sorted_values(violating_rows(star_tables), "violating_rows") == [
        0,
        0,
        0,
        0,
    ]


def test_reloading_same_file_is_a_noop(spark, loaded):
    version = loaded.version
    [load] = Loader(loaded).load_events(raw_events(spark, FIRST_FILE_EVENTS))
    assert load.status == "skipped"
    assert loaded.reopen().version == version


def test_forced_load_replaces_file_facts_atomically(spark, loaded, first_loaded):
    price_snapshots = []

    class SnapshotListener(LoadListener):
        def before_publish(self, load):
            price_snapshots.append(
                collect_sorted_values(loaded.reopen().facts, "price")
            )

        after_publish = before_publish

    updated_events = raw_events(spark, [event(price=5.0)])
    for _ in range(2):
        Loader(loaded, force=True, listener=SnapshotListener()).load_events(
            updated_events
        )
    assert price_snapshots == [[10, 10], [5], [5], [5]]
    assert collect_sorted_values(loaded.products, "base_price") == [10]
    assert collect_sorted_values(loaded.load_log, "status") == ["success"] * 3
    assert collect_sorted_values(first_loaded.reopen().facts, "price") == [10, 10]


@pytest.mark.parametrize("broken", STAR_TABLES, ids=lambda table: table.name)
def test_failure_after_staging_any_table_rolls_back(spark, loaded, broken, tmp_path):
    class FailingWarehouse(Warehouse):
        def stage_by_run(self, table, df):
            staged = super().stage_by_run(table, df)
            if table is broken:
                raise OSError("disk full")
            return staged

    initial_tables = read_published_star(loaded)
    with pytest.raises(OSError):
        Loader(FailingWarehouse(spark, str(loaded.root))).load_events(
            raw_events(spark, SECOND_FILE_EVENTS)
        )
    assert read_published_star(loaded) == initial_tables
    assert read_load_log(loaded)[-1] == (2, "b.csv", "failed", 0, 0, 0)
    assert collect_sorted_values(loaded.reopen().load_log, "error_message") == [
        None,
        "OSError: disk full",
    ]
    assert list((tmp_path / "clone" / broken.name).iterdir()) == []


def test_interrupted_load_publishes_nothing_and_completes_on_restart(spark, loaded):
    class InterruptingListener(LoadListener):
        def before_publish(self, load):
            raise KeyboardInterrupt

    initial_tables = read_published_star(loaded)
    events = raw_events(spark, SECOND_FILE_EVENTS)
    with pytest.raises(KeyboardInterrupt):
        Loader(loaded, listener=InterruptingListener()).load_events(events)
    assert read_published_star(loaded) == initial_tables
    assert read_load_log(loaded)[-1] == (2, "b.csv", "running", None, None, None)

    restarted = loaded.reopen()
    Loader(restarted).load_events(events)
    upkeep.recover_unfinished_runs(restarted)
    assert read_load_log(loaded)[1:] == [
        (2, "b.csv", "failed", 0, 0, 0),
        (3, "b.csv", "success", 3, 0, 2),
    ]
    assert collect_sorted_values(restarted.facts, "event_id") == [1, 2, 3, 4]


def test_restarted_load_matches_uninterrupted_load(rough):
    restarted = rough.warehouse_copy()
    uninterrupted = rough.warehouse_copy()
    events = rough.raw_events.where("source_file <> 'junk.csv'")
    drills.run_restart_drill(restarted, events)
    Loader(uninterrupted).load_events(events.repartition(5))
    assert read_published_star(restarted) == read_published_star(uninterrupted)


def test_star_tables_are_independent_of_files_per_pass(rough):
    single_pass = rough.warehouse_copy()
    multi_pass = rough.warehouse_copy()
    loads = Loader(single_pass, force=True).load_events(rough.raw_events)
    assert (
        Loader(multi_pass, force=True, files_per_pass=2).load_events(rough.raw_events)
        == loads
    )
    assert read_published_star(multi_pass) == read_published_star(single_pass)


def test_constraint_violation_fails_load_even_if_quality_rules_pass(spark, loaded):
    wish_events = raw_events(spark, [event(source_file="b.csv", event_type="wish")])
    [load] = Loader(loaded, QualityRules(event_types=("wish",))).load_events(
        wish_events
    )
    assert load.error == "fact_events.event_type: 1 rows break allowed_values"
    assert read_load_log(loaded)[-1] == (2, "b.csv", "failed", 0, 0, 0)


def test_rebuilt_warehouse_and_its_clone_reject_incremental_loads(
    spark, warehouse, tmp_path
):
    events = raw_events(spark, FIRST_FILE_EVENTS)
    rebuild.refresh_lenient(warehouse, events)
    for target in (warehouse.reopen(), warehouse.clone(tmp_path / "clone")):
        with pytest.raises(ValueError, match="rebuilt"):
            Loader(target).load_events(events)


def test_load_log_reconciles_with_stored_rows(loaded):
    assert collect_sorted_rows(run_log.count_rows_by_run(loaded)) == [
        ("a.csv", 4, 2, 1, 2, 1, Decimal("10.00"))
    ]


def test_force_marks_every_file_as_pending(rough):
    sources = run_log.pending_sources(rough.landed_files(), rough.load_log, force=True)
    assert set(collect_sorted_values(sources, "pending")) == {True}


@pytest.mark.parametrize("files_per_pass", [2, 500])
def test_bad_file_does_not_fail_other_files(spark, warehouse, tmp_path, files_per_pass):
    def make_csv(*lines):
        return "\n".join([HEADER, *lines]).encode()

    # Both archives are deliberately corrupted for the test: one at its start, one near its end.
    contents = {
        "a.csv": make_csv(line(1), line(2)),
        "b.csv": make_csv(line(3), line(4, price="1000000000")),
        "c [1].csv.gz": gzip.compress(make_csv(*map(line, range(50_000))))[:-2000],
        "d.csv.gz": b"not an archive",
        "e.csv": make_csv(line(3, price="7")),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    loader = Loader(
        warehouse, QualityRules(max_price=1e12), files_per_pass=files_per_pass
    )
    loads = loader.load_csv(
        CsvFiles.from_paths(spark, [tmp_path / name for name in contents])
    )

    statuses = ["success", "failed", "failed", "failed", "success"]
    assert (
        [load.status for load in loads]
        == [entry[2] for entry in read_load_log(warehouse)]
        == statuses
    )
    assert loads[1].error == "fact_events.price: 1 rows break not_null"
    assert all(load.error.startswith("unreadable: java.io") for load in loads[2:4])
    assert collect_sorted_rows(warehouse.facts, "event_id", "run_id") == [
        (1, 1),
        (2, 1),
        (3, 5),
    ]
    assert collect_sorted_rows(warehouse.products, "product_id", "base_price") == [
        (1, 9.5),
        (2, 9.5),
        (3, 7),
    ]


def test_reading_one_month_prunes_other_partitions(spark, loaded):
    times = at(days=30, hours=14), at(days=30, hours=15)
    events = [event(source_file="b.csv", event_time=time) for time in times]
    Loader(loaded).load_events(raw_events(spark, events))
    reader = loaded.reopen()
    assert collect_sorted_values(reader.facts_of_month(2019, 10), "event_id") == [
        1,
        2,
        3,
    ]
    november_facts = reader.facts_of_month(2019, 11)
    assert collect_sorted_values(november_facts, "event_id") == [4]
    assert all("/run=2/month=201911/" in file for file in november_facts.inputFiles())
