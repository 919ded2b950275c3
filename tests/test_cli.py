"""End-to-end CLI tests, from CSV ingestion to reports, using synthetic events."""

from __future__ import annotations

import pytest

from shoptrail.cli import main
from shoptrail.plans.working_tables import DAILY_ROLLUP
from shoptrail.schemas import FACT_EVENTS
from shoptrail.storage.table_store import TableStore
from shoptrail.streaming.ingest import FILE_QUALITY
from shoptrail.streaming.rollups import HOURLY_CATEGORY_REVENUE
from tests.support import event, raw_events, collect_sorted_rows
from tests.test_worked_example import EVENTS_CSV


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def shop(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(EVENTS_CSV)
    return tmp_path


def test_load_repair_and_report(spark, run, shop):
    inbox = shop / "inbox"
    warehouse = shop / "warehouse"
    (inbox / "b.csv").write_text(EVENTS_CSV.replace("120.00", "dear"))
    stdout = run("load", warehouse, inbox, status=1)
    assert (
        "a.csv: success, 16 rows read, 9 dropped, 0 without a category, 7 loaded"
        in stdout
    )
    assert "duplicate_events: 2" in stdout and "b.csv: failed (bad_value)" in stdout

    (inbox / "b.csv").write_text(EVENTS_CSV)
    assert "a.csv: skipped\nb.csv: success" in run("load", warehouse, inbox)
    run("query", "dedup_stored_facts", shop)
    assert "|   14|" in run("sql", shop, "SELECT count(*) AS facts FROM fact_events")
    assert "removed 7 facts" in run("dedup", warehouse)
    assert run("recover", warehouse) == ""
    assert "/load_log/" in run("compact", warehouse)

    run("query", "top_users", shop, "--output", shop / "users")
    assert collect_sorted_rows(spark.read.parquet(str(shop / "users"))) == [
        (100, 4),
        (200, 2),
        (400, 1),
    ]
    assert "inbox/b.csv" in run("query", "pending_sources", shop)


def test_refresh_replaces_star_schema_unless_a_file_is_unreadable(run, shop):
    inbox = shop / "inbox"
    warehouse = shop / "warehouse"
    assert "holds 11 facts" in run("refresh", warehouse, inbox, "--lenient")
    assert "holds 8 facts" in run(
        "refresh", warehouse, inbox, "--earliest", "2019-08-01"
    )
    (inbox / "b.csv").write_text("not,events\n")
    assert "nothing was replaced" in run("refresh", warehouse, inbox, status=1)


@pytest.mark.parametrize(
    "view, rows", [("clean_events", 15), ("Enriched_Events", 15), ("daily_sales", 2)]
)
def test_sql_on_event_views_does_not_require_warehouse(run, shop, view, rows):
    assert "true" in run("sql", shop, f"SELECT count(*) = {rows} FROM {view}")


@pytest.mark.parametrize(
    "job, table",
    [
        ("star", FACT_EVENTS),
        ("quality", FILE_QUALITY),
        ("rollup", DAILY_ROLLUP),
        ("category-revenue", HOURLY_CATEGORY_REVENUE),
    ],
)
def test_stream_once_writes_output_table(spark, run, tmp_path, warehouse, job, table):
    warehouse.create_tables()
    raw_events(spark, [event(event_type="purchase")]).write.parquet(
        f"{tmp_path}/feed/first"
    )
    run(
        "stream",
        job,
        tmp_path / "feed",
        tmp_path / "out",
        "--warehouse",
        warehouse.root,
        "--once",
    )
    assert TableStore(spark, tmp_path / "out").read(table).count() == 1


@pytest.mark.parametrize("command", ["recover", "dedup", "compact"])
def test_maintenance_commands_reject_nonexistent_path(run, tmp_path, command):
    with pytest.raises(FileNotFoundError, match="holds no tables"):
        run(command, tmp_path / "wharehouse")


def test_list_shows_query_descriptions(run):
    assert "The ten users with the most facts." in run("list")


def test_query_raises_when_warehouse_is_missing(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_events"):
        run("query", "top_users", tmp_path)


def test_restage_month_and_erase_commands(spark, run, shop):
    inbox = shop / "inbox"
    warehouse = shop / "warehouse"
    (inbox / "_b.csv").write_text("not,events\n")
    stdout = run("restage", warehouse, shop / "daily", inbox, status=1)
    assert "_b.csv: set aside (missing_columns" in stdout and "holds 11 facts" in stdout
    assert (
        spark.read.parquet(f"{shop}/daily").groupBy().sum("total_events").first()[0]
        == 15
    )

    run("month", warehouse, "2019-10", "--output", shop / "october")
    report_total_df = spark.read.parquet(f"{shop}/october").selectExpr(
        "sum(views + carts + purchases)"
    )
    facts_df = TableStore(spark, warehouse).read(FACT_EVENTS)
    assert (
        report_total_df.first()[0]
        == facts_df.where("month(event_time) = 10").count()
        > 0
    )
    assert "/fact_events/" in run("erase", warehouse, "--idle-days", 0)


def test_sql_on_files_with_inferred_types(run, shop):
    for view in ("csv", "inferred_events"):
        statement = f"SELECT DISTINCT typeof(event_time) FROM {view}"
        assert "timestamp_ntz" in run("sql", shop, statement, "--csv", shop / "inbox")
