"""Test the jobs' physical plans for column pruning, predicate pushdown and skew handling."""

from __future__ import annotations

import re

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources.csv_events import parse_events
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.sources.tables import DataFolder
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import TableStore
from tests.support import session_settings

QUERIES = discover_queries()


@pytest.fixture
def plan_of(rough, capsys, monkeypatch):
    """Return a function that captures the plans of a query's result and every table it writes."""
    original_keep = Scratch.keep
    original_stage = TableStore.stage

    def recording_keep(scratch, df):
        df.explain("formatted")
        return original_keep(scratch, df)

    def recording_stage(store, table, df, *args, **kwargs):
        df.explain("formatted")
        return original_stage(store, table, df, *args, **kwargs)

    monkeypatch.setattr(Scratch, "keep", recording_keep)
    monkeypatch.setattr(TableStore, "stage", recording_stage)

    def explain(name):
        QUERIES[name](rough.spark, rough.path).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, scans",
    [
        ("top_users", [{"user_id"}]),
        ("hourly_activity", [{"date_key"}, {"date_key", "hour"}]),
        ("category_value_raw", [{"category_code", "price"}]),
        ("top_brands_by_revenue", [{"event_type", "brand", "price"}]),
        ("cohort_retention", [{"event_time", "user_id"}]),
        (
            "category_funnel",
            [{"event_type", "product_id", "user_id"}, {"product_id", "category_id"}],
        ),
    ],
)
def test_reports_scan_each_table_once_with_column_pruning(plan_of, name, scans):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert [set(re.findall(r"(\w+):", schema)) for schema in schemas] == scans


@pytest.mark.parametrize(
    "name",
    ["brand_month_revenue", "daily_revenue", "daily_sales_table", "monthly_revenue"],
)
def test_purchase_filter_is_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,purchase\)", plan_of(name))


@pytest.mark.parametrize(
    "name", ["top_users", "top_viewed_products", "category_value_star"]
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_quality_gate_partially_deduplicates_before_its_only_shuffle(plan_of):
    plan = plan_of("quality_gate")
    assert plan.count("hashpartitioning") == 1
    assert "row_number(), 1, Partial" in plan


def write_header_only_csv_files(spark, directory, num_files):
    """Write header-only CSV files, each of which Spark reads as a separate input split."""
    directory.mkdir()
    for index in range(num_files):
        (directory / f"{index}.csv").write_text(",".join(EVENT_COLUMNS))
    return CsvFiles.from_paths(spark, [str(directory)])


def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, rough, large_sample, tmp_path, capsys
):
    cores = spark.sparkContext.defaultParallelism
    csv_sources = write_header_only_csv_files(
        spark, tmp_path / "one", 1
    ), write_header_only_csv_files(spark, tmp_path / "many", cores)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for files in (rough.inbox(), large_sample.inbox(), *csv_sources):
            parse_events(files).explain("codegen")
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
            parse_events(DataFolder(spark, large_sample.path).inbox()).explain(
                "codegen"
            )
    method_bytes = list(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )
    assert max(method_bytes) < 8_000, method_bytes


def test_parsing_skips_shuffle_when_input_splits_saturate_cores(
    spark, tmp_path, capsys
):
    files = write_header_only_csv_files(
        spark, tmp_path / "inbox", spark.sparkContext.defaultParallelism
    )
    parse_events(files).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "csv_to_warehouse_load",
        "crawler_accounts",
        "customer_rfm",
        "frequent_baskets",
        "hourly_traffic_forecast",
        "linked_user_groups",
        "product_abc_classes",
        "product_recommendations",
        "rolling_active_users",
        "similar_products",
        "stream_abandoned_carts",
        "time_to_purchase",
    ],
)
def test_jobs_use_only_equi_joins_and_no_python_udfs_without_auto_broadcast(
    spark, plan_of, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(name)
    assert "Exchange" in plan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("name", ["hourly_activity", "hourly_purchases"])
def test_hourly_reports_aggregate_before_join_and_sort_without_shuffle(plan_of, name):
    plan = plan_of(name)
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["chart_datasets", "approx_heavy_hitters"])
def test_multiple_metrics_are_computed_in_one_scan(plan_of, name):
    assert len(re.findall(r"ReadSchema: .*brand", plan_of(name))) == 1
