"""Rebuild the working tables, export and star schema from CSV files using schema inference."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, to_date, zeroifnull

from shoptrail.operators.frames import union_all
from shoptrail.plans import working_tables
from shoptrail.plans.rebuild import refresh_lenient
from shoptrail.plans.working_tables import DAILY_ROLLUP, STAGING_EVENTS
from shoptrail.schemas import RAW_EVENTS, Table
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.sources.csv_inferred import extract_inferred
from shoptrail.storage.filesystem import without_wildcards
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.warehouse import Warehouse

_REPORT_METRICS = {
    "staged_rows": "bigint",
    "total_events": "bigint",
    "total_revenue": "decimal(28,2)",
    "facts": "bigint",
    "fact_value": "decimal(20,2)",
    "categories": "bigint",
}


@dataclass(frozen=True)
class CsvRebuildResult:
    """The number of fact rows loaded and the reason for each rejected file."""

    rows_loaded: int
    rejected: Mapping[str, str]


def rebuild_from_csv(
    spark: SparkSession, paths: Sequence[str], warehouse_root: str, export_path: str
) -> CsvRebuildResult:
    """Stage the valid files with all their columns, then rebuild all downstream outputs.

    These are the cleaned events, the daily rollup, its export at `export_path`, and a lenient
    star schema.
    """
    warehouse = Warehouse(spark, warehouse_root)
    with Scratch(spark) as scratch:
        extraction = extract_inferred(CsvFiles.from_paths(spark, paths), scratch)
        events_df = extraction.as_one_batch()
        staged_df = warehouse.replace(
            Table(STAGING_EVENTS.name, dict(events_df.dtypes)), events_df
        )
    staged_df = RAW_EVENTS.conform(staged_df)
    working_tables.clean_and_roll_up(warehouse, staged_df)
    working_tables.export_parquet(warehouse, DAILY_ROLLUP, export_path)
    return CsvRebuildResult(
        refresh_lenient(warehouse, staged_df).rows_loaded, extraction.rejected
    )


def rebuild_report(warehouse: Warehouse, export_path: str) -> DataFrame:
    """Reconcile staging, export and fact table totals by date and event type."""
    group_keys = to_date("event_time").alias("event_date"), "event_type"
    staged_df = (
        warehouse.read(STAGING_EVENTS)
        .groupBy(*group_keys)
        .agg(count("*").alias("staged_rows"))
    )
    exported_df = warehouse.spark.read.parquet(without_wildcards(str(export_path)))
    fact_totals_df = (
        warehouse.facts.groupBy(*group_keys, "product_id")
        .agg(count("*").alias("facts"), F.sum("price").alias("fact_value"))
        .join(warehouse.products, "product_id")
        .groupBy("event_date", "event_type")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("fact_value").alias("fact_value"),
            count_distinct("category_id").alias("categories"),
        )
    )
    metrics = (
        zeroifnull(F.max(name)).cast(dtype).alias(name)
        for name, dtype in _REPORT_METRICS.items()
    )
    combined_df = union_all([staged_df, exported_df, fact_totals_df], pad=True)
    return combined_df.groupBy("event_date", "event_type").agg(*metrics)
