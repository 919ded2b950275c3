"""Load, refresh and maintenance jobs that run against a data folder.

Jobs that write use their own copy of the folder's warehouse, or an empty one, in the shared
scratch folder. Their results are read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.analytics import months
from shoptrail.operators.frames import create_local_df
from shoptrail.operators.lookups import look_up
from shoptrail.plans import drills, rebuild, retention, run_log, upkeep, working_tables
from shoptrail.plans.incremental import Loader
from shoptrail.quality.gate import QualityGate
from shoptrail.schemas import DIM_CATEGORY, DIM_PRODUCT, FACT_EVENTS
from shoptrail.sources.tables import DataFolder
from shoptrail.star import strict
from shoptrail.storage.scratch import Scratch, scratch_path
from shoptrail.storage.table_store import TableStore
from shoptrail.storage.warehouse import Warehouse

CLOSING_MONTH = (2019, 11)

_FACT_VALUE_COLUMNS = [
    name for name in FACT_EVENTS.columns if name not in ("event_id", "run_id")
]

_LOAD_COUNT_COLUMNS = (
    "rows_extracted",
    "rows_dropped",
    "rows_orphaned",
    "rows_loaded",
    "new_categories",
    "new_products",
    "new_hours",
)


def csv_to_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inbox's CSV files into the warehouse and report status and row counts per file."""
    data = DataFolder(spark, data_dir)
    loads = Loader(data.warehouse_copy()).load_csv(data.inbox())
    rows = [
        (
            load.source_file,
            load.status,
            *(getattr(load, name) for name in _LOAD_COUNT_COLUMNS),
        )
        for load in loads
    ]
    counts_ddl = ", ".join(f"{name} bigint" for name in _LOAD_COUNT_COLUMNS)
    return create_local_df(
        spark, rows, f"source_file string, status string, {counts_ddl}"
    )


def incremental_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending raw event files and return the inserted fact rows."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    existing_parts = set(warehouse.parts(FACT_EVENTS))
    Loader(warehouse).load_events(data.raw_events)
    new_facts_df = warehouse.read_parts(
        FACT_EVENTS, set(warehouse.parts(FACT_EVENTS)) - existing_parts
    )
    return (
        look_up(new_facts_df, warehouse.products, "product_id", spread="event_id")
        .join(warehouse.load_log, "run_id")
        .select(
            "event_id",
            "run_id",
            "source_file",
            *_FACT_VALUE_COLUMNS,
            "category_id",
            "brand",
            "base_price",
        )
    )


def forced_file_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload redelivered files and report each file's fact count and revenue before and after."""
    data = DataFolder(spark, data_dir)
    return drills.run_reload_drill(data.warehouse_copy(), data.raw_events)


def failed_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure mid-load, restart, and report the visible row counts after each attempt."""
    data = DataFolder(spark, data_dir)
    return drills.run_restart_drill(data.warehouse_copy(), data.raw_events)


def recover_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close runs stuck in the running state and roll back their fact rows."""
    return drills.run_recovery_drill(DataFolder(spark, data_dir).warehouse_copy())


def pending_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed CSV files and flag those not yet logged as loaded."""
    data = DataFolder(spark, data_dir)
    return run_log.pending_sources(data.landed_files(), data.load_log)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact count for each successfully loaded file, plus a grand total."""
    data = DataFolder(spark, data_dir)
    return run_log.load_summary(data.facts, data.load_log)


def build_star_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validated star schema from all raw events and return facts joined to dimensions."""
    warehouse = Warehouse(spark, scratch_path(spark))
    rebuild.build_strict(warehouse, DataFolder(spark, data_dir).raw_events)
    return (
        look_up(warehouse.facts, warehouse.products, "product_id", spread="event_id")
        .join(warehouse.categories, "category_id")
        .join(warehouse.dates, "date_key")
        .select(
            "event_id",
            *_FACT_VALUE_COLUMNS,
            "category_id",
            "brand",
            "main_category",
            "is_weekend",
        )
    )


def lenient_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from lightly cleaned events and return facts with source `row_seq`."""
    warehouse = Warehouse(spark, scratch_path(spark))
    result = rebuild.refresh_lenient(warehouse, DataFolder(spark, data_dir).raw_events)
    row_seq = (col("event_id") - result.id_offset).alias("row_seq")
    return (
        look_up(warehouse.facts, warehouse.products, "product_id", spread="event_id")
        .join(warehouse.categories, "category_id")
        .select(
            row_seq, "event_id", *_FACT_VALUE_COLUMNS, "category_id", "category_code"
        )
    )


def draft_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an unfiltered load into an empty star schema. Any constraint violation rejects it."""
    warehouse = Warehouse(spark, scratch_path(spark))
    return rebuild.load_draft(warehouse, DataFolder(spark, data_dir).raw_events)


def insert_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products and categories from the feed, leaving existing rows unchanged."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    with Scratch(spark) as scratch:
        star = strict.StrictStar(data.raw_events, scratch)
        upkeep.insert_new_rows(
            warehouse, {t: star.rows(t) for t in (DIM_CATEGORY, DIM_PRODUCT)}
        )
    changes_df = upkeep.classify_product_changes(data.products, warehouse.products)
    return look_up(
        changes_df, warehouse.categories, "category_id", "product_id", "left"
    ).selectExpr(
        *DIM_PRODUCT.columns, "action = 'inserted' AS inserted", "main_category"
    )


def latest_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product dimension with each product's latest validated price."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    upkeep.merge_latest_prices(warehouse, QualityGate(data.raw_events).passed())
    return upkeep.classify_product_changes(data.products, warehouse.products)


def dedup_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table and return the removed duplicates."""
    return upkeep.deduplicate_facts(DataFolder(spark, data_dir).warehouse_copy())


def monthly_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by month and return monthly totals of the written data."""
    store = TableStore(spark, scratch_path(spark))
    return upkeep.compute_monthly_totals(
        upkeep.write_partitioned_by_month(store, DataFolder(spark, data_dir).facts)
    )


def month_end_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files, then report the closing month's sales from only its partitions."""
    data = DataFolder(spark, data_dir)
    warehouse = data.warehouse_copy()
    warehouse.split_facts_by_month()
    Loader(warehouse).load_events(data.raw_events)
    facts_df = warehouse.facts_of_month(*CLOSING_MONTH)
    return months.month_to_date(facts_df, warehouse.products, warehouse.categories)


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small folders left by incremental loads and show that the data is unchanged."""
    warehouse = Warehouse(spark, scratch_path(spark))
    drills.simulate_incremental_loads(DataFolder(spark, data_dir), warehouse)
    return drills.run_compaction_drill(warehouse)


def inactive_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the facts of users inactive for over 30 days and return retained and erased totals."""
    warehouse = DataFolder(spark, data_dir).warehouse_copy()
    retention.erase_inactive_users(warehouse)
    return retention.get_sales_history(warehouse.reopen())


def enriched_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events with exact duplicates dropped, nulls filled and calendar features added."""
    store = TableStore(spark, scratch_path(spark))
    return working_tables.build_enriched_events(
        store, DataFolder(spark, data_dir).raw_events
    )


def daily_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily purchase counts and revenue after dropping exact duplicates."""
    store = TableStore(spark, scratch_path(spark))
    return working_tables.build_daily_sales(
        store, DataFolder(spark, data_dir).raw_events
    )


def daily_rollup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and clean the raw events, aggregate by day and event type, and export to Parquet."""
    store = TableStore(spark, scratch_path(spark))
    rollup_table = working_tables.DAILY_ROLLUP
    working_tables.build_daily_rollup(store, DataFolder(spark, data_dir).raw_events)
    export_path = scratch_path(spark)
    working_tables.export_parquet(store, rollup_table, export_path)
    return spark.read.schema(rollup_table.ddl).parquet(export_path)
