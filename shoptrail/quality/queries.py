"""Data quality checks and audits that run against a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.quality import audits, constraints, volumes
from shoptrail.quality.gate import QualityGate
from shoptrail.quality.rules import FLAGS
from shoptrail.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_EVENTS,
    LOAD_LOG,
    WAREHOUSE_TABLES,
)
from shoptrail.sources.tables import DataFolder
from shoptrail.star import draft, lenient, strict
from shoptrail.storage.scratch import Scratch, scratch_path
from shoptrail.storage.table_store import TableStore


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that pass all five rules, validated as a single batch."""
    return QualityGate(DataFolder(spark, data_dir).raw_events).passed()


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw events that fail validation, and return their violation flags."""
    gate = QualityGate(DataFolder(spark, data_dir).raw_events)
    quarantined = gate.quarantine(TableStore(spark, scratch_path(spark)))
    return quarantined.select("row_seq", "source_file", *FLAGS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and violations per rule, validating each file independently."""
    return QualityGate(
        DataFolder(spark, data_dir).raw_events, per=["source_file"]
    ).report()


def overall_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the whole feed as a single batch, so cross-file duplicates are counted."""
    return QualityGate(DataFolder(spark, data_dir).raw_events).report()


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null and value violations in the columns that an unfiltered load could corrupt."""
    data = DataFolder(spark, data_dir)
    events = data.raw_events
    return constraints.count_row_violations(
        {
            FACT_EVENTS: lenient.build_unfiltered_facts(events),
            DIM_PRODUCT: draft.dim_product(events).select("category_id"),
            DIM_DATE: draft.dim_date(events).select("date_key", "event_hour"),
            LOAD_LOG: data.load_log.select("status"),
        }
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key collisions that appending an unfiltered load to the warehouse would cause."""
    data = DataFolder(spark, data_dir)
    combined_keys = {
        table: keys.union(data.read(table).select(*table.unique))
        for table, keys in draft.build_star_keys(data.raw_events).items()
    }
    return constraints.count_key_collisions({**combined_keys, LOAD_LOG: data.load_log})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming product, date and category keys that are missing from the warehouse."""
    data = DataFolder(spark, data_dir)
    events = data.raw_events
    incoming = {
        FACT_EVENTS: lenient.build_unfiltered_facts(events),
        DIM_PRODUCT: draft.dim_product(events),
    }
    return constraints.find_missing_foreign_keys(
        incoming, {table: data.read(table) for table in DIMENSIONS}
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every constraint on the five warehouse tables."""
    data = DataFolder(spark, data_dir)
    return constraints.count_all_violations(
        {table: data.read(table) for table in WAREHOUSE_TABLES}
    )


def strict_lenient_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue that the quality gate accepts, or drops as duplicate or invalid."""
    return audits.reconcile_revenue(DataFolder(spark, data_dir).raw_events)


def file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files whose shared events would be double-counted if both were loaded."""
    return audits.file_overlaps(DataFolder(spark, data_dir).raw_events)


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored categories, brands and category codes that differ from the validated feed."""
    data = DataFolder(spark, data_dir)
    valid_events = QualityGate(data.raw_events, scratch=Scratch(spark)).passed()
    product_drift = audits.dimension_drift(
        DIM_PRODUCT,
        strict.dim_product(valid_events),
        data.products,
        ["category_id", "brand"],
    )
    category_drift = audits.dimension_drift(
        DIM_CATEGORY,
        strict.dim_category(valid_events),
        data.categories,
        ["category_code"],
    )
    return product_drift.union(category_drift)


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving events and their delay for each file."""
    return audits.audit_late_arrivals(DataFolder(spark, data_dir).raw_events)


def crawler_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with 20 or more events within a minute."""
    return audits.crawler_accounts(DataFolder(spark, data_dir).facts)


def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly counts of stored and validated events with a three-week same-hour baseline."""
    data = DataFolder(spark, data_dir)
    columns = ("event_time", "event_type")
    valid_events = QualityGate(data.raw_events).passed()
    events = data.facts.select(*columns).union(valid_events.select(*columns))
    return volumes.compute_volume_alerts(
        events, datetime(2019, 9, 22), datetime(2019, 12, 30, 23)
    )
