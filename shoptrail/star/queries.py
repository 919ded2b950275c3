"""Queries that build cleaned events and each star schema variant from a data folder's raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.quality.gate import QualityGate
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources.tables import DataFolder
from shoptrail.star import cleaning, draft, lenient, strict
from shoptrail.storage.scratch import materialize


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine event columns for all raw events that have a price."""
    return cleaning.clean_events(DataFolder(spark, data_dir).raw_events).select(
        *EVENT_COLUMNS
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with exact duplicates removed."""
    return cleaning.drop_exact_duplicates(DataFolder(spark, data_dir).raw_events)


def dim_category_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's first code in the validated events, split into main and subcategory."""
    return strict.dim_category(
        QualityGate(DataFolder(spark, data_dir).raw_events).passed()
    )


def dim_product_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category, brand and price from its highest-priced validated event."""
    return strict.dim_product(
        QualityGate(DataFolder(spark, data_dir).raw_events).passed()
    )


def dim_date_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour that has validated events."""
    return strict.dim_date(QualityGate(DataFolder(spark, data_dir).raw_events).passed())


def dim_category_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all categories that have a code, with the code's first two segments."""
    return lenient.dim_category(DataFolder(spark, data_dir).raw_events)


def dim_product_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's min category id, min brand and max price in categories with a code."""
    return lenient.dim_product(DataFolder(spark, data_dir).raw_events)


def dim_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hour that has priced events, with its earliest event time."""
    return lenient.dim_date(DataFolder(spark, data_dir).raw_events)


def fact_events_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate fact rows for a full refresh, before constraints are enforced."""
    events = DataFolder(spark, data_dir).raw_events
    return lenient.fact_events(events, materialize(lenient.dim_product(events)))


def dim_product_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension for an unfiltered load."""
    return draft.dim_product(DataFolder(spark, data_dir).raw_events)


def dim_date_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for an unfiltered load."""
    return draft.dim_date(DataFolder(spark, data_dir).raw_events)


def fact_events_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for an unfiltered load."""
    return draft.fact_events(DataFolder(spark, data_dir).raw_events)
