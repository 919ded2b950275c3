"""Draft star schema built from all priced events, without further validation.

It shows which constraints an unfiltered load would violate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.functions.clock import hour_start
from shoptrail.operators.ordered import add_row_number
from shoptrail.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EVENTS,
    TableFrames,
)
from shoptrail.star import lenient
from shoptrail.star.dates import date_columns


def build_star(events_df: DataFrame) -> TableFrames:
    """Build the four draft tables, which may violate the schema's constraints."""
    return {**_build_dimensions(events_df), FACT_EVENTS: fact_events(events_df)}


def build_star_keys(events_df: DataFrame) -> TableFrames:
    """Build only the unique key columns of `build_star`.

    Event IDs are generated from a row count to avoid a sort.
    """
    ids_df = events_df.sparkSession.range(
        1, lenient.filter_priced_events(events_df).count() + 1
    ).toDF("event_id")
    tables = {**_build_dimensions(events_df), FACT_EVENTS: ids_df}
    return {table: df.select(*table.unique) for table, df in tables.items()}


def dim_product(events_df: DataFrame) -> DataFrame:
    """Build the product dimension, including products with no category code or no category."""
    return lenient.dim_product(events_df, coded_only=False)


def dim_date(events_df: DataFrame) -> DataFrame:
    """Build the hourly date dimension with Sunday as day 0. Null timestamps yield one null row."""
    event_hour = hour_start(col("event_time")).alias("event_hour")
    hours_df = lenient.filter_priced_events(events_df).select(event_hour).distinct()
    return hours_df.select(*date_columns(sunday_first=True))


def fact_events(events_df: DataFrame) -> DataFrame:
    """Build the fact table from all priced events, with a 1-based `event_id` in arrival order."""
    facts_df = lenient.build_unfiltered_facts(events_df)
    numbered_df = add_row_number(facts_df, "event_id", ["row_seq"])
    return numbered_df.select("event_id", *facts_df.drop("row_seq").columns)


def _build_dimensions(events_df: DataFrame) -> TableFrames:
    return {
        DIM_CATEGORY: lenient.dim_category(events_df),
        DIM_PRODUCT: dim_product(events_df),
        DIM_DATE: dim_date(events_df),
    }
