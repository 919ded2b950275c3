"""Lenient star schema, built from all raw events with a valid price.

It intentionally differs from the strict schema: duplicates and out-of-range timestamps are kept,
only categories with a code and their products are included, `sub_category` is a single segment,
and weeks start on Sunday.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, split_part

from shoptrail.functions.clock import date_key, hour_start
from shoptrail.functions.money import has_stored_price, stored_price
from shoptrail.operators.lookups import look_up
from shoptrail.star.cleaning import clean_events
from shoptrail.star.dates import date_columns


def filter_priced_events(events: DataFrame) -> DataFrame:
    """Return the events whose price can be stored in the warehouse."""
    return events.where(has_stored_price(col("price")))


def dim_category(events: DataFrame) -> DataFrame:
    """Return the distinct category id and code pairs, with each code's first two segments.

    An id with multiple codes produces multiple rows, which a refresh must deduplicate.
    """
    code = col("category_code")
    delimiter = lit(".")
    categories = (
        clean_events(events).select("category_id", "category_code").dropna().distinct()
    )
    return categories.withColumns(
        {
            "main_category": split_part(code, delimiter, lit(1)),
            "sub_category": split_part(code, delimiter, lit(2)),
        }
    )


def dim_product(events: DataFrame, coded_only: bool = True) -> DataFrame:
    """Return each product's min category id, min brand and max price, aggregated independently.

    With `coded_only`, use only events whose category has a code on at least one priced event.
    """
    priced_events = filter_priced_events(events)
    product_prices = (
        priced_events.where(isnotnull("product_id"))
        .groupBy("product_id", "category_id", "brand")
        .agg(F.max("price").alias("price"))
    )
    if coded_only:
        coded_ids = (
            priced_events.where(isnotnull("category_code"))
            .select("category_id")
            .distinct()
        )
        product_prices = product_prices.join(coded_ids, "category_id")
    return product_prices.groupBy("product_id").agg(
        F.min("category_id").alias("category_id"),
        F.min("brand").alias("brand"),
        stored_price(F.max("price")).alias("base_price"),
    )


def dim_date(events: DataFrame) -> DataFrame:
    """Return one row per hour with its earliest event time. Null timestamps yield one null row."""
    events_by_hour = clean_events(events).groupBy(hour_start(col("event_time")))
    earliest_times = events_by_hour.agg(F.min("event_time").alias("event_hour"))
    return earliest_times.select(*date_columns(sunday_first=True))


def build_unfiltered_facts(events: DataFrame) -> DataFrame:
    """Project all priced events onto the fact columns, with `row_seq` in place of `event_id`."""
    return filter_priced_events(events).select(
        "row_seq",
        date_key(col("event_time")).alias("date_key"),
        "event_time",
        "event_type",
        "product_id",
        "user_id",
        "user_session",
        stored_price(col("price")).alias("price"),
    )


def fact_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the priced events for `products` with a non-null timestamp, user and session."""
    facts = build_unfiltered_facts(events).dropna(
        subset=["event_time", "user_id", "user_session"]
    )
    matched = look_up(
        facts, products.select("product_id"), "product_id", "row_seq", "left_semi"
    )
    return matched.select(*facts.columns)
