"""Reports on viewed versus purchased prices and on product price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, zeroifnull

from shoptrail.operators.medians import compute_median_ratio
from shoptrail.operators.ordered import (
    OrderedGroups,
    lead_value,
    lag_value,
    running_count,
    running_min,
)


def median_price_ratio(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ratio of median viewed price to median purchase price per category."""
    price_counts = (
        facts.groupBy("product_id", "event_type", "price")
        .count()
        .join(products, "product_id")
    )
    event_types = ("view", "purchase")
    return compute_median_ratio(
        price_counts, "category_id", "event_type", "price", event_types, col("count")
    )


def price_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of a product's events at one price.

    A version is valid from its first event until the next version's first event; the latest is
    open-ended. Each run is reduced to its last event, and its start time and event count are
    derived by lagging to the previous run.
    """
    events = facts.select("product_id", "event_time", "event_id", "price")
    run_ends = (
        OrderedGroups.split(events, ["product_id"], ["event_time", "event_id"])
        .with_columns(
            place=running_count(),
            first_seen=running_min("event_time"),
            next_price=lead_value("price"),
            valid_to=lead_value("event_time"),
        )
        .where(~col("price").eqNullSafe(col("next_price")))
        .with_columns(
            version=running_count(),
            last_place=lag_value("place"),
            last_end=lag_value("valid_to"),
        )
    )
    return run_ends.rows.select(
        "product_id",
        "version",
        "price",
        coalesce("last_end", "first_seen").alias("valid_from"),
        "valid_to",
        (col("place") - zeroifnull("last_place")).alias("events"),
    )
