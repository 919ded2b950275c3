"""Predicates and aggregates on the `event_type` and `price` columns of events and facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if

from shoptrail.functions.money import sum_where

# Maps each funnel stage to its count column in reports.
STAGE_COLUMNS = {"view": "views", "cart": "carts", "purchase": "purchases"}


def is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def stage_counts() -> list[Column]:
    """Return aggregate expressions that count `views`, `carts` and `purchases`."""
    return [
        count_if(is_event_type(stage)).alias(name)
        for stage, name in STAGE_COLUMNS.items()
    ]


def purchase_revenue() -> Column:
    """Sum the decimal `price` over purchase events, returning 0 if there are none."""
    return sum_where(col("price"), is_event_type("purchase"))
