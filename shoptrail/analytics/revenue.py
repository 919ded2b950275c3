"""Revenue reports on denormalized events.

Unless noted otherwise, `events` is the output of `cleaning.clean_amounts`, where prices are exact
decimals. Null keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, to_date

from shoptrail.functions.events import is_event_type
from shoptrail.functions.money import amount, nan_to_null
from shoptrail.operators.ranking import top_k


def event_type_totals(events: DataFrame) -> DataFrame:
    """Count events and sum prices per event type. Only the purchase total is sales revenue."""
    return _aggregate_totals(events, col("event_type"))


def daily_rollup(events: DataFrame) -> DataFrame:
    """Compute `event_type_totals` per day. Also supports streaming DataFrames."""
    return _aggregate_totals(events, _event_date(), col("event_type"))


def daily_sales(raw_events: DataFrame) -> DataFrame:
    """Compute daily purchase count and revenue from raw prices. Unpriced purchases still count."""
    purchases = raw_events.where(is_event_type("purchase")).withColumn(
        "price", amount(col("price"))
    )
    return _aggregate_totals(purchases, _event_date())


def revenue_per_day(events: DataFrame) -> DataFrame:
    """Compute purchase revenue for each day that has purchases."""
    return _revenue_by(events, _event_date(), "daily_revenue")


def daily_revenue(events: DataFrame) -> DataFrame:
    """Return `revenue_per_day` sorted by date, nulls last."""
    return revenue_per_day(events).orderBy(asc_nulls_last("event_date"))


def category_value(raw_events: DataFrame) -> DataFrame:
    """Sum raw prices per category code across all events, including views and carts."""
    total = F.sum(amount(col("price")))
    return raw_events.groupBy("category_code").agg(total.alias("total_value"))


def average_price(raw_events: DataFrame) -> DataFrame:
    """Compute the mean of the unrounded raw prices across all event types."""
    return raw_events.agg(avg(nan_to_null(col("price"))).alias("average_price"))


def top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` products by revenue. Null product ids are ranked as one group."""
    return top_k(
        _revenue_by(events, col("product_id"), "revenue"), k, "revenue", "product_id"
    )


def top_brands(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` brands by revenue. Null brands are dropped before ranking."""
    brand_revenue = _revenue_by(events.dropna(subset="brand"), col("brand"), "revenue")
    return top_k(brand_revenue, k, "revenue", "brand")


def top_categories(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` category codes by revenue. Null codes are ranked as one group."""
    category_revenue = _revenue_by(events, col("category_code"), "total_revenue")
    return top_k(category_revenue, k, "total_revenue", "category_code")


def top_named_categories(events: DataFrame, k: int = 10) -> DataFrame:
    """Return `top_categories` without the null code, which may leave fewer than `k` rows."""
    return top_categories(events, k).dropna(subset="category_code")


def _event_date() -> Column:
    return to_date("event_time").alias("event_date")


def _aggregate_totals(events: DataFrame, *keys: Column) -> DataFrame:
    return events.groupBy(*keys).agg(
        count("*").alias("total_events"), F.sum("price").alias("total_revenue")
    )


def _revenue_by(events: DataFrame, key: Column, output_col: str) -> DataFrame:
    return (
        events.where(is_event_type("purchase"))
        .groupBy(key)
        .agg(F.sum("price").alias(output_col))
    )
