"""Approximate aggregations using fixed-size sketches, to avoid shuffling all users or prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
)

from shoptrail.functions.clock import GRAINS, period_start
from shoptrail.functions.events import STAGE_COLUMNS, is_event_type
from shoptrail.operators.lookups import look_up
from shoptrail.schemas import Table
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table_store import TableStore

# HyperLogLog with 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches", {"event_date": "date", "events": "bigint", "users": "binary"}
)


def category_funnel(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's exact event count and approximate distinct users per funnel stage."""
    per_stage = (
        look_up(facts, products, "product_id", spread="event_id")
        .groupBy("category_id", "event_type")
        .agg(
            count("*").alias("events"),
            hll_sketch_estimate(_user_sketch()).alias("users"),
        )
    )
    user_counts = (
        F.sum(when(is_event_type(stage), col("users")).otherwise(0)).alias(name)
        for stage, name in STAGE_COLUMNS.items()
    )
    return per_stage.groupBy("category_id").agg(
        F.sum("events").alias("events"), *user_counts
    )


def store_daily_sketches(store: TableStore, facts: DataFrame) -> DataFrame:
    """Write daily event counts and HLL user sketches, and return the stored table."""
    by_day = facts.groupBy(to_date("event_time").alias("event_date"))
    sketches = by_day.agg(count("*").alias("events"), _user_sketch().alias("users"))
    return store.replace(DAILY_USER_SKETCHES, sketches)


def active_users(
    daily_sketches: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Roll up daily sketches to event counts and approximate distinct users at each grain."""
    day = col("event_date")
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        daily_sketches.select(inline(array(*periods)), "events", "users")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
    )


def price_quantiles(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate price percentiles per main category and event type, without interpolation."""
    lookup = products.join(categories, "category_id").select(
        "product_id", "main_category"
    )
    estimates = percentile_approx(
        "price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        look_up(facts, materialize(lookup), "product_id", spread="event_id")
        .groupBy("main_category", "event_type")
        .agg(count("*").alias("events"), estimates.alias("prices"))
        .withColumns(
            {f"p{p}": col("prices")[index] for index, p in enumerate(percentiles)}
        )
        .drop("prices")
    )


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = ("product_id", "user_id", "brand"),
    one_in: int = 500,
) -> DataFrame:
    """Return values occurring in at least 1 / `one_in` of a column's non-null rows, with counts.

    The first pass finds candidates using a fixed number of counters per column, with no false
    negatives. The second counts only those, so the shuffle does not grow with the number of users.
    """
    n_tasks = events.sparkSession.sparkContext.defaultParallelism
    candidates = (
        events.select(*columns)
        .coalesce(n_tasks)
        .freqItems(list(columns), 0.5 / one_in)
        .first()
    )

    def build_group_key(name: str) -> Column:
        """Key candidates (at most 2 * `one_in`) by value, and group all other values under null."""
        is_candidate = col(name).isin(candidates[f"{name}_freqItems"])
        value = when(is_candidate, col(name).cast("string")).alias("value")
        return when(isnotnull(name), struct(lit(name).alias("column_name"), value))

    total = F.sum("estimated_events").over(Window.partitionBy("column_name"))
    return (
        events.select(inline(array(*map(build_group_key, columns))))
        .groupBy("column_name", "value")
        .agg(count("*").alias("estimated_events"))
        .withColumn("total_events", total)
        .where(
            isnotnull("value")
            & (col("estimated_events") * one_in >= col("total_events"))
        )
    )


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", HLL_BITS)
