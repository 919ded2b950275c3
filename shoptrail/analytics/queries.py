"""Report entry points for a data directory: raw event reports first, then star schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shoptrail.analytics import (
    activity,
    charts,
    customers,
    funnels,
    months,
    prices,
    revenue,
    sales,
    sketches,
)
from shoptrail.operators.frames import union_all
from shoptrail.schemas import RAW_EVENTS, WAREHOUSE_TABLES
from shoptrail.sources.tables import DataFolder
from shoptrail.star import cleaning
from shoptrail.storage.scratch import scratch_path
from shoptrail.storage.table_store import TableStore


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest cleaned events."""
    return activity.get_earliest_events(_load_clean_events(spark, data_dir)).drop(
        "source_file"
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the raw feed and in each warehouse table."""
    data = DataFolder(spark, data_dir)
    return union_all(
        data.read(table)
        .select(lit(table.name), count("*"))
        .toDF("table_name", "row_count")
        for table in (RAW_EVENTS, *WAREHOUSE_TABLES)
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type at the raw, clean and enriched stages."""
    data = DataFolder(spark, data_dir)
    stages = {
        "raw": data.raw_events,
        "clean": cleaning.clean_events(data.raw_events),
        "enriched": cleaning.enrich(data.raw_events),
    }
    return union_all(
        activity.event_type_counts(events).select(lit(stage).alias("stage"), "*")
        for stage, events in stages.items()
    )


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events and sum their prices per event type."""
    return revenue.event_type_totals(_load_clean_amounts(spark, data_dir))


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price across all raw events."""
    return revenue.average_price(DataFolder(spark, data_dir).raw_events)


def top_brands_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-null brands by raw event count."""
    return activity.top_brands(DataFolder(spark, data_dir).raw_events)


def top_brands_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by deduplicated event count, ranking missing brands as unknown."""
    return activity.top_brands(cleaning.enrich(DataFolder(spark, data_dir).raw_events))


def top_feed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by cleaned event count. Null user ids are ranked as one group."""
    return activity.top_users(_load_clean_events(spark, data_dir))


def category_value_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prices of all raw events per category code."""
    return revenue.category_value(DataFolder(spark, data_dir).raw_events)


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by view count."""
    return activity.top_viewed_products(_load_clean_events(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by purchase revenue."""
    return revenue.top_products(_load_clean_amounts(spark, data_dir))


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten category codes by purchase revenue, including the null code."""
    return revenue.top_categories(_load_clean_amounts(spark, data_dir))


def top_named_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null category codes among the top ten by purchase revenue."""
    return revenue.top_named_categories(_load_clean_amounts(spark, data_dir))


def top_brands_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-null brands by purchase revenue."""
    return revenue.top_brands(_load_clean_amounts(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase revenue per day, sorted by date."""
    return revenue.daily_revenue(_load_clean_amounts(spark, data_dir))


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase events as a percentage of view events."""
    return funnels.conversion_rate(_load_clean_events(spark, data_dir))


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart datasets for top categories, top brands, event types and daily revenue."""
    return charts.chart_datasets(_load_clean_amounts(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, users and brands that account for at least 0.2% of raw events."""
    return sketches.heavy_hitters(DataFolder(spark, data_dir).raw_events)


def category_value_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten category codes by total price across all fact rows."""
    data = DataFolder(spark, data_dir)
    return sales.category_value(data.facts, data.products, data.categories)


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per event type."""
    return activity.event_type_counts(DataFolder(spark, data_dir).facts)


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most facts."""
    return activity.top_users(DataFolder(spark, data_dir).facts)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour of day."""
    data = DataFolder(spark, data_dir)
    return activity.hourly_activity(data.facts, data.dates)


def hourly_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per hour of day, sorted by count descending."""
    data = DataFolder(spark, data_dir)
    return activity.hourly_purchases(data.facts, data.dates)


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, revenue and conversion per weekday and hour."""
    data = DataFolder(spark, data_dir)
    return activity.weekday_hour_activity(data.facts, data.dates)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration, event counts and revenue per session."""
    return activity.session_summary(DataFolder(spark, data_dir).facts)


def daily_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, bounces, conversion and mean basket value per day."""
    return funnels.daily_session_funnel(DataFolder(spark, data_dir).facts)


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per funnel stage for the top ten categories by viewers."""
    data = DataFolder(spark, data_dir)
    return funnels.category_funnel(data.facts, data.products)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journeys per category that reach view, cart and purchase in order within a session."""
    data = DataFolder(spark, data_dir)
    return funnels.ordered_funnel(data.facts, data.products)


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the buyer's prior views of the product and the time since them."""
    return funnels.time_to_purchase(DataFolder(spark, data_dir).facts)


def brand_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (brand, month) pairs by purchase revenue."""
    data = DataFolder(spark, data_dir)
    return sales.brand_month_revenue(data.facts, data.products, data.dates)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase count and revenue per calendar month."""
    data = DataFolder(spark, data_dir)
    return sales.monthly_revenue(data.facts, data.dates)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change by volume, price and assortment."""
    data = DataFolder(spark, data_dir)
    return months.revenue_change(data.facts, data.products)


def category_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and buyers over the category hierarchy, with subtotals and a grand total."""
    data = DataFolder(spark, data_dir)
    return sales.category_subtotals(data.facts, data.products, data.categories)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten products by revenue, with their share of category revenue."""
    data = DataFolder(spark, data_dir)
    return sales.top_products_per_category(data.facts, data.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to sold products, using cumulative revenue thresholds of 80% and 95%."""
    return sales.abc_classes(DataFolder(spark, data_dir).facts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention for daily, weekly and monthly cohorts."""
    return customers.cohort_retention(DataFolder(spark, data_dir).facts)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and 1-day, 7-day and 30-day active users per day."""
    return customers.rolling_active_users(DataFolder(spark, data_dir).facts)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(DataFolder(spark, data_dir).facts)


def median_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of median viewed price to median purchase price per category."""
    data = DataFolder(spark, data_dir)
    return prices.median_price_ratio(data.facts, data.products)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history, with one version per period of constant price."""
    return prices.price_history(DataFolder(spark, data_dir).facts)


def approx_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per funnel stage for every category."""
    data = DataFolder(spark, data_dir)
    return sketches.category_funnel(data.facts, data.products)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and monthly active users."""
    store = TableStore(spark, scratch_path(spark))
    return sketches.active_users(
        sketches.store_daily_sketches(store, DataFolder(spark, data_dir).facts)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per main category and event type."""
    data = DataFolder(spark, data_dir)
    return sketches.price_quantiles(data.facts, data.products, data.categories)


def _load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_events(DataFolder(spark, data_dir).raw_events)


def _load_clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_amounts(DataFolder(spark, data_dir).raw_events)
