"""Datasets for the four standard charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from shoptrail.functions.events import is_event_type
from shoptrail.operators.ranking import ranking_order, top_k_per_group
from shoptrail.storage.scratch import materialize


def chart_datasets(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the labelled data points of each chart, numbered in display order.

    Bar charts are sorted by value descending, and the daily line chart by date. `events` is the
    output of `cleaning.clean_amounts`. All charts are computed in a single scan.
    """

    def make_point(chart: str, label: Column, value: Column = col("price")) -> Column:
        return struct(
            lit(chart).alias("chart"),
            label.cast("string").alias("label"),
            value.cast("decimal(18,2)").alias("value"),
        )

    count_point = make_point("event_types", col("event_type"), lit(1))
    revenue_points = (
        make_point("category_revenue", col("category_code")),
        make_point("brand_revenue", col("brand")),
        make_point("daily_revenue", to_date("event_time")),
    )
    event_points = when(
        is_event_type("purchase"), array(count_point, *revenue_points)
    ).otherwise(array(count_point))
    totals = materialize(
        events.select(inline(event_points))
        .where("label IS NOT NULL OR chart <> 'brand_revenue'")
        .groupBy("chart", "label")
        .agg(F.sum("value").alias("value"))
    )
    # The null category code can take a top-k slot, but is dropped from the chart after ranking.
    is_top_k_chart = col("chart").isin("category_revenue", "brand_revenue")
    top_points = top_k_per_group(
        totals.where(is_top_k_chart), k, ["chart"], ranking_order("value", "label")
    )
    points = totals.where(~is_top_k_chart).union(
        top_points.drop("position").dropna(subset="label")
    )
    bar_height = when(col("chart") != "daily_revenue", col("value"))
    chart_window = Window.partitionBy("chart").orderBy(
        bar_height.desc(), asc_nulls_last("label")
    )
    return points.select(
        "chart", row_number().over(chart_window).alias("position"), "label", "value"
    )
