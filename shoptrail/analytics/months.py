"""Month-end close and month-over-month variance reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    count,
    explode,
    expr,
    shiftright,
    to_date,
    trunc,
    when,
)

from shoptrail.functions.events import (
    STAGE_COLUMNS,
    is_event_type,
    purchase_revenue,
    stage_counts,
)
from shoptrail.functions.money import sum_where
from shoptrail.operators.lookups import look_up
from shoptrail.storage.scratch import materialize

_MONEY_TYPE = "decimal(20,2)"
_MEASURES = ("units", "revenue")


def month_to_date(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute event counts, buyers, revenue and month-to-date revenue per day and main category.

    `facts` must cover a single month.
    """
    main_categories = look_up(products, categories, "category_id", spread="product_id")
    main_categories = materialize(main_categories.select("product_id", "main_category"))
    day = expr("date_key DIV 100 % 100").cast("smallint").alias("day")
    buyer = when(is_event_type("purchase"), col("user_id")).alias("buyer")
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("main_category").orderBy("day")
    )
    return (
        look_up(facts, main_categories, "product_id", spread="user_id")
        .groupBy(day, "main_category", buyer)
        .agg(*stage_counts(), purchase_revenue().alias("revenue"))
        .groupBy("day", "main_category")
        .agg(
            *(F.sum(name).alias(name) for name in STAGE_COLUMNS.values()),
            count("buyer").alias("buyers"),
            F.sum("revenue").cast(_MONEY_TYPE).alias("revenue"),
        )
        .withColumn("month_to_date_revenue", cumulative_revenue.cast(_MONEY_TYPE))
    )


def revenue_change(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into four drivers.

    Products sold in only one of the two months count as `gained_revenue` or `lost_revenue`. For
    the others, `volume_effect` is the change in units at the previous month's mean price, rounded
    to cents per product, and `price_effect` is the remainder. The first month has no baseline and
    is omitted.
    """
    month = trunc(to_date("event_time"), "month").alias("month")
    sales = materialize(
        facts.where(is_event_type("purchase"))
        .groupBy("product_id", month)
        .agg(count("*").alias("units"), F.sum("price").alias("revenue"))
        .join(products.select("product_id", "category_id"), "product_id")
    )
    first_month, last_month = (
        sales.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    is_current_month = col("month") == col("month_start")
    month_over_month = (
        sales.withColumn("month_start", explode(array("month", add_months("month", 1))))
        .where((col("month_start") > first_month) & (col("month_start") <= last_month))
        .groupBy("month_start", "category_id", "product_id")
        .agg(
            *(sum_where(col(name), is_current_month).alias(name) for name in _MEASURES),
            *(
                sum_where(col(name), ~is_current_month).alias(f"old_{name}")
                for name in _MEASURES
            ),
        )
    )
    units, revenue = col("units"), col("revenue")
    old_units = col("old_units")
    old_revenue = col("old_revenue")
    in_both_months = (units > 0) & (old_units > 0)
    volume_effect = when(
        in_both_months, _scale_money(old_revenue, units - old_units, old_units)
    )
    aggregations = {
        "previous_revenue": F.sum(old_revenue),
        "revenue": F.sum(revenue),
        "gained_revenue": sum_where(revenue, old_units == 0),
        "lost_revenue": sum_where(old_revenue, units == 0),
        "volume_effect": sum_where(volume_effect, in_both_months),
        "price_effect": sum_where(
            revenue - old_revenue - volume_effect, in_both_months
        ),
    }
    return month_over_month.groupBy("month_start", "category_id").agg(
        *(total.cast(_MONEY_TYPE).alias(name) for name, total in aggregations.items())
    )


def _scale_money(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute `amount * numerator / denominator` exactly, rounding to cents half away from zero.

    `denominator` must be positive.
    """
    cents = (amount * 100).cast("decimal(22,0)") * numerator.cast("decimal(14,0)")
    rounded = call_function(
        "div", F.abs(cents) + shiftright(denominator, 1), denominator
    )
    return (
        when(cents < 0, -rounded).otherwise(rounded).cast("decimal(20,0)") / 100
    ).cast(_MONEY_TYPE)
