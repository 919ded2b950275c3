"""Sales reports on the star schema. Facts with no matching dimension row are dropped.

Facts are pre-aggregated by dimension key before joining, so the join scales with catalogue size
rather than event volume, and popular products do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, when, zeroifnull

from shoptrail.functions.events import is_event_type
from shoptrail.functions.money import percent
from shoptrail.operators.lookups import look_up
from shoptrail.operators.ordered import OrderedGroups, running_count, running_sum
from shoptrail.operators.ranking import ranking_order, top_k, top_k_per_group
from shoptrail.storage.scratch import materialize


def category_value(
    facts: DataFrame, products: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` category codes by total price of all events, including views and carts."""
    category_totals = (
        facts.groupBy("product_id")
        .agg(F.sum("price").alias("revenue"))
        .join(products, "product_id")
        .join(categories, "category_id")
        .groupBy("category_code")
        .agg(_sum_subtotals("revenue"))
    )
    return top_k(category_totals, k, "revenue", "category_code")


def brand_month_revenue(
    facts: DataFrame, products: DataFrame, dates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` (brand, month of year) pairs by revenue, including the null brand."""
    brand_month_totals = (
        facts.where(is_event_type("purchase"))
        .join(dates, "date_key")
        .groupBy("product_id", "month")
        .agg(F.sum("price").alias("total_revenue"))
        .join(products, "product_id")
        .groupBy("brand", "month")
        .agg(_sum_subtotals("total_revenue"))
    )
    return top_k(brand_month_totals, k, "total_revenue", "brand", "month")


def monthly_revenue(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute purchase count and revenue per calendar month."""
    return (
        _sales_by(facts, "date_key")
        .join(dates, "date_key")
        .groupBy("year", "month")
        .agg(F.sum("purchases").alias("purchases"), _sum_subtotals("revenue"))
    )


def category_subtotals(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up purchases, distinct buyers and revenue by subcategory, main category and overall."""
    hierarchy = ("main_category", "sub_category")
    level = (
        when(grouping("main_category") == 1, "total")
        .when(grouping("sub_category") == 1, "main")
        .otherwise("sub")
    )
    purchases = look_up(
        facts.where(is_event_type("purchase")), products, "product_id", spread="user_id"
    )
    buyer_totals = (
        look_up(purchases, categories, "category_id", spread="user_id")
        .groupingSets(
            [[*hierarchy[:depth], "user_id"] for depth in (2, 1, 0)],
            *hierarchy,
            "user_id",
        )
        .agg(
            level.alias("level"),
            count("*").alias("purchases"),
            F.sum("price").alias("revenue"),
        )
    )
    # A placeholder row with a null buyer ensures a grand total even when there are no purchases.
    total_placeholder = facts.sparkSession.range(1).select(lit("total").alias("level"))
    return (
        buyer_totals.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", *hierarchy)
        .agg(
            zeroifnull(F.sum("purchases")).alias("purchases"),
            count("user_id").alias("buyers"),
            _sum_subtotals("revenue"),
        )
    )


def top_products_per_category(
    facts: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each category's top `k` products by revenue, with their share of category revenue."""
    product_sales = _sales_by(facts, "product_id").join(products, "product_id")
    totals = product_sales.groupBy("category_id").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = top_k_per_group(
        product_sales, k, ["category_id"], ranking_order("revenue", "product_id")
    )
    share = percent(col("revenue"), col("category_revenue"))
    return top_products.join(totals, "category_id").select(
        "category_id",
        "position",
        "product_id",
        "brand",
        "revenue",
        share.alias("share_pct"),
    )


def abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all sold products by revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = col("revenue")
    product_sales = materialize(
        _sales_by(facts, "product_id").select("product_id", revenue)
    )
    ranked = OrderedGroups.split(
        product_sales.withColumn("descending", -revenue),
        [],
        ["descending", "product_id"],
    ).with_columns(position=running_count(), cumulative=running_sum(revenue))
    total = product_sales.agg(F.sum(revenue)).scalar()
    cumulative = col("cumulative").cast("decimal(30,2)")
    preceding_revenue_x100 = (cumulative - revenue) * 100
    abc_class = (
        when(preceding_revenue_x100 < total * a_percent, "A")
        .when(preceding_revenue_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        revenue,
        "position",
        cumulative.alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def _sales_by(facts: DataFrame, key: str) -> DataFrame:
    return (
        facts.where(is_event_type("purchase"))
        .groupBy(key)
        .agg(count("*").alias("purchases"), F.sum("price").alias("revenue"))
    )


def _sum_subtotals(col_name: str) -> Column:
    """Return an aggregate that sums subtotals, cast to the same decimal type as a sum of prices."""
    return zeroifnull(F.sum(col_name)).cast("decimal(20,2)").alias(col_name)
