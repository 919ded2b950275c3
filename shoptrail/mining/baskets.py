"""Market basket analysis. A basket is the set of distinct products purchased in one session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, count_if, explode, size

from shoptrail.functions.events import is_event_type
from shoptrail.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from shoptrail.schemas import SESSION_KEY
from shoptrail.storage.scratch import materialize


def bought_together(facts: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return association rules for product pairs found in at least `min_baskets` baskets.

    Each pair appears in both directions, with its confidence and lift.
    """
    basket_items = _basket_contents(facts)
    total_baskets = basket_items.agg(count_if("is_first")).scalar()
    item_counts = materialize(basket_items.groupBy("item").count())
    directed_pairs = array(array("item", "other"), array("other", "item"))
    confidence = col("baskets") / col("own")
    return (
        find_frequent_pairs(basket_items.where(col("size") > 1), min_baskets)
        .select(explode(directed_pairs).alias("pair"), "baskets")
        .selectExpr("pair[0] AS product_id", "pair[1] AS other_product_id", "baskets")
        .join(item_counts.toDF("product_id", "own"), "product_id")
        .join(item_counts.toDF("other_product_id", "others"), "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "baskets",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("others")).alias("lift"),
        )
    )


def frequent_bundles(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return itemsets of two or more products found in at least `min_baskets` baskets.

    Each itemset is formatted as a comma-separated string of product ids.
    """
    basket_items = _basket_contents(facts).where(col("size") > 1)
    return find_frequent_itemsets(basket_items, min_baskets).select(
        array_join(col("items").cast("array<string>"), ",").alias("products"),
        size("items").alias("set_size"),
        "baskets",
    )


def _basket_contents(facts: DataFrame) -> DataFrame:
    """Return one row per basket and item.

    A basket is keyed by its minimum event id, and `is_first` flags the row with that id.
    """
    purchases = materialize(
        facts.where(is_event_type("purchase"))
        .groupBy(*SESSION_KEY, col("product_id").alias("item"))
        .agg(F.min("event_id").alias("event_id"))
    )
    baskets = materialize(
        purchases.groupBy(*SESSION_KEY).agg(
            F.min("event_id").alias("basket"), count("*").alias("size")
        )
    )
    return materialize(
        purchases.join(baskets, list(SESSION_KEY)).selectExpr(
            "basket", "item", "size", "event_id = basket AS is_first"
        )
    )
