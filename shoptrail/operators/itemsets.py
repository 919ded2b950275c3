"""Exact frequent pair and itemset mining, without collecting whole baskets in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
)

from shoptrail.operators.frames import union_all
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.storage.scratch import Scratch, materialize

# Larger baskets are self-joined in tiles of about this many items to spread the work across tasks.
ITEMS_PER_TILE = 256


def generate_pair_occurrences(
    basket_items: DataFrame, min_support: int, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return all occurrences (`basket`, `item`, `other`) of pairs that can reach `min_support`.

    `basket_items` has one row per `basket` and `item`, with the basket's `size`. In the result
    `item` is the less frequent of the two. Some pairs below `min_support` may be included.

    A full self-join would be quadratic in the largest basket, so each item first excludes its
    `min_support - 1` largest baskets. Two items that share `min_support` baskets still co-occur in
    the smallest of them, so candidates come from the remaining baskets alone (the prefix filter of
    Chaudhuri et al., 2006). The excluded baskets are then looked up once per candidate pair.
    """
    items = materialize(_find_frequent_items(basket_items, min_support))
    prefixes = basket_items.join(items, "item").where(
        ~array_contains("aside", col("basket"))
    )
    tile_count = ceil(col("size") / items_per_tile).cast("int")
    left = prefixes.withColumn("tile", explode(sequence(lit(0), tile_count - 1)))
    right = prefixes.select(
        "basket",
        pmod(F.hash("item"), tile_count).alias("tile"),
        col("item").alias("other"),
        col("support").alias("other_support"),
        col("aside").alias("other_aside"),
    )
    prefix_matches = materialize(
        left.join(right, ["basket", "tile"])
        .where("(support, item) < (other_support, other)")
        .select(
            "basket",
            "item",
            "other",
            array_union("aside", "other_aside").alias("aside"),
        )
    )
    suffix_matches = (
        prefix_matches.select("item", "other", "aside")
        .distinct()
        .select(explode("aside").alias("basket"), "item", "other")
        .join(basket_items, ["basket", "item"], "left_semi")
        .join(
            basket_items.withColumnRenamed("item", "other"),
            ["basket", "other"],
            "left_semi",
        )
    )
    return prefix_matches.drop("aside").unionByName(suffix_matches)


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return one row per pair (`item`, `other`) whose `baskets` count is at least `min_support`."""
    return _filter_by_min_support(
        generate_pair_occurrences(basket_items, min_support),
        ["item", "other"],
        min_support,
    )


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return sorted sets of two or more `items` whose `baskets` count is at least `min_support`.

    Itemsets grow by one item per level, from least to most frequent. An occurrence is extended only
    by frequent pairs in the same basket, so the cost scales with the size of the result.
    """
    pairs = generate_pair_occurrences(basket_items, min_support)
    candidates = pairs.withColumn("items", array("item", "other"))
    levels, frequent_pairs = [], None
    with Scratch(basket_items.sparkSession) as scratch:
        while True:
            candidates = scratch.keep(candidates)
            levels.append(
                materialize(_filter_by_min_support(candidates, ["items"], min_support))
            )
            if levels[-1].isEmpty():
                return union_all(levels).withColumn("items", sort_array("items"))
            occurrences = candidates.join(levels[-1], "items", "left_semi")
            if frequent_pairs is None:
                frequent_pairs = occurrences.drop("items")
            candidates = (
                occurrences.select("basket", "items", col("other").alias("item"))
                .join(frequent_pairs, ["basket", "item"])
                .withColumn("items", array_append("items", col("other")))
            )


def _find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return each frequent `item` with its `support` and its excluded largest baskets (`aside`)."""
    largest = top_k_per_group(
        basket_items, min_support - 1, ["item"], [desc("size"), "basket"]
    )
    return (
        _filter_by_min_support(basket_items, ["item"], min_support)
        .withColumnRenamed("baskets", "support")
        .join(
            largest.groupBy("item").agg(collect_list("basket").alias("aside")),
            "item",
            "left",
        )
        .withColumn("aside", coalesce("aside", array()))
    )


def _filter_by_min_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    counts = occurrences.groupBy(*keys).agg(count("*").alias("baskets"))
    return counts.where(col("baskets") >= min_support)
