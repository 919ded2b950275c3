"""Entry points that run the pattern mining queries on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.mining import baskets, graphs, paths
from shoptrail.sources.tables import DataFolder


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with confidence and lift."""
    return baskets.bought_together(DataFolder(spark, data_dir).facts)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two or more products bought together in at least three sessions."""
    return baskets.frequent_bundles(DataFolder(spark, data_dir).facts)


def frequent_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paths of two to four categories with support of at least five sessions and 0.5%."""
    data = DataFolder(spark, data_dir)
    return paths.frequent_category_paths(data.facts, data.products)


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the graph of consecutive views."""
    return graphs.product_pagerank(DataFolder(spark, data_dir).facts)


def purchase_path_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a purchase within ten steps of viewing or carting each product."""
    return graphs.purchase_path_probability(DataFolder(spark, data_dir).facts)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users connected by shared session tokens, such as households."""
    return graphs.linked_user_groups(DataFolder(spark, data_dir).raw_events)
