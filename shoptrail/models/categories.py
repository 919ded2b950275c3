"""Imputation of missing main categories for products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    trim,
    when,
)

from shoptrail.models.affinity import build_browsing_graph, edge_similarity
from shoptrail.models.features import deterministic_sum
from shoptrail.models.outcome import Predictions, report
from shoptrail.operators.ranking import ranking_order, first_per_group, top_k
from shoptrail.schemas import UNKNOWN
from shoptrail.storage.scratch import Scratch, materialize


def predict_categories(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> Predictions:
    """Predict every product's main category by a weighted vote of other products.

    Votes come from products of the same brand and from neighbours in the browsing graph. A
    product's own label is always excluded, so the reported accuracy is a leave-one-out estimate.
    """
    label = nullif("main_category", lit(UNKNOWN)).alias("known_category")
    catalogue = products.join(categories, "category_id", "left").select(
        "product_id", nullif(lower(trim("brand")), lit(UNKNOWN)).alias("brand"), label
    )
    with Scratch(facts.sparkSession) as scratch:
        result = materialize(_predict_by_vote(scratch.keep(catalogue), facts, scratch))
    is_correct = (col("known_category") == col("predicted_category")).cast("int")
    metrics = result.agg(
        count(is_correct).alias("labelled"), avg(is_correct).alias("accuracy")
    )
    return report("missing categories", result, metrics.first().asDict())


def _predict_by_vote(
    catalogue: DataFrame, facts: DataFrame, scratch: Scratch
) -> DataFrame:
    labelled = catalogue.dropna(subset="known_category").toDF(
        "other_id", "brand", "category"
    )
    neighbours = build_browsing_graph(facts, scratch).join(labelled, "other_id")
    votes = (
        _brand_votes(catalogue, labelled, scratch)
        .union(neighbours.select("product_id", "category", edge_similarity()))
        .groupBy("product_id", "category")
        .agg(deterministic_sum("vote").alias("votes"))
    )
    top_categories = first_per_group(
        votes, ["product_id"], ranking_order("votes", "category")
    )
    predicted = coalesce("category", _leave_one_out_mode(labelled))
    return catalogue.join(top_categories, "product_id", "left").select(
        "product_id", "known_category", predicted.alias("predicted_category")
    )


def _brand_votes(
    catalogue: DataFrame, labelled: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each category's smoothed share of the other labelled products of the same brand."""
    category_counts = (
        labelled.dropna(subset="brand").groupBy("brand", "category").count()
    )
    brand_totals = category_counts.groupBy("brand").agg(F.sum("count").alias("total"))
    label = col("known_category")
    other_count = col("count") - label.eqNullSafe(col("category")).cast("int")
    other_total = col("total") - label.isNotNull().cast("int")
    return (
        catalogue.join(
            scratch.keep(category_counts.join(brand_totals, "brand")), "brand"
        )
        .where(other_count > 0)
        .select(
            "product_id", "category", (other_count / (other_total + 1)).alias("vote")
        )
    )


def _leave_one_out_mode(labelled: DataFrame) -> Column:
    """Return the most frequent category among all other products, used when there are no votes."""
    top_two = top_k(
        labelled.groupBy("category").count(), 2, "count", "category"
    ).collect()
    if len(top_two) < 2:
        return lit(top_two[0].category if top_two else None).cast("string")
    (first, first_count), (second, second_count) = top_two
    mode_excluding_self = min((1 - first_count, first), (-second_count, second))[1]
    return when(col("known_category") == first, mode_excluding_self).otherwise(first)
