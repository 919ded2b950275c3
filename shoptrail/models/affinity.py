"""Item-to-item similarity based on product co-occurrence in browsing sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from shoptrail.functions.events import is_event_type
from shoptrail.mining.sessions import order_by_session
from shoptrail.models.outcome import Predictions, report
from shoptrail.operators.ordered import lead_value, lag_value
from shoptrail.operators.ranking import ranking_order, top_k, top_k_per_group
from shoptrail.schemas import SESSION_KEY
from shoptrail.storage.scratch import Scratch, materialize


def build_weighted_edges(facts: DataFrame, scratch: Scratch) -> DataFrame:
    """Build symmetric (`product_id`, `other_id`) edges for products that co-occur in a session.

    Adjacent events add 1 to `weight` and events two steps apart add 0.5. Limiting the distance to
    two keeps the edge count linear in the number of events, regardless of session length.
    """
    steps = order_by_session(facts).with_columns(
        before=lag_value("product_id"), after=lead_value("product_id")
    )

    def to_edge(source: str, weight: float) -> Column:
        endpoints = least(source, "after").alias("low"), greatest(
            source, "after"
        ).alias("high")
        return struct(*endpoints, lit(weight).alias("weight"))

    edges = scratch.keep(
        steps.rows.select(
            inline(array(to_edge("product_id", 1.0), to_edge("before", 0.5)))
        )
        .where("low < high")
        .groupBy(col("low").alias("product_id"), col("high").alias("other_id"))
        .agg(F.sum("weight").alias("weight"))
    )
    return edges.union(edges.select("other_id", "product_id", "weight"))


def build_browsing_graph(facts: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the edges, with each endpoint's weighted degree as `strength` and `other_strength`."""
    edges = build_weighted_edges(facts, scratch)
    strengths = scratch.keep(
        edges.groupBy("product_id").agg(F.sum("weight").alias("strength"))
    )
    return edges.join(strengths, "product_id").join(
        strengths.toDF("other_id", "other_strength"), "other_id"
    )


def edge_similarity() -> Column:
    """Normalize an edge's weight by both endpoints' strengths to reduce popularity bias."""
    return col("weight") / sqrt(col("strength") * col("other_strength"))


def similar_products(
    facts: DataFrame, products: DataFrame, k: int = 5, min_sessions: int = 5
) -> Predictions:
    """Return the top `k` similar products for each product viewed in `min_sessions` or more.

    Candidates must meet the same session threshold. The model trains on views only; `products` is
    used for evaluation. Products with too few neighbours are padded with the most viewed products,
    at similarity 0.
    """
    with Scratch(facts.sparkSession) as scratch:
        pairs = materialize(
            _top_k_similar(facts.where(is_event_type("view")), k, min_sessions, scratch)
        )
    return report("similar products", pairs, _category_agreement(pairs, products))


def _top_k_similar(
    views: DataFrame, k: int, min_sessions: int, scratch: Scratch
) -> DataFrame:
    eligible = scratch.keep(
        views.groupBy("product_id")
        .agg(count_distinct(*SESSION_KEY).alias("sessions"))
        .where(col("sessions") >= min_sessions)
    )
    neighbours = (
        build_browsing_graph(views, scratch)
        .join(eligible, "product_id", "left_semi")
        .join(
            eligible.withColumnRenamed("product_id", "other_id"),
            "other_id",
            "left_semi",
        )
        .select("product_id", "other_id", edge_similarity().alias("similarity"))
    )
    most_viewed = top_k(eligible, k + 1, "sessions", "product_id").collect()
    fallback_ids = lit([row.product_id for row in most_viewed]).cast("array<bigint>")
    candidates = (
        neighbours.union(eligible.select("product_id", explode(fallback_ids), lit(0.0)))
        .where(col("product_id") != col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top = top_k_per_group(
        candidates, k, ["product_id"], ranking_order("similarity", "other_id")
    )
    return top.selectExpr(
        "product_id", "position", "other_id AS similar_product_id", "similarity"
    )


def _category_agreement(
    pairs: DataFrame, products: DataFrame
) -> dict[str, float | None]:
    categories = products.select("product_id", "category_id")
    is_same_category = when(col("category_id") == col("other_category"), 1).otherwise(0)
    return (
        pairs.join(categories, "product_id", "left")
        .join(
            categories.toDF("similar_product_id", "other_category"),
            "similar_product_id",
            "left",
        )
        .agg(
            count("*").alias("pairs"),
            avg(is_same_category).alias("same_category_share"),
        )
        .first()
        .asDict()
    )
