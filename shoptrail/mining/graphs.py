"""Graph analysis of products linked by clicks and of users linked by session tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from shoptrail.functions.events import is_event_type
from shoptrail.mining.sessions import order_by_session
from shoptrail.operators.components import connected_components
from shoptrail.operators.lookups import look_up
from shoptrail.operators.ordered import lead_value
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.propagation import propagate
from shoptrail.schemas import EVENT_TYPES
from shoptrail.storage.scratch import materialize

# Sentinel that the shop sends when the session token is missing. Unrelated users share it.
PLACEHOLDER_TOKEN = "00000000-0000-0000-0000-000000000000"


def product_pagerank(
    facts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank viewed products by PageRank, weighting edges by consecutive views within a session."""
    views = order_by_session(facts.where(is_event_type("view")))
    clicks = materialize(
        views.with_columns(target=lead_value("product_id"))
        .rows.groupBy(col("product_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    # `clicks` includes null targets and self-loops, so its sources cover every viewed product.
    edges = clicks.where("source <> target")
    nodes = materialize(
        clicks.selectExpr(
            "source AS node", "0 AS ins", "if(source <> target, weight, 0) AS outs"
        )
        .union(edges.selectExpr("target", "weight", "0"))
        .groupBy("node")
        .agg(F.sum("ins").alias("in_weight"), F.sum("outs").alias("out_weight"))
    )
    return pagerank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )


def purchase_path_probability(facts: DataFrame, steps: int = 10) -> DataFrame:
    """Compute the probability of any purchase within `steps` transitions of a view or cart event.

    Sessions are modelled as a Markov chain over (product, event type) states. Purchases and the
    end of a session are absorbing states.
    """
    state = struct("product_id", "event_type")
    converts = col("next.event_type") == "purchase"
    sessions = order_by_session(facts.where(col("event_type").isin(*EVENT_TYPES)))
    transitions = materialize(
        sessions.transform(lambda df: df.withColumn("state", state))
        .with_columns(next=lead_value("state"))
        .rows.where(~is_event_type("purchase"))
        .groupBy("state", when(~converts, col("next")).alias("next_state"))
        .agg(
            count("*").alias("taken"),
            count_if(converts).alias("buys"),
            F.min("event_id").alias("node"),
        )
    )
    states = materialize(
        transitions.groupBy("state").agg(
            F.min("node").alias("node"),
            F.sum("taken").alias("moves"),
            F.sum("buys").alias("buys"),
        )
    )
    # Reverse the edges, since probability propagates from each state back to its predecessors.
    reverse_edges = (
        transitions.select("state", "next_state", "taken")
        .join(states, "state")
        .join(states.selectExpr("state AS next_state", "node AS source"), "next_state")
        .selectExpr(
            "source", "node AS target", "taken / moves AS weight", "0D AS constant"
        )
    )
    direct_purchases = states.selectExpr("node", "node", "0D", "buys / moves")
    probabilities = propagate(reverse_edges.union(direct_purchases), 0.0, steps)
    return states.join(probabilities, "node").select(
        "state.*", "moves", least("value", lit(1.0)).alias("purchase_probability")
    )


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Find connected components of users who share session tokens, keyed by minimum user id.

    Each user is linked only to the token's minimum user id, which yields the same components as
    linking every pair.
    """
    valid = events.dropna(subset="user_id")
    pairs = valid.where(col("user_session") != PLACEHOLDER_TOKEN).select(
        "user_session", "user_id"
    )
    shared = materialize(
        pairs.groupBy("user_session")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .where(col("lowest") < col("highest"))
    )
    non_roots = connected_components(
        pairs.join(shared, "user_session").select("user_id", "lowest")
    )
    non_roots = non_roots.toDF("user_id", "group_id")
    sizes = materialize(
        non_roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    users = (
        valid.select("user_id")
        .distinct()
        .join(non_roots, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    return look_up(users, sizes, "group_id", "user_id", "left").select(
        "user_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
