"""Weighted PageRank."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptrail.operators.frames import create_local_df
from shoptrail.operators.propagation import propagate

_LINKS_SCHEMA = "source bigint, target bigint, weight double, constant double"


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add each node's `score` after the given number of iterations, starting from uniform scores.

    `edges` has `source`, `target` and `weight`. `nodes` has `node` and `out_weight`, its total
    outgoing weight. Dangling nodes (no outgoing edges) distribute their score evenly to all nodes,
    so scores sum to 1.

    A virtual node tracks the mean score of the dangling nodes by receiving a share of their
    incoming contributions. It links to every node, which avoids a global aggregation per iteration.
    """
    is_dangling = col("out_weight") == 0
    node_count, dangling_count = nodes.agg(count("*"), count_if(is_dangling)).first()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))

    virtual_id = _find_unused_node_id(nodes)
    transitions = edges.join(nodes, col("source") == col("node")).select(
        "source", "target", damping * col("weight") / col("out_weight"), lit(0.0)
    )
    from_virtual = nodes.select(
        lit(virtual_id),
        "node",
        lit(damping * dangling_count / node_count),
        lit((1 - damping) / node_count),
    )
    self_loop = create_local_df(
        nodes.sparkSession, [(virtual_id, virtual_id, 0.0, 0.0)], _LINKS_SCHEMA
    )
    augmented_edges = self_loop.union(transitions).union(from_virtual)
    to_virtual = (
        augmented_edges.join(
            nodes.where(is_dangling), col("target") == col("node"), "left_semi"
        )
        .groupBy("source")
        .agg(
            lit(virtual_id),
            *(F.sum(name) / max(dangling_count, 1) for name in ("weight", "constant")),
        )
    )
    scores = propagate(augmented_edges.union(to_virtual), 1 / node_count, iterations)
    return nodes.join(scores.withColumnRenamed("value", "score"), "node")


def _find_unused_node_id(nodes: DataFrame) -> int:
    candidates = itertools.count(-(2**63))
    return next(
        node for node in candidates if nodes.where(col("node") == node).isEmpty()
    )
