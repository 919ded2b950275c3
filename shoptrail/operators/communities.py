"""Community detection on a weighted graph using label propagation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    ifnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from shoptrail.operators.lookups import look_up
from shoptrail.operators.ranking import first_per_group
from shoptrail.storage.scratch import Scratch

# Nodes with more edges are salted. At most one node is broadcast per this many edges.
LINKS_PER_LANE = 50_000


def find_communities(
    edges: DataFrame, scratch: Scratch, sweeps: int = 5, resolution: float = 3.0
) -> DataFrame:
    """Assign each `node` a `community`, given (`node`, `other`, `weight`) edges in both directions.

    In each sweep, every node joins the community that maximises its edge weight to that community
    minus `resolution` times the weight expected at random (Barber and Clark, "Detecting Network
    Communities by Propagating Labels under Constraints", 2009). The penalty stops a hub from
    merging everything into one community. Half of the nodes are updated at a time to keep labels
    from oscillating between neighbours.

    The edges are partitioned and cached once, and the labels are shuffled to match. `edges` is read
    twice, so write it to scratch first if it is expensive to compute.
    """
    strengths = edges.groupBy("node").agg(
        F.sum("weight").alias("strength"),
        ceil(count("*") / LINKS_PER_LANE).alias("lanes"),
    )
    nodes = scratch.keep(strengths.withColumn("community", col("node")))
    total_strength = nodes.agg(F.sum("strength")).first()[0]
    if not total_strength:
        return nodes.select("node", "community")

    own_strength = when(col("choice") == col("community"), col("strength")).otherwise(0)
    expected_weight = col("strength") * (col("volume") - own_strength) / total_strength
    gain = col("weight") - resolution * expected_weight
    gain_order = [desc("gain"), "choice"]

    edges = _partition_edges(edges, nodes).persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        edges.count()
        for step in range(2 * sweeps):
            is_active = pmod(xxhash64("node", lit(step // 2)), lit(2)) == step % 2
            candidates = (
                _offers(edges.where(is_active), nodes)
                .join(_explode_salts(nodes.where(is_active)), ["node", "lane"])
                .select(
                    "node", "lane", "strength", "lanes", "choice", gain.alias("gain")
                )
            )
            best_per_salt = first_per_group(candidates, ["node", "lane"], gain_order)
            updated = first_per_group(best_per_salt, ["node"], gain_order).drop(
                "lane", "gain"
            )
            nodes = scratch.keep(
                nodes.where(~is_active).union(updated).hint("rebalance")
            )
    finally:
        edges.unpersist()
    return nodes.select("node", "community")


def _partition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Partition edges by `other` and its salt (`lane`), adding `node`'s salt count (`lanes`)."""
    hubs = broadcast(nodes.where("lanes > 1").select("node", "lanes"))
    salt_count = ifnull("lanes", lit(1))
    return (
        edges.join(hubs.withColumnRenamed("node", "other"), "other", "left")
        .select(
            "node", "other", "weight", pmod(xxhash64("node"), salt_count).alias("lane")
        )
        .join(hubs, "node", "left")
        .withColumn("lanes", salt_count)
        .repartition("other", "lane")
        .sortWithinPartitions("other", "lane")
    )


def _offers(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum each node's `weight` to each neighbouring community (`choice`), with its `volume`.

    The result is partitioned by `node` and `lane`, so ranking on those keys needs no extra shuffle.
    """
    volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    labels = _explode_salts(look_up(nodes, volumes, "community", spread="node"))
    labels = labels.selectExpr("node AS other", "lane", "community AS choice", "volume")
    return (
        edges.join(labels, ["other", "lane"])
        .selectExpr(
            "node",
            "pmod(xxhash64(choice), lanes) AS lane",
            "choice",
            "volume",
            "weight",
        )
        .repartition("node", "lane")
        .groupBy("node", "lane", "choice", "volume")
        .agg(F.sum("weight").alias("weight"))
    )


def _explode_salts(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr("*", "explode(sequence(0, lanes - 1)) AS lane")
