"""Iterative value propagation along the edges of a weighted graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from shoptrail.storage.scratch import Scratch, materialize

# Nodes with more outgoing edges than this are salted across several join keys.
LINKS_PER_LANE = 20_000

# Checkpoint interval, which bounds both the query plan size and the recomputation needed after an
# executor is lost.
_ITERATIONS_PER_WRITE = 4


def propagate(
    edges: DataFrame,
    initial_value: float,
    iterations: int,
    links_per_lane: int = LINKS_PER_LANE,
) -> DataFrame:
    """Return each `node` with its `value` after the given number of synchronous updates.

    All nodes start at `initial_value`. In each iteration an edge contributes its `source` value
    times `weight`, plus `constant`, to its `target`, whose new value is the sum of contributions.
    Every node must have an incoming edge, even if it is only a zero-weight self-loop.

    The edges are partitioned, sorted and cached once, so an iteration shuffles only values.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        hubs = scratch.keep(
            edges.groupBy("source")
            .agg(ceil(count("*") / links_per_lane).cast("int").alias("lanes"))
            .where(col("lanes") > 1)
        )
        salted = (
            edges.join(hubs, "source", "left")
            .withColumn("lane", zeroifnull(pmod(F.hash("target"), col("lanes"))))
            .drop("lanes")
            .join(hubs.withColumnRenamed("source", "target"), "target", "left")
            .fillna(1, "lanes")
            .repartition("source", "lane")
            .sortWithinPartitions("source", "lane")
            .persist()
        )
        try:
            values = _sum_contributions(salted.withColumn("value", lit(initial_value)))
            for iteration in range(1, iterations):
                if iteration % _ITERATIONS_PER_WRITE == 0:
                    values = scratch.keep(values)
                values = _sum_contributions(
                    salted.join(_replicate_per_salt(values), ["source", "lane"])
                )
            return materialize(values.drop("lanes"))
        finally:
            salted.unpersist()


def _replicate_per_salt(values: DataFrame) -> DataFrame:
    salt = explode(sequence(lit(0), col("lanes") - 1))
    return values.select(col("node").alias("source"), salt.alias("lane"), "value")


def _sum_contributions(edges_with_values: DataFrame) -> DataFrame:
    contribution = col("weight") * col("value") + col("constant")
    by_target = edges_with_values.groupBy(col("target").alias("node"), "lanes")
    return by_target.agg(F.sum(contribution).alias("value"))
