"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    when,
)

from shoptrail.storage.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the lowest node id that it is connected to.

    `edges` has two columns of node ids. A component's lowest node gets no row of its own.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which converge in a logarithmic number of iterations even on long chains and
    never add edges. Minima use partial aggregation, so a hub's neighbours are never collected.
    """
    src_col, dst_col = edges.columns
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(
            edges.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
        )
        while not (
            unconverged := scratch.keep(_find_unconverged_nodes(edges))
        ).isEmpty():
            edges = scratch.keep(_small_star(_large_star(edges, unconverged), scratch))
        return materialize(edges.toDF("node", "component"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with a lower neighbour and degree > 1. If none exist, all components are stars."""
    lower_neighbour = when(col("node") == col("high"), col("low"))
    return (
        edges.withColumn("node", explode(array("high", "low")))
        .groupBy("node")
        .agg(F.min(lower_neighbour).alias("lowest"), count("*").alias("degree"))
        .where(isnotnull("lowest") & (col("degree") > 1))
        .drop("degree")
    )


def _large_star(edges: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    return edges.join(unconverged, col("low") == col("node"), "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Reconnect each node's lower neighbours to the lowest of them."""
    multi_parent_nodes = scratch.keep(
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"), F.max("low").alias("highest"))
        .where(col("lowest") < col("highest"))
    )
    should_reconnect = col("low") > col("lowest")
    return (
        edges.join(multi_parent_nodes, "high", "left")
        .select(
            when(should_reconnect, col("low")).otherwise(col("high")).alias("high"),
            coalesce("lowest", "low").alias("low"),
        )
        .distinct()
    )
