"""A random forest trained with Spark ML and evaluated as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, sequence, when

from shoptrail.llm.matches import let
from shoptrail.storage.scratch import Scratch


class TreeNode(NamedTuple):
    """Branches to `low` if the feature is <= `threshold`, else `high`. A leaf points to itself."""

    feature: int
    threshold: float
    low: int
    high: int
    chance: float


@dataclass(frozen=True)
class Forest:
    nodes: Sequence[TreeNode]
    roots: Sequence[int]
    depth: int

    @classmethod
    def fit(cls, train_df: DataFrame, trees: int, depth: int, seed: int) -> Forest:
        """Train a forest to predict a boolean `label` from `features`, an array of doubles.

        With a single class, the model always predicts that class. With no rows, it predicts true.
        """
        spark = train_df.sparkSession
        with Scratch(spark) as scratch:
            # Spark ML sampling depends on partitioning and row order; fix both for reproducibility.
            train_df = (
                scratch.keep(train_df)
                .coalesce(1)
                .sortWithinPartitions("features", "label")
            )
            min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
            if min_label == max_label:
                return cls(
                    [TreeNode(0, 0.0, 0, 0, float(min_label is not False))], [0], 1
                )
            model = RandomForestClassifier(
                numTrees=trees,
                maxDepth=depth,
                featureSubsetStrategy="onethird",
                seed=seed,
            ).fit(
                train_df.select(
                    array_to_vector("features").alias("features"),
                    col("label").cast("double"),
                )
            )
            path = scratch.new_path()
            model.save(path)
            node_rows = (
                spark.read.parquet(f"{path}/data")
                .select("treeID", "nodeData.*")
                .collect()
            )

        node_rows.sort(key=lambda node: (node.treeID, node.id))
        nodes = []
        for index, node in enumerate(node_rows):
            root = index - node.id
            prob = node.impurityStats[1] / (sum(node.impurityStats) or 1)
            if node.leftChild < 0:
                nodes.append(TreeNode(0, 0.0, index, index, prob))
            else:
                split = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
                nodes.append(
                    TreeNode(
                        *split, root + node.leftChild, root + node.rightChild, prob
                    )
                )
        return cls(
            nodes,
            [index for index, node in enumerate(node_rows) if node.id == 0],
            depth,
        )

    def chance(self, features: Column) -> Column:
        """Return the positive-class probability, averaged over the leaf reached in each tree."""
        nodes_sql = ", ".join(
            "struct({}, {!r}D, {}, {}, {!r}D)".format(*node) for node in self.nodes
        )
        fields = "feature: int, threshold: double, low: int, high: int, chance: double"

        def predict_probability(nodes: Column, features: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = features[node["feature"]] <= node["threshold"]
                return nodes[when(is_low, node["low"]).otherwise(node["high"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                levels = sequence(lit(1), lit(self.depth))
                return acc + aggregate(levels, nodes[root], descend)["chance"]

            return aggregate(lit(list(self.roots)), lit(0.0), add_tree_score) / len(
                self.roots
            )

        return let(
            expr(f"array({nodes_sql})").cast(f"array<struct<{fields}>>"),
            lambda nodes: let(
                features, lambda values: predict_probability(nodes, values)
            ),
        )
