"""Candidate generation for set similarity joins, using random trees over MinHash tokens.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
samples some MinHash functions and routes every member to one child per function, keyed by its token
for that function. Two sets collide in a child with probability equal to their Jaccard similarity.
Small nodes are compared by brute force. Near-duplicates would never separate, so members close to a
large node's centroid (its core) stop branching and are grouped with all their potential matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoptrail.llm import arrays
from shoptrail.llm.groups import with_group_totals
from shoptrail.llm.tasks import map_each_group, map_group_batches
from shoptrail.operators.frames import union_all
from shoptrail.operators.lookups import look_up
from shoptrail.storage.scratch import Scratch

SKETCH_TOKENS = 256

# The top levels (the trunk) have large nodes in any real corpus, so they are computed in one step.
_TRUNK_DEPTH = 3

# Expected number of children shared by a pair at the threshold. Above 1, the probability of
# reaching a common leaf has a positive lower bound regardless of tree depth.
_GROWTH_FACTOR = 1.2

# Minimum similarity to the centroid for core members, as a fraction of the threshold.
_CORE_FRACTION = 0.9

# Expected sample size for a node's centroid, which only affects where comparisons happen.
_CENTROID_SAMPLE_SIZE = 64

# Fraction of the false-negative budget allocated to sketch comparison.
_SKETCH_MISS_RATE = 0.01


@dataclass(frozen=True)
class ChosenPathLSH:
    """Chosen Path LSH with enough trees to group a pair at `threshold` with probability `recall`."""

    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and leaf_size > 1"
            )

    @property
    def trees(self) -> int:
        min_branches, fraction = divmod(_GROWTH_FACTOR / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(200):
            loss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - loss_prob**min_branches * (
                1 - fraction + fraction * loss_prob
            )
        miss_prob = 1 - survival_prob * self.threshold**_TRUNK_DEPTH
        miss_budget = (1 - self.recall) * (1 - _SKETCH_MISS_RATE)
        return math.ceil(math.log(miss_budget, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> int:
        """A high-probability lower bound on matching sketch tokens for a pair at the threshold."""
        n, p = SKETCH_TOKENS, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(
            cdf <= (1 - self.recall) * _SKETCH_MISS_RATE for cdf in accumulate(pmf)
        )

    def sketch(
        self, elements: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Return each set's 8-bit MinHash sketch and its node below the trunk of each tree."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=SKETCH_TOKENS, dtype=np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        elements_u32 = elements.astype(np.uint32)
        hashes = np.empty_like(elements_u32)
        minima = np.zeros((len(offsets) - 1, SKETCH_TOKENS), np.uint64)
        for index, multiplier in enumerate(multipliers):
            np.multiply(elements_u32, multiplier, out=hashes)
            minima[non_empty, index] = np.minimum.reduceat(hashes, starts)
        tokens = arrays.mix64(
            minima + (np.arange(SKETCH_TOKENS, dtype=np.uint64) << np.uint64(32))
        )

        shape = self.trees, _TRUNK_DEPTH
        trunk_indices = rng.choice(
            SKETCH_TOKENS, shape, replace=math.prod(shape) > SKETCH_TOKENS
        )
        nodes = np.ascontiguousarray(tokens[:, trunk_indices].sum(axis=2)).view(
            np.int64
        )
        return arrays.matrix_to_binary_array(
            tokens.astype(np.uint8)
        ), arrays.matrix_to_list_array(nodes)

    def candidate_groups(self, sketches: DataFrame, scratch: Scratch) -> DataFrame:
        """Return groups as rows of `anchor` (one member's ID), `doc_id`, `n_shingles`, `is_core`.

        `sketches` must have `doc_id`, `n_shingles`, `sketch` and `nodes`. With probability
        `recall`, a similar pair shares a group and at least one of the two is in its core.
        """
        paths = sketches.select("doc_id", explode("nodes").alias("node"))
        level = _drop_singleton_nodes(paths).join(sketches.drop("nodes"), "doc_id")
        leaves, groups = [], []
        while True:
            level = scratch.keep(level)
            leaves.append(level.where(col("size") <= self.leaf_size))
            large_nodes = level.where(col("size") > self.leaf_size)
            if large_nodes.isEmpty():
                break
            large_nodes = scratch.keep(self._with_closeness(large_nodes, scratch))
            groups.append(self._around_cores(large_nodes))
            level = _drop_singleton_nodes(
                self._children(large_nodes.where(~col("is_core")))
            )

        schema = "anchor bigint, doc_id bigint, n_shingles bigint, is_core boolean"
        groups.append(
            map_group_batches(
                union_all(leaves), ["node"], "n_shingles", self._in_leaves, schema
            )
        )
        return (
            union_all(groups)
            .groupBy("anchor", "doc_id", "n_shingles")
            .agg(F.max("is_core").alias("is_core"))
        )

    def _in_leaves(self, leaves: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Group each leaf's members by comparing sketches of all pairs that pass a size filter."""
        nodes, ids, sizes = (
            leaves[name].to_numpy() for name in ("node", "doc_id", "n_shingles")
        )
        sketches = arrays.binary_to_matrix(leaves["sketch"], np.uint8, SKETCH_TOKENS)
        min_matches = self.least_agreement
        pairs, left, offset = [], np.arange(len(ids)), 0
        while len(left):
            offset += 1
            left = left[left + offset < len(ids)]
            same_leaf = nodes[left] == nodes[left + offset]
            left = left[
                same_leaf & (sizes[left] + 1 > self.threshold * sizes[left + offset])
            ]
            n_matches = np.count_nonzero(
                sketches[left] == sketches[left + offset], axis=1
            )
            similar = left[n_matches >= min_matches]
            pairs.append([similar, similar + offset])

        components = arrays.label_components(len(ids), *np.hstack(pairs))
        anchors = ids.copy()
        np.minimum.at(anchors, components, ids)
        members = {
            "anchor": anchors[components],
            "doc_id": ids,
            "n_shingles": sizes,
            "is_core": np.ones(len(ids), bool),
        }
        yield pa.record_batch(members).filter(np.bincount(components)[components] > 1)

    def _with_closeness(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Add `closeness` (the number of tokens matching the node's centroid) and `is_core`."""
        is_sampled = pmod(xxhash64("doc_id", "node"), "size") < _CENTROID_SAMPLE_SIZE
        sample = members.where(is_sampled).select("node", "doc_id", "sketch")
        centroids = map_each_group(
            sample, ["node"], "doc_id", _compute_centroid, "node bigint, centre binary"
        )
        closeness = arrow_udf(_count_sketch_matches, "bigint")("sketch", "centre")
        return (
            look_up(members, scratch.keep(centroids), "node", spread="doc_id")
            .withColumn("closeness", closeness)
            .withColumn("is_core", col("closeness") >= self._core_closeness)
            .drop("centre")
        )

    @property
    def _core_closeness(self) -> int:
        return math.ceil(_CORE_FRACTION * self.threshold * SKETCH_TOKENS)

    def _around_cores(self, members: DataFrame) -> DataFrame:
        """Group each core with its potential matches, pruning by the triangle inequality."""
        radius = SKETCH_TOKENS - self.least_agreement
        nearby = members.where(col("closeness") >= self._core_closeness - radius).drop(
            "sketch"
        )
        sort_key = struct(-col("closeness"), "doc_id", "is_core")
        return with_group_totals(
            nearby, "node", "doc_id", {"first": (F.min, sort_key)}, col("first.is_core")
        ).select(col("first.doc_id").alias("anchor"), "doc_id", "n_shingles", "is_core")

    def _children(self, members: DataFrame) -> DataFrame:
        """Assign members to child nodes using token positions sampled per node."""
        uniform_draw = pmod(xxhash64("node"), lit(1024)) / 1024
        n_branches = floor(uniform_draw + _GROWTH_FACTOR / self.threshold)
        token_index = pmod(xxhash64("node", "branch"), lit(SKETCH_TOKENS)).cast("int")
        token = col("sketch").substr(token_index + 1, lit(1))
        return members.withColumn(
            "branch", explode(sequence(lit(1), n_branches))
        ).select(
            xxhash64("node", "branch", token).alias("node"),
            "doc_id",
            "n_shingles",
            "sketch",
        )


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    size_agg = {"size": (F.sum, lit(1))}
    return with_group_totals(
        members, "node", "doc_id", size_agg, having=col("size") > 1
    )


def _compute_centroid(voters: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sketches = arrays.binary_to_matrix(voters["sketch"], np.uint8, SKETCH_TOKENS)
    centroid = bytes(np.bincount(tokens).argmax() for tokens in sketches.T)
    yield pa.record_batch({"node": voters["node"][:1], "centre": [centroid]})


def _count_sketch_matches(one: pa.Array, other: pa.Array) -> pa.Array:
    one, other = (
        arrays.binary_to_matrix(side, np.uint8, SKETCH_TOKENS) for side in (one, other)
    )
    return pa.array(np.count_nonzero(one == other, axis=1))
