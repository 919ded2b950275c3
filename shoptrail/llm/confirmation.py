"""Verify candidate groups against their full shingle sets without enumerating all pairs.

Each group is split into blocks, and its anchor is replicated to every block. Members connected to
the anchor within a block are resolved (`is_settled`) and need not be compared with each other.
Unresolved members are compared with the rest of their group, after pruning the pairs that an exact
upper bound on the overlap rules out.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm import arrays
from shoptrail.llm.groups import replicate_into_tiles, with_group_totals
from shoptrail.llm.shingles import find_similar_pairs, set_differences
from shoptrail.llm.tasks import map_each_group
from shoptrail.operators.frames import union_all
from shoptrail.storage.scratch import Scratch

# A block's sets are compared in memory. A block is full once it reaches either limit.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000

# For groups of up to this many blocks, comparing all blocks is cheaper than computing the bound.
FEW_BLOCKS = 4

# Size ratio covered by one band. Sets in a band are compared with the same unresolved members.
_BAND_WIDTH = 1.01

_MEMBER_KEY = ["anchor", "doc_id"]


def verify_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return edges (`doc_id`, `root`) connecting each similar pair with a member in a group's core.

    `members` comes from `ChosenPathLSH.candidate_groups`; `sets` holds each member's `shingles`.
    """
    members = scratch.keep(_link_in_blocks(members, sets, threshold))
    edges = members.select("doc_id", "root")
    if not (multi_block_members := members.where(col("blocks") > 1)).isEmpty():
        tiled = _tile_unresolved_members(multi_block_members, threshold, scratch)
        edges = edges.union(scratch.keep(_link_in_tiles(tiled, sets, threshold)))
    return edges.where(col("doc_id") != col("root"))


def _link_in_blocks(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each member the `root` of its component within its block, preferring the anchor.

    In groups of more than `FEW_BLOCKS` blocks, `extras` lists its shingles that the anchor lacks.
    """
    few_blocks = FEW_BLOCKS
    weight = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    members = members.withColumn("share", weight.cast("decimal(18, 8)"))
    members = with_group_totals(
        members, "anchor", "doc_id", {"blocks": (F.sum, "share")}
    )
    members = members.withColumn("blocks", ceil("blocks").cast("bigint"))

    def link_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_anchor = block["doc_id"].to_numpy() == block["anchor"].to_numpy()
        roots = _find_roots(block, threshold)
        anchor_index = is_anchor.argmax()
        roots[roots == roots[anchor_index]] = block["anchor"][0].as_py()
        extras = pa.nulls(len(block), pa.list_(pa.int64()))
        if block["blocks"][0].as_py() > few_blocks:
            extras = set_differences(block["shingles"], anchor_index)
        linked = block.drop_columns(["tile", "shingles"]).append_column(
            "root", pa.array(roots)
        )
        is_primary_copy = ~is_anchor | (block["tile"].to_numpy() == 0)
        yield linked.append_column("extras", extras).filter(is_primary_copy)

    n_blocks = col("blocks")
    all_blocks = when(col("doc_id") == col("anchor"), sequence(lit(0), n_blocks - 1))
    tile = explode(all_blocks.otherwise(array(pmod(xxhash64("doc_id"), n_blocks))))
    df = members.join(sets, "doc_id").select(
        *members.columns, tile.alias("tile"), "shingles"
    )
    member_schema = ", ".join(map(" ".join, members.dtypes))
    schema = f"{member_schema}, root bigint, extras array<bigint>"
    return map_each_group(df, ["anchor", "tile"], "doc_id", link_block, schema)


def _link_in_tiles(tiled: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    def link_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"doc_id": tile["doc_id"], "root": _find_roots(tile, threshold)}
        )

    df = tiled.select("meeting", "tile", "doc_id").join(sets, "doc_id")
    return map_each_group(
        df, ["meeting", "tile"], "doc_id", link_tile, "doc_id bigint, root bigint"
    )


def _find_roots(rows: pa.RecordBatch, threshold: Fraction) -> np.ndarray:
    pairs = find_similar_pairs(rows["shingles"], threshold)
    return rows["doc_id"].to_numpy()[arrays.label_components(len(rows), *pairs)]


def _tile_unresolved_members(
    members: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Co-locate each unresolved member with the resolved and core members of compatible size.

    At threshold t, sets of sizes m and n are similar if they share at least t (m + n) / (1 + t)
    shingles. A member's maximum possible overlap therefore bounds the size of any match.
    """
    members = members.withColumn("is_settled", col("root") == col("anchor"))
    size, (numer, denom) = col("n_shingles"), threshold.as_integer_ratio()
    min_size = ceil(size * numer / denom)
    max_size = floor((size - zeroifnull("unmatched")) * (numer + denom) / numer) - size
    sides = (
        struct(lit(is_resolved).alias("side"), col(name).alias("unmatched"))
        for is_resolved, name in ((True, "not_in_settled"), (False, "not_in_left_over"))
    )
    probes = (
        members.where(~col("is_settled"))
        .join(_count_unmatched_shingles(members), _MEMBER_KEY, "left")
        .select("*", inline(array(*sides)))
        .where(min_size <= max_size)
        .withColumn(
            "band", explode(sequence(_size_band(min_size), _size_band(max_size)))
        )
        .withColumn("seeks", col("share"))
    )
    targets = members.where(col("is_settled") | col("is_core")).withColumns(
        {"side": col("is_settled"), "band": _size_band(size), "offers": col("share")}
    )
    candidates = union_all([probes, targets], pad=True).select(
        xxhash64("anchor", "side", "band").alias("meeting"), "doc_id", "seeks", "offers"
    )
    return replicate_into_tiles(
        scratch.keep(candidates), "meeting", "doc_id", col("seeks"), col("offers")
    )


def _count_unmatched_shingles(members: DataFrame) -> DataFrame:
    """Count each unresolved member's shingles absent from resolved and other unresolved members.

    The two counts are separate. Only `extras` are checked; all members are assumed to have the rest.
    """
    extras = members.select(
        *_MEMBER_KEY, "is_settled", explode("extras").alias("shingle")
    )
    extras = extras.withColumn("shingle", xxhash64("anchor", "shingle"))
    doc_counts = {
        "settled": (F.sum, col("is_settled").cast("int")),
        "left_over": (F.sum, (~col("is_settled")).cast("int")),
    }
    return (
        with_group_totals(
            extras, "shingle", "doc_id", doc_counts, having=col("left_over") > 0
        )
        .where(~col("is_settled"))
        .groupBy(*_MEMBER_KEY)
        .agg(
            count_if(col("settled") == 0).alias("not_in_settled"),
            count_if(col("left_over") == 1).alias("not_in_left_over"),
        )
    )


def _size_band(size: Column) -> Column:
    return when(col("blocks") > FEW_BLOCKS, floor(log(_BAND_WIDTH, size))).otherwise(0)
