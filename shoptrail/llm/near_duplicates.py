"""Group near-duplicate documents using Chosen Path LSH, verified against full shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shoptrail.llm import arrays
from shoptrail.llm.chosen_path import ChosenPathLSH
from shoptrail.llm.confirmation import verify_candidates
from shoptrail.llm.groups import with_group_totals
from shoptrail.llm.shingles import shingle_sets
from shoptrail.llm.tasks import map_each_group, make_text_udf
from shoptrail.operators.components import connected_components
from shoptrail.storage.scratch import Scratch, materialize

SHINGLE_WORDS = 5

LINKS_PER_TASK = 500_000


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    paths: ChosenPathLSH = ChosenPathLSH(),
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` (true for a group's lowest id) per `doc_id`.

    A document's shingles are the distinct n-grams of `shingle_words` words in its full `text`,
    split on ASCII whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents
    are linked if their Jaccard similarity is at least `paths.threshold`, and `component_id` is the
    lowest id in the connected component. Each link is found with probability at least
    `paths.recall` and is always verified against the full shingle sets.

    Texts that are null or have no words are never linked. Rows that share an id count as one
    document, whose text is chosen by hash. Rows with a null id and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("bigint"), "text").where(
        isnotnull("doc_id")
    )
    with Scratch(spark) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, shingle_words, paths))
        nonempty = sketches.where(col("n_shingles") > 0)

        # Deduplicate identical sets before candidate generation, keeping the lowest id.
        min_id_row = F.min(struct("doc_id", "n_shingles", "sketch", "nodes")).alias(
            "lowest"
        )
        deduplicated = scratch.keep(
            nonempty.groupBy("digest").agg(min_id_row).select("lowest.*")
        )
        members = scratch.keep(paths.candidate_groups(deduplicated, scratch))
        sets = scratch.keep(
            _compute_shingle_sets(
                texts.join(members, "doc_id", "left_semi"), shingle_words
            )
        )
        threshold = Fraction(paths.threshold).limit_denominator(10**6)
        edges = verify_candidates(members, sets, threshold, scratch)

        components = _find_components(edges).withColumnRenamed("node", "doc_id")
        grouped = with_group_totals(
            nonempty.select("doc_id", "n_shingles", "digest").join(
                components, "doc_id", "left"
            ),
            "digest",
            "doc_id",
            {"component_id": (F.min, coalesce("component", "doc_id"))},
        )
        empty = sketches.where(col("n_shingles") == 0).withColumn(
            "component_id", col("doc_id")
        )
        columns = (
            "doc_id",
            "n_shingles",
            "component_id",
            "doc_id = component_id AS kept",
        )
        return materialize(
            grouped.selectExpr(*columns).union(empty.selectExpr(*columns))
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    paths: ChosenPathLSH = ChosenPathLSH(),
) -> DataFrame:
    """Keep one unmodified row per group in `near_duplicate_groups`, and all rows with a null id."""
    groups = near_duplicate_groups(documents, shingle_words, paths)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return (
        documents.select("doc_id", struct("*").alias("row"))
        .join(groups.where("kept"), "doc_id", "left_semi")
        .withColumn("place", row_number)
        .where(col("place") == 1)
        .select("row.*")
        .union(documents.where(isnull("doc_id")))
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, paths: ChosenPathLSH
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_words)
        digests = [
            xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
        ]
        sketch, nodes = paths.sketch(shingles, offsets)
        return arrays.struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            sketch=sketch.cast(pa.binary()),
            nodes=nodes,
        )

    schema = "struct<n_shingles: bigint, digest: binary, sketch: binary, nodes: array<bigint>>"
    sketch_struct = make_text_udf(texts.sparkSession, sketch_batch, schema)("text")
    return _deduplicate_by_id(texts, sketch_struct).select("doc_id", "value.*")


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        return arrays.binary_array(*shingle_sets(texts, shingle_words)).cast(
            pa.binary()
        )

    shingle_udf = make_text_udf(texts.sparkSession, shingle_batch, "binary")
    return _deduplicate_by_id(texts, col("text")).select(
        "doc_id", shingle_udf("value").alias("shingles")
    )


def _deduplicate_by_id(texts: DataFrame, value: Column) -> DataFrame:
    values = texts.select(
        "doc_id", value.alias("value"), xxhash64("text").alias("draw")
    )
    return values.groupBy("doc_id").agg(min_by("value", "draw").alias("value"))


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting bounded edge batches to stars to save iterations."""

    def contract_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, endpoints = np.unique(
            [batch["doc_id"], batch["root"]], return_inverse=True
        )
        roots = ids[arrays.label_components(len(ids), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"doc_id": ids, "root": roots})

    n_batches = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    edges = edges.distinct().withColumn(
        "share", pmod(xxhash64("doc_id"), lit(n_batches))
    )
    stars = map_each_group(
        edges, ["share"], "root", contract_edges, "doc_id bigint, root bigint"
    )
    return connected_components(stars)
