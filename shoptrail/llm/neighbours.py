"""Approximate nearest neighbour search by inner product: LSH candidates with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm import arrays
from shoptrail.llm.cross_polytope import CrossPolytopeHash
from shoptrail.llm.groups import replicate_into_tiles
from shoptrail.llm.tasks import map_batches, map_each_group, ship_package
from shoptrail.operators.frames import union_all
from shoptrail.operators.ranking import top_k_per_group
from shoptrail.storage.scratch import Scratch, materialize

# Target number of indexed vectors, and of queries, per matrix product. Larger buckets are tiled.
TILE_ROWS = 512

# Number of queries sampled for the brute-force ground truth used to measure recall.
SAMPLE_QUERIES = 256

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index that stores each vector with its bucket in each cross-polytope hash table.

    Vectors and queries are read from `vec_id` and `embedding`; other columns are ignored. Rows are
    dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Short vectors are zero-padded. Duplicate ids keep the greatest vector.
    """

    rows: DataFrame
    size: int
    dimensions: int
    hash: CrossPolytopeHash

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        tables: int = 8,
        bucket_rows: int = 512,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Build the index with enough buckets to average at most `bucket_rows` rows each."""
        ship_package(embeddings.sparkSession)
        with Scratch(embeddings.sparkSession) as scratch:
            vectors = scratch.keep(_clean_embeddings(embeddings))
            size, dimensions = vectors.agg(count("*"), F.max(F.size("vector"))).first()
            dimensions = dimensions or 1
            hasher = CrossPolytopeHash(dimensions, size // bucket_rows, tables, seed)
            rows = materialize(
                vectors.withColumn("buckets", _buckets(hasher, dimensions, 1))
            )
        return cls(rows, size, dimensions, hasher)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        probes: int | None = None,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the inner product of the original vectors in double precision, and ties go
        to the lower `vec_id`. The row with the query's own id is excluded.

        Each query searches `probes` buckets per hash table. The default is the smallest number
        that reaches `recall` on a sample of `SAMPLE_QUERIES`. A query with fewer than `k` results
        is retried with more probes until it has enough or has searched every bucket.
        """
        with Scratch(queries.sparkSession) as scratch:
            pending = scratch.keep(_clean_embeddings(queries))
            probes = min(
                probes or self._probes_for(pending, k, recall), self.hash.buckets
            )
            # Ties go to the lower id, so only the first k + 1 duplicates of a vector can match.
            indexed = top_k_per_group(self.rows, k + 1, ["vector"], ["vec_id"]).drop(
                "position"
            )
            indexed, results = scratch.keep(indexed), []
            while True:
                top_k = scratch.keep(
                    _merge_top_k(self._candidates(indexed, pending, probes, k), k)
                )
                is_last_rank = col("rank") == min(k, self.size)
                completed_ids = top_k.where(is_last_rank).select(
                    col("query_id").alias("vec_id")
                )
                pending = scratch.keep(
                    pending.join(completed_ids, "vec_id", "left_anti")
                )
                if probes == self.hash.buckets or pending.isEmpty():
                    return materialize(union_all([*results, top_k]))
                results.append(
                    top_k.join(completed_ids.toDF("query_id"), "query_id", "left_semi")
                )
                probes = min(4 * probes, self.hash.buckets)

    def measure_recall(
        self, queries: DataFrame, results: DataFrame, k: int = 20
    ) -> float:
        """Estimate recall@k of `results` on a sample of the queries."""
        ground_truth = self._true_neighbours(
            _sample_queries(_clean_embeddings(queries)), k
        )
        retrieved = results.select("query_id", "vec_id", lit(1).alias("is_found"))
        joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        return joined.agg(coalesce(avg(zeroifnull("is_found")), lit(1.0))).first()[0]

    def _candidates(
        self, indexed: DataFrame, queries: DataFrame, probes: int, k: int
    ) -> DataFrame:
        """Return each query's top `k` scores within each tile of the buckets it probes."""
        dimensions = self.dimensions

        def rerank(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            query_offset = tile["is_query"].false_count
            return _top_k_scores(
                tile[query_offset:], tile[:query_offset], dimensions, k
            )

        hashed_queries = queries.withColumn(
            "buckets", _buckets(self.hash, dimensions, probes)
        )
        combined = union_all(
            df.withColumn("is_query", lit(df is hashed_queries))
            for df in (indexed, hashed_queries)
        )
        # Assign tiles using ids only, so that each replica of a vector is shuffled just once.
        entries = combined.select(
            "vec_id", "is_query", explode("buckets").alias("bucket")
        )
        row_weight = lit(round(Decimal(1) / TILE_ROWS, 9))
        side_weights = when(col("is_query"), row_weight), when(
            ~col("is_query"), row_weight
        )
        tiled = replicate_into_tiles(entries, "bucket", "vec_id", *side_weights)
        tiled = tiled.join(combined.drop("buckets"), ["vec_id", "is_query"])
        return map_each_group(
            tiled, ["bucket", "tile"], "is_query", rerank, _SCORES_SCHEMA
        )

    def _probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the smallest probe count that reaches the target `recall` on a query sample."""
        sample = _sample_queries(queries)
        ground_truth = broadcast(self._true_neighbours(sample, k))
        ground_truth = (
            self.rows.join(ground_truth, "vec_id")
            .select("query_id", "buckets")
            .toArrow()
        )
        if self.size <= k or not ground_truth.num_rows:
            return self.hash.buckets
        query_ids = ground_truth["query_id"].to_numpy()
        true_buckets = (
            ground_truth["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ground_truth), -1, 1)
        )
        vectors = _to_matrix(sample["vector"], self.dimensions)

        max_probes = 1
        while True:
            max_probes = min(4 * max_probes, self.hash.buckets)
            first_hits = []
            for query_id, probed in zip(
                sample["vec_id"], self.hash.probes(vectors, max_probes)
            ):
                is_hit = (true_buckets[query_ids == query_id.as_py()] == probed).any(
                    axis=1
                )
                first_hits.extend(
                    np.where(is_hit.any(axis=1), is_hit.argmax(axis=1), max_probes)
                )
            if (
                probes := int(np.quantile(first_hits, recall, method="higher")) + 1
            ) <= max_probes:
                return probes

    def _true_neighbours(self, sample: pa.RecordBatch, k: int) -> DataFrame:
        dimensions = self.dimensions
        broadcast_queries = self.rows.sparkSession.sparkContext.broadcast(sample)

        def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(batch), 4 * TILE_ROWS):
                block = batch.slice(start, 4 * TILE_ROWS)
                yield from _top_k_scores(broadcast_queries.value, block, dimensions, k)

        return _merge_top_k(
            map_batches(self.rows.drop("buckets"), score_batch, _SCORES_SCHEMA), k
        )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        embeddings.where(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("vector"))
    )


def _sample_queries(queries: DataFrame) -> pa.RecordBatch:
    sample = queries.orderBy(xxhash64("vec_id")).limit(SAMPLE_QUERIES).toArrow()
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in sample.column_names}
    )


def _buckets(hasher: CrossPolytopeHash, dimensions: int, probes: int) -> Column:
    @arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_ids = hasher.probes(_to_matrix(vectors, dimensions), probes)
        return arrays.matrix_to_list_array(bucket_ids.reshape(len(vectors), -1))

    return compute_buckets("vector")


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `dimensions`. Extra components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _top_k_scores(
    queries: pa.RecordBatch, indexed: pa.RecordBatch, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `k` highest-scoring rows for each query.

    Rounding in a matrix product depends on its shape, so the product only selects candidates.
    Their scores are then summed in component order, so a pair scores the same in every tile.
    """
    if not len(queries) or not len(indexed):
        return
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = indexed["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], dimensions)
    right = _to_matrix(indexed["vector"], dimensions)
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, left @ right.T, -np.inf)
    kth = max(0, len(vec_ids) - k)
    tolerance = (
        4 * dimensions * np.finfo(float).eps * np.abs(left) @ np.abs(right).max(axis=0)
    )
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, vec_idx = np.nonzero(is_not_self & ~(approx_scores < threshold[:, None]))

    scores = np.zeros(len(query_idx))
    for left_column, right_column in zip(left.T.copy(), right.T.copy()):
        scores += left_column[query_idx] * right_column[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top_k = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
    yield pa.record_batch(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[vec_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _merge_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` per query, deduplicating pairs found in several hash tables.

    Each task applies the top-k limit before the shuffle.
    """
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k).distinct()
