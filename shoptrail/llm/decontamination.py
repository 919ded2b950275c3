"""Detect and remove benchmark text in a training corpus using broadcast n-gram hashes."""

from __future__ import annotations

from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    ifnull,
    inline,
    isnotnull,
    length,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm import arrays
from shoptrail.llm.groups import LookupTransform, apply_salted_lookup
from shoptrail.llm.tasks import make_text_udf
from shoptrail.llm.words import SPANS_TYPE, UNPUNCTUATED, WordBatch
from shoptrail.operators.frames import union_all
from shoptrail.operators.ordered import OrderedGroups, running_sum
from shoptrail.operators.ranking import first_per_group
from shoptrail.storage.scratch import Scratch, materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Maximum benchmark size per broadcast. The index is about ten times as large.
MAX_BENCHMARK_BYTES = 32 << 20

_OVERLAP_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "item_ids": "array<string>",
    "hit_spans": SPANS_TYPE,
    "clean_text": "string",
}
_OVERLAP_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _OVERLAP_FIELDS.items())}>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and the benchmark items' `text`.

    Matching ignores ASCII case and punctuation. An n-gram is `window` consecutive words of an
    item, or the whole item if it is shorter. Every word within a matching n-gram counts as a hit.

    Adds or replaces these columns: `n_words`, `n_hit`, `item_ids` (sorted strings), `hit_spans`
    (word offsets, end exclusive), `clean_text` (the text without those spans) and `contaminated`
    (there is at least one hit, and hits make up at least `percent` percent of the words).

    Each row is evaluated independently on its full text; a null text has no words. Items without
    words are ignored, and items that share an id count as one. Items with a null id produce hits
    but are not listed in `item_ids`.

    A benchmark of up to `max_benchmark_bytes` needs one scan and no shuffle. A larger one gives
    the same result with one extra scan per shard of that size; items are never split.
    """

    def add_overlap_columns(df: DataFrame, overlap: Column) -> DataFrame:
        columns = {name: overlap[name] for name in _OVERLAP_FIELDS}
        return df.withColumns(
            columns | {"contaminated": _is_contaminated(overlap, percent)}
        )

    return _apply_with_overlap(
        documents, benchmark, window, max_benchmark_bytes, add_overlap_columns
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop contaminated rows, or remove all matching spans from `text`. See `find_contamination`.

    All other data is preserved, including null texts and duplicate rows.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")

    def remove_overlap(df: DataFrame, overlap: Column) -> DataFrame:
        if remove == "documents":
            return df.where(~_is_contaminated(overlap, percent))
        return df.withColumn("text", when(isnotnull("text"), overlap["clean_text"]))

    return _apply_with_overlap(
        documents, benchmark, window, max_benchmark_bytes, remove_overlap
    )


def _is_contaminated(overlap: Column, percent: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= percent * overlap["n_words"]
    )


def _apply_with_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_bytes: int,
    transform: LookupTransform,
) -> DataFrame:
    spark = documents.sparkSession
    items = benchmark.select(col("item_id").cast("string"), "text").where(
        length("text") > 0
    )
    items = items.withColumn("size", octet_length(concat_ws("", "item_id", "text")))
    if (items.agg(F.sum("size")).first()[0] or 0) <= max_bytes:
        return transform(
            documents, _compute_overlap(spark, _broadcast_index(items, window))
        )

    def merge_and_transform(df: DataFrame, hits: Column) -> DataFrame:
        spans, item_ids = (
            ifnull(hits[name], array()) for name in ("hit_spans", "item_ids")
        )
        return transform(
            df,
            make_text_udf(spark, _merge_overlap_spans, _OVERLAP_TYPE)(
                "text", spans, item_ids
            ),
        )

    digest = unhex(sha2("text", 256))
    hits = _find_hits_across_shards(documents, digest, items, window, max_bytes)
    return apply_salted_lookup(documents, digest, hits, merge_and_transform)


def _broadcast_index(items: DataFrame, window: int) -> Broadcast[NgramIndex]:
    return items.sparkSession.sparkContext.broadcast(
        NgramIndex(items.toArrow(), window)
    )


def _compute_overlap(spark: SparkSession, index: Broadcast[NgramIndex]) -> Column:
    return make_text_udf(
        spark, lambda texts: index.value.overlap(texts), _OVERLAP_TYPE
    )("text")


def _find_hits_across_shards(
    documents: DataFrame, digest: Column, items: DataFrame, window: int, max_bytes: int
) -> DataFrame:
    """Return each matching text's digest as `key`, with its hit spans and item ids as `value`.

    Executors hold one shard's index at a time, and only the hits are written.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        items = scratch.keep(
            items.distinct().withColumn("draw", xxhash64("item_id", "text"))
        )
        ordered = OrderedGroups.split(items, [], ["draw"]).with_columns(
            upto=running_sum("size")
        )
        shard_id = floor((col("upto") - col("size")) / max_bytes)
        items, shard_hits = scratch.keep(ordered.rows.withColumn("shard", shard_id)), []

        for (shard,) in items.select("shard").distinct().collect():
            index = _broadcast_index(items.where(col("shard") == shard), window)
            hits = documents.select(
                digest.alias("key"), inline(array(_compute_overlap(spark, index)))
            )
            hits = hits.where(col("n_hit") > 0).select("key", "hit_spans", "item_ids")
            shard_hits.append(scratch.keep(first_per_group(hits, ["key"], ["key"])))
            index.destroy()

        spans, item_ids = (
            flatten(collect_list(name)) for name in ("hit_spans", "item_ids")
        )
        item_ids = sort_array(array_distinct(item_ids))
        value = struct(spans.alias("hit_spans"), item_ids.alias("item_ids"))
        return materialize(
            union_all(shard_hits).groupBy("key").agg(value.alias("value"))
        )


def _merge_overlap_spans(
    texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.StructArray:
    """Build each text's overlap struct from precomputed spans, merging any that overlap."""
    words = WordBatch(texts, UNPUNCTUATED)
    text_offsets = words.offsets[:-1].repeat(spans.value_lengths())
    starts, ends = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return _build_overlap_struct(words, starts, ends, item_ids)


def _build_overlap_struct(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray, item_ids: pa.Array
) -> pa.StructArray:
    n_hit, spans, clean_text = words.cut(arrays.coverage_mask(len(words), starts, ends))
    return arrays.struct_array(
        n_words=words.counts,
        n_hit=n_hit,
        item_ids=item_ids,
        hit_spans=spans,
        clean_text=clean_text,
    )


class NgramIndex:
    """A hash set of the benchmark's distinct n-grams, storing their words to verify matches.

    N-grams are sorted by hash. A hash's leading bits select a bucket holding about one n-gram.
    """

    def __init__(self, items: pa.Table, window: int):
        words = WordBatch(items["text"].combine_chunks(), UNPUNCTUATED)
        starts, widths = words.shingles(window)
        hashes = words.hashes(starts, widths)
        order = np.argsort(hashes)
        starts, widths, hashes = starts[order], widths[order], hashes[order]
        self._vocabulary = words.vocabulary
        self._codes = words.codes

        codes_by_position = (
            self._codes[starts + np.minimum(i, widths - 1)] for i in range(window)
        )
        run_offsets = arrays.run_offsets(hashes, widths, *codes_by_position)
        unique = run_offsets[:-1]
        self._hashes = hashes[unique]
        self._starts = starts[unique]
        self._widths = widths[unique]
        self._distinct_widths = np.unique(widths).tolist()

        bucket_bits = max(1, len(unique).bit_length())
        self._shift = np.uint64(64 - bucket_bits)
        sizes = np.bincount(self._bucket(self._hashes), minlength=1 << bucket_bits)
        self._buckets = arrays.sizes_to_offsets(sizes)

        self._item_ids = items["item_id"].unique().drop_null().sort()
        item_indices = (
            pc.index_in(items["item_id"], self._item_ids).fill_null(-1).to_numpy()
        )
        ngram_items = item_indices[words.text_of(starts)]
        self._items, self._item_offsets = _distinct_by_row(
            arrays.offsets_to_row_indices(run_offsets)[ngram_items >= 0],
            ngram_items[ngram_items >= 0],
            len(unique),
        )

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(texts, UNPUNCTUATED)
        codes = words.codes_in(self._vocabulary)
        matches = [
            self._occurrences(words, codes, width) for width in self._distinct_widths
        ]
        starts, ngrams = np.hstack([np.empty((2, 0), np.int64), *matches])
        ends = starts + self._widths[ngrams]

        ngrams, text_offsets = _distinct_by_row(
            words.text_of(starts), ngrams, len(texts)
        )
        counts = self._item_offsets[ngrams + 1] - self._item_offsets[ngrams]
        item_indices, item_offsets = _distinct_by_row(
            arrays.offsets_to_row_indices(text_offsets).repeat(counts),
            self._items[arrays.concat_ranges(self._item_offsets[ngrams], counts)],
            len(texts),
        )
        item_ids = arrays.list_array(self._item_ids.take(item_indices), item_offsets)
        return _build_overlap_struct(words, starts, ends, item_ids)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).astype(np.int64)

    def _occurrences(
        self, words: WordBatch, codes: np.ndarray, width: int
    ) -> np.ndarray:
        """Return matches of `width` words as two rows: start positions and n-gram indices."""
        starts = words.window_starts(width)
        cumulative_unknown = arrays.sizes_to_offsets(codes < 0)
        starts = starts[
            cumulative_unknown[starts] == cumulative_unknown[starts + width]
        ]

        hashes = words.hashes(starts, width)
        bucket = self._bucket(hashes)
        sizes = self._buckets[bucket + 1] - self._buckets[bucket]
        ngrams = arrays.concat_ranges(self._buckets[bucket], sizes)
        is_match = (self._hashes[ngrams] == hashes.repeat(sizes)) & (
            self._widths[ngrams] == width
        )
        starts = starts.repeat(sizes)[is_match]
        ngrams = ngrams[is_match]

        for i in range(width):
            is_match = codes[starts + i] == self._codes[self._starts[ngrams] + i]
            starts = starts[is_match]
            ngrams = ngrams[is_match]
        return np.stack([starts, ngrams])


def _distinct_by_row(
    rows: np.ndarray, values: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct values for each of `n_rows` rows, along with the row offsets."""
    rows, values = np.divmod(np.unique((rows << 32) + values), 1 << 32)
    return values, np.searchsorted(rows, np.arange(n_rows + 1))
