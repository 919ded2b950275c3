"""Partition a corpus into reference shards, so that each passage is matched against only one.

Matching every document against every shard would be quadratic in the corpus size. Instead each
word window is keyed by its anchor, the minimum hash of its shorter sub-windows (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Equal windows have equal anchors, so a window whose anchor
occurs in no other document is unique, and any other can be routed to the shard of its anchor's
first occurrence. Anchors only route text; each shard's automaton detects the actual duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm import arrays
from shoptrail.llm.groups import with_group_totals
from shoptrail.llm.tasks import map_batches, text_chunks
from shoptrail.llm.words import VERBATIM, WordBatch
from shoptrail.storage.scratch import Scratch

# Maximum windows per passage, regardless of document length.
PASSAGE_WINDOWS = 1024

# Anchors with more occurrences would skew a shard, so their windows are keyed by their own hash.
HOT_ANCHOR_THRESHOLD = 64

# Columns that identify a text. `offset` is its word offset within the document.
TEXT_KEY = ("doc_id", "text_hash", "offset")

# Anchor length as a fraction of window length. Shorter anchors are fewer, but more often shared.
_ANCHOR_FRACTION = 0.4

_KEY_SCHEMA = "doc_id bigint, text_hash bigint, offset bigint"


def shard_passages(
    texts: DataFrame, window: int, shard_words: int, scratch: Scratch
) -> DataFrame:
    """Return the passages that may share a window with another document, each with its `shard`.

    A window that also occurs in an earlier document is covered by an `is_probe` passage, and an
    earlier occurrence is covered by an `is_reference` passage in the same shard. Each shard has
    about `shard_words` words of reference passages.
    """
    runs = _find_shared_runs(
        texts, window, math.ceil(_ANCHOR_FRACTION * window), scratch
    ).withColumns(
        {
            "home": when(col("places") <= HOT_ANCHOR_THRESHOLD, col("home")),
            "is_reference": col("doc_id") < col("last_doc"),
        }
    )
    passages = scratch.keep(_extract_passages(texts, runs, window, scratch))
    if not (hot_passages := passages.where(isnull("home"))).isEmpty():
        rekeyed = _rekey_hot_passages(hot_passages, window, scratch)
        passages = passages.where(isnotnull("home")).unionByName(rekeyed)

    num_reference_words = (
        passages.where("is_reference").agg(F.sum("n_words")).first()[0] or 1
    )
    shard = pmod("home", lit(math.ceil(num_reference_words / shard_words)))
    return passages.withColumn("shard", shard).drop("home")


def _rekey_hot_passages(
    hot_passages: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Rekey hot passages by full-text hash, and each first occurrence also by its window hashes.

    In both cases text with the same key is identical, so only the first document's occurrence is
    needed as a reference.
    """
    hashed = hot_passages.withColumn("digest", unhex(sha2("text", 256)))
    aggregations = {"first_doc": (F.min, "doc_id"), "last_doc": (F.max, "doc_id")}
    occurrences = scratch.keep(
        with_group_totals(hashed, "digest", "doc_id", aggregations)
    )
    is_first = col("doc_id") == col("first_doc")
    by_text = occurrences.where(col("first_doc") < col("last_doc")).withColumns(
        {"home": xxhash64("digest"), "is_reference": is_first, "is_probe": ~is_first}
    )

    first_occurrences = occurrences.where(is_first).select(*TEXT_KEY, "text")
    runs = _find_shared_runs(first_occurrences, window, window, scratch)
    runs = runs.withColumn("is_reference", ~col("is_probe"))
    by_window = scratch.keep(
        _extract_passages(first_occurrences, runs, window, scratch)
    )
    return by_text.select(*hot_passages.columns).unionByName(by_window)


def _find_shared_runs(
    texts: DataFrame, window: int, anchor_words: int, scratch: Scratch
) -> DataFrame:
    """Find runs of consecutive windows with the same anchor, for anchors in multiple documents.

    A run's `home` is its shard key, a hash identifying the segment where its anchor first occurs.
    """

    def compute_anchor_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batch["text"]):
            words = WordBatch(batch["text"][chunk], VERBATIM)
            starts = words.window_starts(window)
            if not len(starts):
                continue
            hashes = words.hashes(
                np.arange(len(words) - anchor_words + 1), anchor_words
            )
            anchors = _sliding_minima(hashes.view(np.int64), window - anchor_words + 1)[
                starts
            ]
            text_idx = words.text_of(starts)
            starts -= words.offsets[text_idx]
            offsets = arrays.run_offsets(anchors, text_idx, starts // PASSAGE_WINDOWS)
            run_starts = offsets[:-1]
            keys = {
                name: batch[name][chunk].take(text_idx[run_starts]) for name in TEXT_KEY
            }
            run_columns = {
                "anchor": anchors[run_starts],
                "start": starts[run_starts],
                "windows": np.diff(offsets),
            }
            yield pa.record_batch(keys | run_columns)

    schema = f"{_KEY_SCHEMA}, anchor bigint, start bigint, windows bigint"
    runs = scratch.keep(map_batches(texts, compute_anchor_runs, schema))
    aggregations = {
        "first": (
            F.min,
            struct("doc_id", (col("offset") + col("start")).alias("place")),
        ),
        "last_doc": (F.max, "doc_id"),
        "places": (F.sum, lit(1)),
    }
    is_shared = col("first.doc_id") < col("last_doc")
    return with_group_totals(
        runs, "anchor", "doc_id", aggregations, having=is_shared
    ).withColumns(
        {
            "home": xxhash64(
                "first.doc_id", floor(col("first.place") / PASSAGE_WINDOWS)
            ),
            "is_probe": col("doc_id") > col("first.doc_id"),
        }
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_passages(
    texts: DataFrame, runs: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Merge each text's nearby runs with the same `home` into spans and extract their words."""
    merged_spans = runs.groupBy(
        *TEXT_KEY, "home", floor(col("start") / PASSAGE_WINDOWS)
    ).agg(
        struct(
            F.min("start").alias("start"),
            F.max(col("start") + col("windows") + window - 1).alias("end"),
            "home",
            F.max("is_reference").alias("is_reference"),
            F.max("is_probe").alias("is_probe"),
        ).alias("stretch")
    )
    spans_by_text = merged_spans.groupBy(*TEXT_KEY).agg(
        collect_list("stretch").alias("cuts")
    )

    def extract_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batch["text"]):
            rows = batch[chunk]
            words, spans = WordBatch(rows["text"], VERBATIM), rows["cuts"].flatten()
            text_idx = rows["cuts"].value_parent_indices().to_numpy()
            start = spans.field("start").to_numpy()
            end = spans.field("end").to_numpy()
            passages = {
                "doc_id": rows["doc_id"].take(text_idx),
                "text_hash": rows["text_hash"].take(text_idx),
                "offset": rows["offset"].to_numpy()[text_idx] + start,
                "n_words": end - start,
                "text": words.excerpts(
                    words.offsets[text_idx] + start, words.offsets[text_idx] + end
                ),
            }
            metadata = {
                name: spans.field(name) for name in ("home", "is_reference", "is_probe")
            }
            yield pa.record_batch(passages | metadata)

    return map_batches(
        texts.join(scratch.keep(spans_by_text), list(TEXT_KEY)).dropDuplicates(
            list(TEXT_KEY)
        ),
        extract_spans,
        f"{_KEY_SCHEMA}, n_words bigint, text string, home bigint, "
        "is_reference boolean, is_probe boolean",
    )
