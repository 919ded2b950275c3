"""Remove long word spans that duplicate an earlier document, using suffix automata."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm import arrays
from shoptrail.llm.reference_shards import shard_passages
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from shoptrail.llm.tasks import map_batches, map_each_group, text_chunks
from shoptrail.llm.words import SPANS_TYPE, VERBATIM, WordBatch
from shoptrail.storage.scratch import Scratch, materialize

# Target bytes of probe text that one task matches against a non-broadcast shard.
PROBE_BYTES = 8 << 20

_MAX_BROADCAST_SHARDS = 1000

_MATCHES_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_RESULT_FIELDS = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": SPANS_TYPE,
    "text": "string",
}


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 60_000,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove spans of at least `min_words` words from `text` if they occur in a lower `doc_id`.

    Words are split on ASCII whitespace and compared verbatim. Spans are matched against the input,
    so the first document keeps its copy. Adds or overwrites the columns `n_words`, `n_removed`
    and `removed_spans` (maximal spans as word offsets, end exclusive).

    Potentially duplicated text is partitioned into reference shards of about `shard_words` words,
    each with its own suffix automaton. The automata with the most probe text are broadcast, up to
    `broadcast_bytes` of reference text; they use about eight times that much memory. The other
    shards are shuffled only to the tasks that need them. Neither setting affects the result.

    All rows are returned. A null text has no words and stays null. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    join_keys = col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    texts = documents.select(
        *join_keys, lit(0).cast("bigint").alias("offset"), "text"
    ).dropna()
    with Scratch(documents.sparkSession) as scratch:
        passages = shard_passages(texts, min_words, shard_words, scratch)
        shard_loads = scratch.keep(_compute_shard_loads(passages))
        is_broadcast = col("shard").isin(
            _select_broadcast_shards(shard_loads, broadcast_bytes)
        )
        matches = _match_by_broadcast(passages.where(is_broadcast), min_words).union(
            _match_by_shuffle(
                passages.where(~is_broadcast), shard_loads, min_words, scratch
            )
        )
        spans = collect_set(struct("start", "end")).alias("spans")
        matches = materialize(matches.groupBy("doc_id", "text_hash").agg(spans))

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    deduplicated = arrow_udf(_remove_spans, f"struct<{fields}>")("row.text", "spans")
    row = col("row").withField(
        "text", when(isnotnull("row.text"), deduplicated["text"])
    )
    for name in ("n_words", "n_removed", "removed_spans"):
        row = row.withField(name, deduplicated[name])
    return (
        documents.select(*join_keys, struct("*").alias("row"))
        .join(matches, ["doc_id", "text_hash"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_shard_loads(passages: DataFrame) -> DataFrame:
    size = octet_length("text")
    return passages.groupBy("shard").agg(
        F.sum(when(col("is_reference"), size).otherwise(0)).alias("reference_bytes"),
        F.sum(when(col("is_probe"), size).otherwise(0)).alias("probe_bytes"),
    )


def _select_broadcast_shards(shard_loads: DataFrame, max_bytes: int) -> list[int]:
    top_loads = shard_loads.orderBy(desc("probe_bytes"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(load.reference_bytes for load in top_loads)
    return [
        load.shard
        for load, size in zip(top_loads, cumulative_bytes)
        if size <= max_bytes
    ]


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Build automata on the executors and broadcast them to avoid shuffling the probes."""

    def build_pickled_automaton(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton = pickle.dumps(_build_automaton(shard))
        yield pa.record_batch({"shard": shard["shard"][:1], "automaton": [automaton]})

    references = passages.where("is_reference").select("shard", "doc_id", "text")
    automata_df = map_each_group(
        references,
        ["shard"],
        "doc_id",
        build_pickled_automaton,
        "shard bigint, automaton binary",
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(automaton) for shard, automaton in automata_df.collect()}
    )

    def match_probes(probes: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shards = probes["shard"].to_numpy()
        for shard in np.unique(shards):
            yield from _find_maximal_matches(
                automata.value[shard], probes.filter(shards == shard), min_words
            )

    return map_batches(passages.where("is_probe"), match_probes, _MATCHES_SCHEMA)


def _match_by_shuffle(
    passages: DataFrame, shard_loads: DataFrame, min_words: int, scratch: Scratch
) -> DataFrame:
    """Salt each shard's probes into bounded-size buckets, replicating the references to each."""
    num_buckets = ceil(col("probe_bytes") / PROBE_BYTES)
    skewed_shards = scratch.keep(
        shard_loads.select("shard", num_buckets.alias("lanes")).where(col("lanes") > 1)
    )
    num_buckets = coalesce("lanes", lit(1))
    salt = pmod(xxhash64("doc_id", "offset"), num_buckets)
    reference_salts = when(col("is_reference"), sequence(lit(0), num_buckets - 1))
    salted = (
        passages.join(skewed_shards, "shard", "left")
        .withColumn("lane", explode(reference_salts.otherwise(array(salt))))
        .withColumn("is_probe", col("is_probe") & (col("lane") == salt))
    )

    def match_bucket(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton(bucket.filter(bucket["is_reference"]))
        return _find_maximal_matches(
            automaton, bucket.filter(bucket["is_probe"]), min_words
        )

    return map_each_group(
        salted, ["shard", "lane"], "doc_id", match_bucket, _MATCHES_SCHEMA
    )


def _build_automaton(references: pa.RecordBatch) -> SuffixAutomaton:
    return SuffixAutomaton(
        WordBatch(references["text"], VERBATIM), references["doc_id"].to_numpy()
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, probes: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield maximal matches of at least `min_words` words, as word offsets in their document."""
    for chunk in text_chunks(probes["text"]):
        batch = probes[chunk]
        words = WordBatch(batch["text"], VERBATIM)
        match_lengths = automaton.matching_statistics(words, batch["doc_id"].to_numpy())
        last_indices = np.flatnonzero(
            (match_lengths >= min_words) & (np.diff(match_lengths, append=0) <= 0)
        )
        row_indices = words.text_of(last_indices)
        ends = (
            batch["offset"].to_numpy()[row_indices]
            + last_indices
            + 1
            - words.offsets[row_indices]
        )
        keys = {name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")}
        yield pa.record_batch(
            keys | {"start": ends - match_lengths[last_indices], "end": ends}
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in text_chunks(texts):
        words, flat_spans = WordBatch(texts[chunk], VERBATIM), spans[chunk].flatten()
        base_offsets = words.offsets[spans[chunk].value_parent_indices().to_numpy()]
        starts, ends = (
            base_offsets + flat_spans.field(name).to_numpy()
            for name in ("start", "end")
        )
        deduplicated = words.cut(arrays.coverage_mask(len(words), starts, ends))
        results.append(
            pa.StructArray.from_arrays(
                [words.counts, *deduplicated], list(_RESULT_FIELDS)
            )
        )
    return pa.concat_arrays(results)
