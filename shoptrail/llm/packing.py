"""Pack tokenized documents into fixed-capacity training sequences with minimal splitting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
)

from shoptrail.llm import arrays
from shoptrail.llm.groups import salt_column
from shoptrail.llm.packing_plan import PackingPattern, plan_sequences
from shoptrail.llm.tasks import map_batches, text_chunks
from shoptrail.llm.tokens import Vocabulary
from shoptrail.operators.frames import create_local_df
from shoptrail.storage.scratch import materialize

CAPACITY = 2048

_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, ranks bigint, each bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row's full `text`, append `eos_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset within the document), `length` and
    `token_ids` (little-endian unsigned 32-bit). A null or empty text yields only `eos_id`. Rows
    with a null or duplicate id are processed like any other. Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batch["text"]):
            ids, offsets = vocabulary.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.arange(len(counts)).repeat(counts)
            piece_idx = arrays.concat_ranges(0, counts)
            piece_offsets = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(piece_offsets),
                    "token_ids": arrays.binary_array(ids, piece_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
    return map_batches(texts, tokenize_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, replacing any such columns.

    Requires `doc_id`, `piece` and `length`; a length above `capacity` raises `ValueError`. Rows
    without a positive length are not packed and get nulls. Offsets are contiguous from 0.

    One packing plan covers the whole table, but only the length histogram is collected to the
    driver. Pieces of each length are ranked using salted partitions, and the plan maps each rank
    to a slot.
    """
    pieces = materialize(pieces)
    has_tokens = coalesce(col("length") > 0, lit(False))
    salted = pieces.where(has_tokens).select(
        "length",
        salt_column(pieces, "doc_id", "piece").alias("lane"),
        struct("*").alias("row"),
    )
    salt_counts = materialize(salted.groupBy("length", "lane").count())
    histogram = (
        salt_counts.groupBy(least("length", lit(capacity + 1))).sum("count").collect()
    )
    slots = create_local_df(
        pieces.sparkSession,
        _generate_slots(plan_sequences(dict(histogram), capacity)),
        _SLOTS_SCHEMA,
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    salt_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    slot_idx = col("rank") - col("first_rank")
    packed_row = (
        col("row")
        .withField("sequence_id", expr("first_sequence + (rank - first_rank) DIV each"))
        .withField(
            "offset", col("first_offset") + slot_idx % col("each") * col("length")
        )
    )
    null_columns = dict.fromkeys(("sequence_id", "offset"), lit(None).cast("bigint"))
    return (
        salted.join(salt_counts.withColumn("before", rank_offset), ["length", "lane"])
        .withColumn("rank", col("before") + row_number().over(salt_window) - 1)
        .join(broadcast(slots), "length")
        .where((slot_idx >= 0) & (slot_idx < col("ranks")))
        .select(packed_row.alias("row"))
        .select("row.*")
        .union(pieces.where(~has_tokens).withColumns(null_columns))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, with the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.where(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _generate_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            yield length, next_rank[
                length
            ], count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
