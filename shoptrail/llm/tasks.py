"""Helpers for running NumPy code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shoptrail.llm import arrays
from shoptrail.storage.filesystem import Location
from shoptrail.storage.scratch import scratch_path

# Per-word and per-byte arrays use about 30 times as much memory as the input text.
CHUNK_BYTES = 1 << 21

BatchFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_location = Location(spark, f"{scratch_path(spark)}.zip")
    with zip_location.create() as write:
        write(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_location))
    _shipped_contexts.add(spark.sparkContext)


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about `CHUNK_BYTES` each, without splitting any text."""
    return arrays.slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of a text column and any extra columns."""
    ship_package(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = (
            [column[chunk] for column in columns] for chunk in text_chunks(columns[0])
        )
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Flat-map `func` over the Arrow record batches of `df`."""
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    return df.mapInArrow(process_partition, schema)


def map_group_batches(
    df: DataFrame, keys: Sequence[str], order_by: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Like `map_batches`, but each batch holds complete groups, sorted by `keys` and `order_by`.

    This avoids the overhead of one call per small group. Keys must be non-null integers, and the
    caller is responsible for bounding the group size.
    """
    ship_package(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = arrays.run_offsets(
                *(batch[key].to_numpy() for key in keys)
            )[-2]
            if last_group_start:
                yield from func(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from func(batch)

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, order_by)
    return partitioned.mapInArrow(process_partition, schema)


def map_each_group(
    df: DataFrame, keys: Sequence[str], order_by: str, func: BatchFunction, schema: str
) -> DataFrame:
    """Like `map_group_batches`, but call `func` once per group."""

    def apply_per_group(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = arrays.run_offsets(*(batch[key].to_numpy() for key in keys))
        if results := [
            result
            for start, end in pairwise(offsets)
            for result in func(batch[start:end])
        ]:
            yield pa.concat_batches(results)

    return map_group_batches(df, keys, order_by, apply_per_group, schema)
