"""Streaming file source: a landing folder that Parquet deliveries of raw events are moved into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.frames import create_local_df
from shoptrail.plans.incremental import list_files_by_arrival
from shoptrail.schemas import RAW_EVENTS
from shoptrail.storage.filesystem import Location
from shoptrail.storage.scratch import Scratch

DEFAULT_DELIVERY_COUNT = 3

# Only a subset of tasks writes each delivery. Small row groups let all tasks read it in parallel.
_ROW_GROUP_BYTES = 8 * 2**20


def read_feed(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the feed as a stream. Each micro-batch reads all new data, or about `batch_bytes` of it.

    A size limit may split a delivery, so do not set it for jobs that need whole deliveries in order.
    """
    reader = spark.readStream.schema(RAW_EVENTS.ddl)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def process_available_data(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_by_arrival(
    events: DataFrame, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Add a `delivery` column that splits events into `row_seq` ranges with similar row counts."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = events.approxQuantile("row_seq", probabilities, 0.01)
    exceeds_boundary = (
        (col("row_seq") > boundary).cast("int") for boundary in boundaries
    )
    return events.withColumn("delivery", sum(exceeds_boundary, lit(0)))


def split_by_file(
    events: DataFrame, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Add a `delivery` column that groups whole source files in arrival order."""
    files = list_files_by_arrival(events)
    assignments = [
        (name, i * num_deliveries // len(files)) for i, name in enumerate(files)
    ]
    ddl = "source_file string, delivery int"
    return events.join(
        create_local_df(events.sparkSession, assignments, ddl), "source_file"
    )


def replay(
    events: DataFrame, build_writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Backfill a streaming job from stored events, ordered by their `delivery` column.

    The job restarts for each delivery, so only state in its checkpoint and tables carries over.
    """
    spark = events.sparkSession
    with Scratch(spark) as scratch:
        staging = Location(spark, scratch.new_path())
        feed = Location(spark, scratch.new_path())
        writer = events.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(str(staging))
        feed.make_folder()
        for name in sorted(
            staging.folder_names(), key=lambda name: int(name.split("=")[1])
        ):
            (staging / name).move_to(feed / name)
            process_available_data(build_writer(read_feed(spark, str(feed))))
