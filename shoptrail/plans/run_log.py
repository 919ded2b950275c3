"""The load log: one row per file load attempt."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, zeroifnull

from shoptrail.functions.events import purchase_revenue
from shoptrail.operators.frames import create_local_df
from shoptrail.schemas import DIM_PRODUCT, FAILED, LOAD_LOG, RUNNING, SUCCESS
from shoptrail.sources.csv_files import base_name
from shoptrail.storage.table_store import Change
from shoptrail.storage.warehouse import Warehouse


class Run(NamedTuple):
    """A row of the load log."""

    run_id: int
    source_file: str
    run_started_at: datetime
    run_ended_at: datetime | None = None
    rows_extracted: int | None = None
    rows_dropped: int | None = None
    rows_loaded: int | None = None
    status: str | None = RUNNING
    error_message: str | None = None

    def succeeded(self, extracted: int, dropped: int, loaded: int) -> Run:
        return self._ended(extracted, dropped, loaded)._replace(status=SUCCESS)

    def failed(self, message: str) -> Run:
        return self._ended(0, 0, 0)._replace(status=FAILED, error_message=message)

    def _ended(self, extracted: int, dropped: int, loaded: int) -> Run:
        return self._replace(
            run_ended_at=_utc_now(),
            rows_extracted=extracted,
            rows_dropped=dropped,
            rows_loaded=loaded,
        )


class LoadHistory(NamedTuple):
    """Load history for a set of files: those not yet loaded successfully, and run IDs per file."""

    pending: list[str]
    run_ids: dict[str, list[int]]

    @classmethod
    def of(cls, load_log: DataFrame, source_files: Sequence[str]) -> LoadHistory:
        files_df = create_local_df(
            load_log.sparkSession, zip(source_files), "source_file string"
        )
        attempts = load_log.join(files_df, "source_file", "left_semi")
        run_ids = {name: [] for name in source_files}
        loaded_files = set()
        for name, run_id, status in attempts.select(
            "source_file", "run_id", "status"
        ).collect():
            run_ids[name].append(run_id)
            if status == SUCCESS:
                loaded_files.add(name)
        return cls([name for name in source_files if name not in loaded_files], run_ids)


@contextmanager
def logged_runs(
    warehouse: Warehouse, source_files: Sequence[str], last_id: int | None = None
) -> Iterator[list[Run]]:
    """Log a `RUNNING` entry for each file, in order, before the `with` block writes any data.

    The block must publish each run's rows together with its final log entry. If it raises, any
    unfinished runs are marked as failed and the exception is re-raised.
    """
    last_id = warehouse.last_run_id() if last_id is None else last_id
    runs = [
        Run(run_id, name, _utc_now())
        for run_id, name in enumerate(source_files, last_id + 1)
    ]
    start_change = stage_entries(warehouse, runs)
    warehouse.publish(start_change)
    try:
        yield runs
    except Exception as error:
        unfinished = {
            part.label
            for part in set(start_change.add) & set(warehouse.parts(LOAD_LOG))
        }
        message = f"{type(error).__name__}: {error}"
        if failed_runs := [
            run.failed(message) for run in runs if (run.run_id,) in unfinished
        ]:
            warehouse.publish(stage_entries(warehouse, failed_runs))
        raise
    finally:
        warehouse.discard_unpublished()


def stage_entries(warehouse: Warehouse, runs: Sequence[Run]) -> Change:
    """Stage log entries for `runs`, replacing any that this module previously wrote for them."""
    entries_df = create_local_df(warehouse.spark, runs, LOAD_LOG.ddl)
    existing_parts = warehouse.parts(LOAD_LOG, {(run.run_id,) for run in runs})
    return warehouse.stage_by_run(LOAD_LOG, entries_df) + Change(drop=existing_parts)


def pending_sources(
    landed_files: DataFrame, load_log: DataFrame, force: bool = False
) -> DataFrame:
    """Return each landed CSV file with its load history and a `pending` flag.

    History is matched on the exact base name. A file counts as loaded once any run has succeeded,
    regardless of later attempts.
    """
    files_df = landed_files.withColumn("source_file", base_name(col("file_path")))
    history = load_log.groupBy("source_file").agg(
        count("*").alias("attempts"),
        max_by("status", "run_id").alias("last_status"),
        count_if(col("status") == SUCCESS).alias("successes"),
    )
    return files_df.join(history, "source_file", "left").select(
        "file_path",
        "source_file",
        "line_count",
        zeroifnull("attempts").alias("attempts"),
        "last_status",
        ((zeroifnull("successes") == 0) | force).alias("pending"),
    )


def load_summary(facts: DataFrame, load_log: DataFrame) -> DataFrame:
    """Count stored facts per successfully loaded file, and append a `COMBINED` total row."""
    successful_runs = load_log.where(col("status") == SUCCESS).select(
        "run_id", "source_file"
    )
    per_run = successful_runs.join(facts.groupBy("run_id").count(), "run_id", "left")
    rows_loaded = zeroifnull(F.sum("count")).alias("rows_loaded")
    per_file = per_run.groupBy("source_file").agg(
        lit(False).alias("is_total"), rows_loaded
    )
    return per_file.union(per_run.select(lit("COMBINED"), lit(True), rows_loaded))


def count_rows_by_run(warehouse: Warehouse) -> DataFrame:
    """Summarize the facts and products stored in the warehouse for each successful run."""
    fact_stats = warehouse.facts.groupBy("run_id").agg(
        count("*").alias("facts"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
        purchase_revenue().alias("revenue"),
    )
    products = warehouse.read_by_run(DIM_PRODUCT, warehouse.parts(DIM_PRODUCT))
    return (
        warehouse.load_log.where(col("status") == SUCCESS)
        .join(fact_stats, "run_id", "left")
        .join(products.groupBy("run_id").count(), "run_id", "left")
        .select(
            "source_file",
            "rows_extracted",
            zeroifnull("facts").alias("rows_loaded"),
            "first_event_id",
            "last_event_id",
            zeroifnull("count").alias("new_products"),
            zeroifnull("revenue").alias("revenue"),
        )
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
