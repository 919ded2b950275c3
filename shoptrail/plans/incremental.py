"""Incrementally load new files into the star schema, with one atomic commit per file.

Files are validated and transformed independently but in a single batch, so they share Spark jobs
and fully utilize the cluster. Their rows are staged by run and audited. Each file is then
published in order, in the same commit as its log entry. Dimensions are insert-only: if several
files contain the same key, the row from the earliest file is kept.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.frames import create_local_df
from shoptrail.operators.ranking import first_per_group
from shoptrail.plans.run_log import LoadHistory, Run, logged_runs, stage_entries
from shoptrail.quality.constraints import AuditResult, audit_runs
from shoptrail.quality.rules import DEFAULT_RULES, QualityRules
from shoptrail.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_EVENTS,
    FAILED,
    STAR_TABLES,
    SUCCESS,
    Table,
)
from shoptrail.sources.csv_events import extract_events
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.star import strict
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.storage.warehouse import LAST_EVENT_ID, REBUILT_BY_RUN, Warehouse

log = logging.getLogger(__name__)

SKIPPED = "skipped"

_RUN_IDS_SCHEMA = "source_file string, run_id bigint"

# Returns the given runs' raw events tagged with `run_id`, and the reason for each rejected file.
_Reader = Callable[[Sequence[Run], Scratch], tuple[DataFrame, Mapping[str, str]]]


@dataclass(frozen=True)
class FileLoad:
    """The result of loading one file. rows_extracted = rows_dropped + rows_orphaned + rows_loaded.

    Dropped rows failed the quality gate. Orphaned rows passed, but their product has no category.
    """

    source_file: str
    status: str
    run_id: int | None = None
    rows_extracted: int = 0
    rows_dropped: int = 0
    rows_orphaned: int = 0
    rows_loaded: int = 0
    new_categories: int = 0
    new_products: int = 0
    new_hours: int = 0
    quality: Mapping[str, object] = field(default_factory=dict)
    error: str | None = None


class LoadListener:
    """Hooks called before and after each file is published. Raising from a hook aborts the load."""

    def before_publish(self, load: FileLoad) -> None:
        """Called once the file's rows are staged and audited, but not yet visible to readers."""

    def after_publish(self, load: FileLoad) -> None:
        """Called once the file's rows and log entry are visible to readers."""


@dataclass(frozen=True)
class Loader:
    """Loads files into a warehouse, skipping those already loaded.

    With `force`, they are reloaded and their existing facts are replaced. A file that is
    unreadable or violates a constraint fails without affecting the others. `files_per_pass` only
    limits the work lost when a load is interrupted; the result is the same for any value.
    """

    warehouse: Warehouse
    rules: QualityRules = DEFAULT_RULES
    force: bool = False
    listener: LoadListener = LoadListener()
    files_per_pass: int = 500

    def load_csv(self, files: CsvFiles) -> list[FileLoad]:
        """Load CSV files in name order."""

        def read_batch(
            runs: Sequence[Run], scratch: Scratch
        ) -> tuple[DataFrame, Mapping[str, str]]:
            extraction = extract_events(
                files.only(run.source_file for run in runs), scratch
            )
            run_id = col("file_no").cast("bigint") + runs[0].run_id
            events_df = extraction.readable_rows.withColumn("run_id", run_id).drop(
                "file_no"
            )
            return events_df, extraction.rejected

        return self._load(files.names, read_batch)

    def load_events(
        self, events_df: DataFrame, source_files: Sequence[str] | None = None
    ) -> list[FileLoad]:
        """Load raw events for `source_files` in the given order, or all files in arrival order."""

        def read_batch(
            runs: Sequence[Run], _: Scratch
        ) -> tuple[DataFrame, Mapping[str, str]]:
            run_id_by_file = {run.source_file: run.run_id for run in runs}
            filtered_df = events_df.where(
                col("source_file").between(min(run_id_by_file), max(run_id_by_file))
            )
            run_ids_df = create_local_df(
                self.warehouse.spark, run_id_by_file.items(), _RUN_IDS_SCHEMA
            )
            return filtered_df.join(run_ids_df, "source_file"), {}

        return self._load(
            list_files_by_arrival(events_df) if source_files is None else source_files,
            read_batch,
        )

    def _load(self, source_files: Sequence[str], read_batch: _Reader) -> list[FileLoad]:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        if REBUILT_BY_RUN in warehouse.marks:
            raise ValueError(
                "this star was rebuilt as a whole, so adding files could double facts"
            )
        warehouse.create_tables()
        history, last_run_id, _ = run_concurrently(
            spark,
            [
                partial(LoadHistory.of, warehouse.load_log, source_files),
                warehouse.last_run_id,
                warehouse.last_event_id,
            ],
        )
        results_by_file = {name: FileLoad(name, SKIPPED) for name in source_files}
        pending_files = source_files if self.force else history.pending
        for batch_files in batched(pending_files, self.files_per_pass):
            with logged_runs(warehouse, batch_files, last_run_id) as runs, Scratch(
                spark
            ) as scratch:
                change, loads = self._stage_pass(runs, *read_batch(runs, scratch))
                for load in loads:
                    self._publish(change.only(load.run_id), load, history)
                    results_by_file[load.source_file] = load
            last_run_id += len(batch_files)
        return list(results_by_file.values())

    def _stage_pass(
        self,
        runs: Sequence[Run],
        events_df: DataFrame,
        rejected_files: Mapping[str, str],
    ) -> tuple[Change, list[FileLoad]]:
        """Stage the rows of all valid files and the final log entry for every run.

        ID assignment and dimension key deduplication depend on earlier files, so if a file
        violates a constraint, the remaining files are restaged without it.
        """
        errors = {
            run_id: rejected_files[name]
            for run_id, name, *_ in runs
            if name in rejected_files
        }
        change, quality_reports, audits = Change(), {}, {}
        while len(errors) < len(runs):
            change, quality_reports, audits = self._stage(
                events_df.where(~col("run_id").isin(*errors))
            )
            audit_errors = {
                run_id: audit.error for run_id, audit in audits.items() if audit.error
            }
            if not audit_errors:
                break
            change, errors = Change(), errors | audit_errors
            self.warehouse.discard_unpublished()
        loads = [
            (
                FileLoad(run.source_file, FAILED, run.run_id, error=errors[run.run_id])
                if run.run_id in errors
                else _build_load_result(
                    run,
                    quality_reports.get(run.run_id, {}),
                    audits.get(run.run_id, AuditResult()),
                )
            )
            for run in runs
        ]
        return (
            change
            + stage_entries(
                self.warehouse, list(map(_mark_run_succeeded, runs, loads))
            ),
            loads,
        )

    def _stage(
        self, events_df: DataFrame
    ) -> tuple[Change, dict[int, dict], dict[int, AuditResult]]:
        """Stage new rows and return the change with each run's quality report and audit result."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        run_events_df = events_df.drop("source_file")
        existing_dims = {table: warehouse.read(table) for table in DIMENSIONS}
        with Scratch(spark) as scratch:
            last_event_id = warehouse.last_event_id()
            star = strict.StrictStar(
                run_events_df, scratch, self.rules, ["run_id"], last_event_id
            )

            def stage_table(table: Table) -> Change:
                df = star.rows(table)
                if table in existing_dims:
                    df = _get_earliest_new_rows(table, df, existing_dims[table])
                return warehouse.stage_by_run(table, df)

            write_tasks = [partial(stage_table, table) for table in STAR_TABLES]
            reports, *table_changes = run_concurrently(
                spark, [lambda: star.quality().collect(), *write_tasks]
            )
        change = sum(table_changes, Change())
        staged_dfs = {
            table: warehouse.read_by_run(table, change.add) for table in STAR_TABLES
        }
        return (
            change,
            {row.run_id: row.asDict() for row in reports},
            audit_runs(staged_dfs, existing_dims),
        )

    def _publish(self, change: Change, load: FileLoad, history: LoadHistory) -> None:
        warehouse = self.warehouse
        if load.rows_loaded:
            change += Change(
                marks={LAST_EVENT_ID: warehouse.last_event_id() + load.rows_loaded}
            )
        if self.force and load.status == SUCCESS:
            change = Change(marks={LAST_EVENT_ID: warehouse.last_event_id()}) + change
            change += warehouse.stage_run_removal(
                FACT_EVENTS, history.run_ids[load.source_file]
            )
        self.listener.before_publish(load)
        warehouse.publish(change)
        log.info("%s", load)
        self.listener.after_publish(load)


def load_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    warehouse_root: str,
    force: bool = False,
    rules: QualityRules = DEFAULT_RULES,
) -> list[FileLoad]:
    """Load event CSV files, or folders of them, into the warehouse at `warehouse_root`."""
    loader = Loader(Warehouse(spark, warehouse_root), rules, force)
    return loader.load_csv(CsvFiles.from_paths(spark, paths))


def list_files_by_arrival(events_df: DataFrame) -> list[str]:
    """Return the source files of raw events, ordered by each file's minimum `row_seq`."""
    min_seq_rows = (
        events_df.groupBy("source_file")
        .agg(F.min("row_seq").alias("row_seq"))
        .collect()
    )
    return [
        row.source_file for row in sorted(min_seq_rows, key=lambda row: row.row_seq)
    ]


def _get_earliest_new_rows(
    dimension: Table, incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the earliest run's row for each key not already in the dimension.

    Existing keys have a null `run_id`, so they sort first and are then filtered out.
    """
    candidates_df = incoming_df.unionByName(
        existing_df.select(dimension.key), allowMissingColumns=True
    )
    return first_per_group(candidates_df, [dimension.key], ["run_id"]).dropna(
        subset="run_id"
    )


def _build_load_result(run: Run, quality_report: dict, audit: AuditResult) -> FileLoad:
    rows_loaded = audit.rows[FACT_EVENTS.name]
    return FileLoad(
        run.source_file,
        SUCCESS,
        run.run_id,
        rows_extracted=quality_report.get("total_rows_processed", 0),
        rows_dropped=quality_report.get("rows_dropped", 0),
        rows_orphaned=quality_report.get("rows_passed", 0) - rows_loaded,
        rows_loaded=rows_loaded,
        new_categories=audit.rows[DIM_CATEGORY.name],
        new_products=audit.rows[DIM_PRODUCT.name],
        new_hours=audit.rows[DIM_DATE.name],
        quality={
            name: value for name, value in quality_report.items() if name != "run_id"
        },
    )


def _mark_run_succeeded(run: Run, load: FileLoad) -> Run:
    if load.status == FAILED:
        return run.failed(load.error)
    return run.succeeded(load.rows_extracted, load.rows_dropped, load.rows_loaded)
