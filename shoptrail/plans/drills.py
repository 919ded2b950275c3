"""Reload, failure and maintenance drills. Run on a warehouse copy to check what readers see."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.events import purchase_revenue
from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.frames import create_local_df, union_all
from shoptrail.plans.compaction import SMALL_FOLDER_ROWS, compact
from shoptrail.plans.incremental import (
    FileLoad,
    Loader,
    LoadListener,
    list_files_by_arrival,
)
from shoptrail.plans.run_log import LoadHistory
from shoptrail.plans.upkeep import recover_unfinished_runs
from shoptrail.schemas import SUCCESS, WAREHOUSE_TABLES, Table
from shoptrail.storage.table_store import Change
from shoptrail.storage.warehouse import StarReader, Warehouse


class InjectedFailure(RuntimeError):
    """The failure deliberately injected by `run_restart_drill`."""


class _FaultInjectionListener(LoadListener):
    """Fails one file's first attempt and records reader-visible row counts after each attempt."""

    def __init__(self, warehouse: Warehouse, file_to_fail: str | None):
        self.warehouse = warehouse
        self.doomed_file = file_to_fail
        self.broken_run: int | None = None
        self.sightings: list[tuple[int, int, int]] = []

    def before_publish(self, load: FileLoad) -> None:
        if load.source_file == self.doomed_file and self.broken_run is None:
            self.broken_run = load.run_id
            raise InjectedFailure(
                f"{load.source_file} broke after its rows were written"
            )

    def after_publish(self, load: FileLoad) -> None:
        self.look(load.run_id)

    def look(self, run_id: int) -> None:
        reader = self.warehouse.reopen()
        counts = run_concurrently(
            reader.spark, [reader.facts.count, reader.products.count]
        )
        self.sightings.append((run_id, *counts))


def run_restart_drill(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Fail the last pending file just before its success is logged, then restart the load.

    Returns the log entries of both attempts, with the fact and product counts visible after each
    entry.
    """
    files = list_files_by_arrival(events_df)
    pending_files = LoadHistory.of(warehouse.load_log, files).pending
    listener = _FaultInjectionListener(
        warehouse, pending_files[-1] if pending_files else None
    )
    try:
        Loader(warehouse, listener=listener).load_events(events_df, files)
    except InjectedFailure:
        listener.look(listener.broken_run)
    reopened_warehouse = warehouse.reopen()
    Loader(reopened_warehouse, listener=listener).load_events(events_df)

    schema = "run_id bigint, visible_facts bigint, visible_products bigint"
    log_df = reopened_warehouse.load_log.select(
        "run_id",
        "source_file",
        "status",
        "rows_extracted",
        "rows_dropped",
        "rows_loaded",
        "error_message",
    )
    return log_df.join(
        create_local_df(warehouse.spark, listener.sightings, schema), "run_id"
    )


def run_reload_drill(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Reload redelivered files and compare each file's fact count and revenue before and after."""
    files = list_files_by_arrival(events_df)
    new_files = set(LoadHistory.of(warehouse.load_log, files).pending)
    redelivered_files = [name for name in files if name not in new_files]
    old_facts_df = warehouse.facts
    old_log_df = warehouse.load_log
    last_event_id = warehouse.last_event_id()
    loads = Loader(warehouse, force=True).load_events(events_df, redelivered_files)
    new_log_df = warehouse.load_log.where(
        col("run_id").isin([load.run_id for load in loads])
    )

    def aggregate_by_run(facts_df: DataFrame, suffix: str) -> DataFrame:
        totals = F.count("*").alias(f"facts_{suffix}"), purchase_revenue().alias(
            f"revenue_{suffix}"
        )
        return facts_df.groupBy("run_id").agg(*totals)

    is_new = col("event_id") > last_event_id
    old_runs_df = (
        aggregate_by_run(old_facts_df, "before")
        .join(
            aggregate_by_run(warehouse.facts.where(~is_new), "after"), "run_id", "left"
        )
        .join(old_log_df, "run_id", "left")
        .withColumn("reloaded", lit(False))
    )
    new_runs_df = new_log_df.join(
        aggregate_by_run(warehouse.facts.where(is_new), "after"), "run_id", "left"
    )
    totals = (
        zeroifnull(F.sum(f"{metric}_{suffix}")).cast(dtype).alias(f"{metric}_{suffix}")
        for metric, dtype in (("facts", "bigint"), ("revenue", "decimal(20,2)"))
        for suffix in ("before", "after")
    )
    return (
        old_runs_df.unionByName(
            new_runs_df.withColumn("reloaded", lit(True)), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(bool_or("reloaded").alias("reloaded"), *totals)
    )


def run_recovery_drill(warehouse: Warehouse) -> DataFrame:
    """Run crash recovery and report the number of fact rows removed and retained per run."""

    def count_by_run(facts_df: DataFrame, alias: str) -> DataFrame:
        return facts_df.groupBy("run_id").agg(F.count("*").alias(alias))

    counts_before_df = count_by_run(warehouse.facts, "before")
    recover_unfinished_runs(warehouse)
    success_count = count_if(col("status") == SUCCESS).over(
        Window.partitionBy("source_file")
    )
    return (
        warehouse.load_log.join(counts_before_df, "run_id", "left")
        .join(count_by_run(warehouse.facts, "after"), "run_id", "left")
        .select(
            "run_id",
            "source_file",
            "status",
            (zeroifnull("before") - zeroifnull("after")).alias("facts_removed"),
            zeroifnull("after").alias("facts_kept"),
            (success_count == 0).alias("needs_load"),
        )
    )


def simulate_incremental_loads(
    source: StarReader, warehouse: Warehouse, num_buckets: int = 4
) -> None:
    """Copy a star schema using the folder layout that incremental loads produce.

    Each dimension is hash-partitioned into `num_buckets` folders.
    """

    def stage_table(table: Table) -> Change:
        df = source.read(table)
        if "run_id" in table.columns:
            return warehouse.stage_by_run(table, df)
        return warehouse.stage(
            table, df, {"share": pmod(xxhash64(table.key), lit(num_buckets))}
        )

    write_tasks = [partial(stage_table, table) for table in WAREHOUSE_TABLES]
    warehouse.publish(sum(run_concurrently(warehouse.spark, write_tasks), Change()))


def run_compaction_drill(
    warehouse: Warehouse, small_rows: int = SMALL_FOLDER_ROWS
) -> DataFrame:
    """Compact a warehouse and compare each table's rows and file layout before and after."""
    snapshot_before = warehouse.reopen()
    compact(warehouse, small_rows)
    snapshot_after = warehouse.reopen()

    def compare_snapshots(table: Table) -> DataFrame:
        old_df = snapshot_before.read(table)
        new_df = snapshot_after.read(table)
        part_row_counts = snapshot_after.count_by_part(
            table, snapshot_after.parts(table)
        ).values()
        layout_metrics = {
            "folders_before": len(snapshot_before.parts(table)),
            "folders_after": len(part_row_counts),
            "files_before": len(old_df.inputFiles()),
            "files_after": len(new_df.inputFiles()),
            "small_folders_after": sum(
                row_count < small_rows for row_count in part_row_counts
            ),
        }
        combined_df = old_df.withColumn("is_new", lit(False)).union(
            new_df.withColumn("is_new", lit(True))
        )
        occurrences_df = combined_df.groupBy(*table.columns).agg(
            count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
        )
        row_metrics = {
            "rows_before": col("old"),
            "rows_after": col("new"),
            "key_sum": col(table.key).cast("decimal(38,0)") * col("new"),
            "changed_rows": F.abs(col("old") - col("new")),
        }
        return occurrences_df.select(
            lit(f"wh_{table.name}").alias("table_name"),
            *(
                zeroifnull(F.sum(expr)).alias(name)
                for name, expr in row_metrics.items()
            ),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in layout_metrics.items()
            ),
        )

    return union_all(map(compare_snapshots, WAREHOUSE_TABLES))
