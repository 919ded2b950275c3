"""Full refresh jobs that rebuild the star schema from one batch of raw events.

Each job is logged as one run and publishes its four tables atomically. Afterwards the load log
no longer identifies which files the star schema contains, so incremental loads are rejected.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.frames import create_local_df
from shoptrail.operators.ranking import first_per_group
from shoptrail.plans.run_log import Run, logged_runs, stage_entries
from shoptrail.quality.constraints import (
    violates_row_rule,
    require_valid,
    violating_rows,
)
from shoptrail.quality.rules import DEFAULT_RULES, QualityRules
from shoptrail.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EVENTS,
    STAR_TABLES,
    Table,
    TableFrames,
)
from shoptrail.star import draft, lenient, strict
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.storage.warehouse import REBUILT_BY_RUN, Warehouse

log = logging.getLogger(__name__)

# A lenient refresh writes rows that violate star schema constraints to these tables.
QUARANTINE_TABLES = {
    table: Table(f"quarantined_{table.name}", table.columns)
    for table in (DIM_CATEGORY, DIM_DATE, FACT_EVENTS)
}


@dataclass(frozen=True)
class StrictBuildResult:
    """The quality report and row counts of a strict build.

    Orphaned rows passed the quality gate, but were not loaded because they have no category.
    """

    quality: Row
    rows_loaded: int
    rows_orphaned: int


@dataclass(frozen=True)
class LenientRefreshResult:
    """The number of fact rows loaded. Each `event_id` is the source `row_seq` plus `id_offset`."""

    rows_loaded: int
    id_offset: int


def build_strict(
    warehouse: Warehouse, events_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> StrictBuildResult:
    """Rebuild the star schema from the events that pass the quality gate."""
    warehouse.create_tables()
    with logged_runs(warehouse, ["strict rebuild"]) as [run], Scratch(
        warehouse.spark
    ) as scratch:
        star = strict.StrictStar(events_df, scratch, rules)
        table_dfs = {table: star.rows(table) for table in STAR_TABLES}
        change, staged_dfs = _stage_replacements(warehouse, run, table_dfs)
        checks = [
            star.quality().first,
            staged_dfs[FACT_EVENTS].count,
            partial(require_valid, staged_dfs),
        ]
        quality_report, rows_loaded, _ = run_concurrently(warehouse.spark, checks)
        log_entry = run.succeeded(
            quality_report.total_rows_processed,
            quality_report.rows_dropped,
            rows_loaded,
        )
        warehouse.publish(change + stage_entries(warehouse, [log_entry]))
    result = StrictBuildResult(
        quality_report,
        rows_loaded,
        rows_orphaned=quality_report.rows_passed - rows_loaded,
    )
    log.info("%s", result)
    return result


def refresh_lenient(warehouse: Warehouse, events_df: DataFrame) -> LenientRefreshResult:
    """Rebuild the star schema in lenient mode, quarantining rows that violate its constraints.

    Categories are deduplicated by keeping the lowest code. Event IDs derive from `row_seq`, so they
    inherit its gaps, but need no shuffle and are deterministic across reruns.
    """
    spark = warehouse.spark
    warehouse.create_tables()
    with logged_runs(warehouse, ["lenient refresh"]) as [run], Scratch(
        spark
    ) as scratch:
        dim_builders = (lenient.dim_category, lenient.dim_product, lenient.dim_date)
        stats_df = events_df.agg(count("*"), zeroifnull(F.min("row_seq")))
        (rows_extracted, min_row_seq), categories_df, products_df, dates_df = (
            run_concurrently(
                spark,
                [
                    stats_df.first,
                    *(
                        partial(scratch.keep, build(events_df))
                        for build in dim_builders
                    ),
                ],
            )
        )
        id_offset = 1 - min_row_seq
        facts_df = lenient.fact_events(events_df, products_df).withColumns(
            {"event_id": col("row_seq") + id_offset, "run_id": lit(run.run_id)}
        )
        deduped_categories_df = first_per_group(
            categories_df, ["category_id"], ["category_code"]
        )
        table_dfs = {
            DIM_CATEGORY: deduped_categories_df,
            QUARANTINE_TABLES[DIM_CATEGORY]: categories_df.subtract(
                deduped_categories_df
            ),
            DIM_PRODUCT: products_df,
        }
        for table, df in ((DIM_DATE, dates_df), (FACT_EVENTS, facts_df)):
            is_invalid = violates_row_rule(table, df)
            table_dfs |= {
                table: df.where(~is_invalid),
                QUARANTINE_TABLES[table]: df.where(is_invalid),
            }

        change, staged_dfs = _stage_replacements(warehouse, run, table_dfs)
        rows_loaded, _ = run_concurrently(
            spark, [staged_dfs[FACT_EVENTS].count, partial(require_valid, staged_dfs)]
        )
        log_entry = run.succeeded(
            rows_extracted, rows_extracted - rows_loaded, rows_loaded
        )
        warehouse.publish(change + stage_entries(warehouse, [log_entry]))
    log.info("the refreshed star holds %d facts", rows_loaded)
    return LenientRefreshResult(rows_loaded, id_offset)


def load_draft(warehouse: Warehouse, events_df: DataFrame) -> DataFrame:
    """Attempt an unfiltered load and publish it only if no table has constraint violations.

    Returns each table's candidate, violating and stored row counts. A rejected load is logged as
    failed.
    """
    warehouse.create_tables()
    with logged_runs(warehouse, ["draft load"]) as [run]:
        change, staged_dfs = _stage_replacements(
            warehouse, run, draft.build_star(events_df)
        )
        audit_rows = sorted(violating_rows(staged_dfs).collect())
        violation_count = sum(row.violating_rows for row in audit_rows)
        if violation_count:
            change, log_entry = Change(), run.failed(
                f"{violation_count} rows break a constraint"
            )
        else:
            fact_count = staged_dfs[FACT_EVENTS].count()
            log_entry = run.succeeded(fact_count, 0, fact_count)
        warehouse.publish(change + stage_entries(warehouse, [log_entry]))
    return create_local_df(
        warehouse.spark,
        [(*row, 0 if violation_count else row.candidate_rows) for row in audit_rows],
        "table_name string, candidate_rows bigint, violating_rows bigint, stored_rows bigint",
    )


def _stage_replacements(
    warehouse: Warehouse, run: Run, table_dfs: TableFrames
) -> tuple[Change, TableFrames]:
    """Stage an overwrite of each table and return the change and the four staged star tables."""

    def stage_overwrite(table: Table, df: DataFrame) -> Change:
        table_change = warehouse.stage_by_run(
            table, df.withColumn("run_id", lit(run.run_id))
        )
        return table_change + Change(drop=warehouse.parts(table))

    write_tasks = [
        partial(stage_overwrite, table, df) for table, df in table_dfs.items()
    ]
    change = sum(
        run_concurrently(warehouse.spark, write_tasks),
        Change(marks={REBUILT_BY_RUN: run.run_id}),
    )
    return change, {
        table: warehouse.read_parts(table, change.add) for table in STAR_TABLES
    }
