"""Warehouse maintenance jobs. Each job publishes atomically and is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from shoptrail.functions.money import stored_price
from shoptrail.operators.repeats import flag_duplicates
from shoptrail.plans.run_log import Run, stage_entries
from shoptrail.schemas import (
    DIM_PRODUCT,
    EVENT_KEY,
    FACT_EVENTS,
    LOAD_LOG,
    RUNNING,
    Table,
    TableFrames,
)
from shoptrail.storage.scratch import materialize
from shoptrail.storage.table_store import Change, TableStore
from shoptrail.storage.warehouse import Warehouse

FACTS_BY_MONTH = Table("fact_events_by_month", FACT_EVENTS.columns)


def recover_unfinished_runs(warehouse: Warehouse) -> list[Run]:
    """Mark crashed runs as failed and delete their facts. Must not run during an active load.

    Returns the failed runs. Their files can then be reloaded without creating duplicates.
    """
    unfinished = warehouse.load_log.where(col("status") == RUNNING).collect()
    failed_runs = [
        Run(*row).failed("the run never ended and was closed") for row in unfinished
    ]
    if failed_runs:
        run_ids = [run.run_id for run in failed_runs]
        warehouse.publish(
            warehouse.stage_run_removal(FACT_EVENTS, run_ids)
            + warehouse.stage_run_removal(LOAD_LOG, run_ids)
            + stage_entries(warehouse, failed_runs)
        )
    return failed_runs


def find_new_rows(
    dimension: Table, incoming: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the incoming rows whose key is not in the stored dimension."""
    return incoming.join(stored.select(dimension.key), dimension.key, "left_anti")


def insert_new_rows(warehouse: Warehouse, incoming: TableFrames) -> None:
    """Insert incoming dimension rows with new keys. Existing rows are never updated.

    All dimensions are published atomically, so readers never see a product without its category.
    """
    new_rows = {
        t: find_new_rows(t, df, warehouse.read(t)) for t, df in incoming.items()
    }
    warehouse.publish(
        sum((warehouse.stage(*item) for item in new_rows.items()), Change())
    )


def merge_latest_prices(warehouse: Warehouse, valid_events: DataFrame) -> None:
    """Upsert products, setting `base_price` from each product's latest event in `valid_events`.

    Existing products keep their category and brand. New products are inserted with that event's
    attributes, provided their category already exists.
    """
    latest_event = F.max(
        struct("event_time", "row_seq", "category_id", "brand", "price")
    )
    latest_df = materialize(
        valid_events.groupBy("product_id")
        .agg(latest_event.alias("last"))
        .select(
            "product_id",
            "last.category_id",
            "last.brand",
            stored_price(col("last.price")).alias("base_price"),
        )
    )
    stored_df = warehouse.products
    prices_df = latest_df.select("product_id", col("base_price").alias("latest_price"))
    updated_df = stored_df.join(prices_df, "product_id", "left").withColumn(
        "base_price", coalesce("latest_price", "base_price")
    )
    inserts_df = find_new_rows(DIM_PRODUCT, latest_df, stored_df).join(
        warehouse.categories, "category_id", "left_semi"
    )
    warehouse.replace(
        DIM_PRODUCT, updated_df.drop("latest_price").unionByName(inserts_df)
    )


def classify_product_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with an `action` column: inserted, updated (price changed) or unchanged."""
    old_prices = before.select("product_id", struct("base_price").alias("old"))
    action = (
        when(isnull("old"), "inserted")
        .when(col("base_price").eqNullSafe(col("old.base_price")), "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(old_prices, "product_id", "left")
        .withColumn("action", action)
        .drop("old")
    )


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Deduplicate facts by event key, keeping the row with the lowest `event_id`.

    Only runs with rows to delete are rewritten. Returns the event and run IDs of each removed
    duplicate and of the row retained in its place.
    """
    duplicates = materialize(
        flag_duplicates(warehouse.facts, EVENT_KEY, "event_id", recall=["run_id"])
        .where("is_repeat")
        .selectExpr(
            "event_id",
            "run_id",
            "first_event_id AS kept_event_id",
            "first_run_id AS kept_run_id",
        )
    )
    if run_ids := [
        row.run_id for row in duplicates.select("run_id").distinct().collect()
    ]:
        warehouse.publish(
            warehouse.stage_run_rewrite(
                FACT_EVENTS,
                run_ids,
                lambda facts: facts.join(duplicates, "event_id", "left_anti"),
            )
        )
    return duplicates


def write_partitioned_by_month(store: TableStore, facts: DataFrame) -> DataFrame:
    """Create or replace a copy of the facts partitioned by `year=/month=`, and read it back.

    Facts are loaded roughly in time order, so each task writes to few partitions and no shuffle
    is needed.
    """
    partition_cols = {"year": F.year("event_time"), "month": F.month("event_time")}
    return store.replace(FACTS_BY_MONTH, facts, partition_cols)


def read_month(store: TableStore, year: int, month: int) -> DataFrame:
    """Read one partition from `write_partitioned_by_month` without listing or scanning others."""
    return store.read(FACTS_BY_MONTH, [(year, month)])


def compute_monthly_totals(facts: DataFrame) -> DataFrame:
    """Return monthly row count, time range and price total, to reconcile a copy with its source."""
    year = F.year("event_time").cast("smallint")
    month = F.month("event_time").cast("smallint")
    return facts.groupBy(year.alias("year"), month.alias("month")).agg(
        count("*").alias("facts"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("price").alias("total_price"),
    )
