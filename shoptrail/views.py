"""Ad hoc Spark SQL on a data folder."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from shoptrail.analytics import revenue
from shoptrail.schemas import WAREHOUSE_TABLES
from shoptrail.sources.csv_inferred import extract_inferred
from shoptrail.sources.csv_inspection import read_inferred
from shoptrail.sources.tables import DataFolder
from shoptrail.star import cleaning
from shoptrail.storage.scratch import Scratch

VIEWS: dict[str, Callable[[DataFolder], DataFrame]] = {
    **{table.name: partial(DataFolder.read, table=table) for table in WAREHOUSE_TABLES},
    "raw_events": lambda data: data.raw_events,
    "inferred_events": lambda data: extract_inferred(
        data.inbox(), Scratch(data.spark)
    ).events,
    "clean_events": lambda data: cleaning.clean_events(data.raw_events),
    "enriched_events": lambda data: cleaning.enrich(data.raw_events),
    "daily_sales": lambda data: revenue.daily_sales(
        cleaning.drop_exact_duplicates(data.raw_events)
    ),
    "daily_rollup": lambda data: revenue.daily_rollup(
        cleaning.clean_amounts(data.raw_events)
    ),
}


def run_statement(
    data: DataFolder, statement: str, csv_path: str | None = None
) -> DataFrame:
    """Run a SQL statement against `VIEWS` and an optional `csv` view.

    The `csv` view reads `csv_path` in place with an inferred schema. Entries of `VIEWS` are
    registered only if the statement references them, since reading events from CSV is expensive
    and the folder may not have a warehouse.
    """
    for name in VIEWS.keys() & re.findall(r"\w+", statement.lower()):
        VIEWS[name](data).createOrReplaceTempView(name)
    if csv_path:
        read_inferred(data.spark, csv_path).createOrReplaceTempView("csv")
    return data.spark.sql(statement)
