"""Shared test helpers for building small inputs, running SQL and comparing rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.frames import create_local_df
from shoptrail.schemas import FACT_EVENTS, RAW_EVENTS, STAR_TABLES, Table
from shoptrail.storage.warehouse import Warehouse

START_TIME = datetime(2019, 10, 1, 9)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def event(**overrides: object) -> dict:
    """Return a valid raw event with the given column overrides."""
    return {
        "source_file": "a.csv",
        "event_time": START_TIME,
        "event_type": "view",
        "product_id": 1,
        "category_id": 10,
        "category_code": "garden.mower",
        "brand": "acme",
        "price": 10.0,
        "user_id": 100,
        "user_session": "s1",
    } | overrides


def raw_events(
    spark: SparkSession, events: Iterable[dict], first_seq: int = 1
) -> DataFrame:
    """Build a raw events DataFrame, assigning row_seq in input order."""
    rows = ({"row_seq": seq} | row for seq, row in enumerate(events, first_seq))
    return _create_table_df(spark, RAW_EVENTS, rows)


def make_fact_table(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a fact DataFrame, assigning event_id in input order and defaulting run_id to 1."""
    rows = (
        {
            "event_id": event_id,
            "date_key": int(f"{row['event_time']:%Y%m%d%H}"),
            "run_id": 1,
        }
        | row
        | {"price": Decimal(f"{row['price']:.2f}")}
        for event_id, row in enumerate(events, 1)
    )
    return _create_table_df(spark, FACT_EVENTS, rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def read_published_star(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Reopen the warehouse and collect the four star schema tables, excluding run_id."""
    reader = warehouse.reopen()
    return {
        table.name: collect_sorted_rows(reader.read(table).drop("run_id"))
        for table in STAR_TABLES
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str | Path) -> tuple[dict[str, str], list[tuple]]:
    """Query the Parquet files in data_dir with DuckDB and return (column types by name, rows)."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.execute(statement)
        return {
            column[0]: str(column[1]) for column in result.description
        }, result.fetchall()


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, comparing floats within a tolerance and other values exactly."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return create_local_df(
        spark, ([row[name] for name in table.columns] for row in rows), table.ddl
    )


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (1,) if _is_nan(value) else (2, value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-12) or (
            _is_nan(got) and _is_nan(wanted)
        )
    return got == wanted
