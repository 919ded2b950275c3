"""Read a data folder, which contains a shop's event sources and its warehouse.

Each dataset is read from its Parquet export if one exists, and otherwise from its live source.

    raw_events.parquet    typed, unvalidated events; falls back to extracting from the inbox
    csv_lines.parquet     landed files, one row per line; falls back to the files in `inbox/`
    wh_<table>.parquet    the five warehouse tables; falls back to the warehouse in `warehouse/`
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substr

from shoptrail.operators.frames import create_local_df
from shoptrail.schemas import (
    CSV_LINES,
    FACT_EVENTS,
    RAW_EVENTS,
    WAREHOUSE_TABLES,
    Table,
)
from shoptrail.sources.csv_events import extract_events
from shoptrail.sources.csv_files import SUFFIX, CsvFiles, read_lines
from shoptrail.storage.filesystem import Location, strip_scheme
from shoptrail.storage.scratch import Scratch, scratch_path
from shoptrail.storage.warehouse import StarReader, Warehouse

INBOX = "inbox"


class DataFolder(StarReader):
    """Reads a data folder's tables with their declared schemas to avoid schema inference."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        """Read the table from its Parquet export, falling back to its live source."""
        if self._is_exported(table):
            return self.spark.read.schema(table.ddl).parquet(self._export_path(table))
        if table is RAW_EVENTS:
            return extract_events(self.inbox(), Scratch(self.spark)).as_one_batch()
        if table is CSV_LINES:
            return self._landed_lines()
        if not self.warehouse.version:
            raise FileNotFoundError(f"{self.path} has no table {table.name}")
        return self.warehouse.read(table)

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.read(RAW_EVENTS)

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.read(CSV_LINES)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The live warehouse, opened once so that all tables are read from the same snapshot."""
        return Warehouse(self.spark, f"{self.path}/warehouse")

    def inbox(self) -> CsvFiles:
        """Return the CSV files in the inbox, excluding subdirectories."""
        if self._is_exported(CSV_LINES):
            return CsvFiles.from_table(self.csv_lines, INBOX)
        return CsvFiles.from_paths(self.spark, [f"{self.path}/{INBOX}"])

    def warehouse_copy(self) -> Warehouse:
        """Return a scratch clone of the warehouse. Changes to it do not affect this folder."""
        root = scratch_path(self.spark)
        if not self._is_exported(FACT_EVENTS):
            return self.warehouse.clone(root)
        export_paths = {table: self._export_path(table) for table in WAREHOUSE_TABLES}
        return Warehouse.adopt(self.spark, root, export_paths)

    def landed_files(self) -> DataFrame:
        """Return `file_path` and `line_count` per CSV file, including nested and empty files."""
        lines_df = self.csv_lines.where(col("file_path").endswith(SUFFIX))
        counts_df = lines_df.select("file_path", lit(1).alias("lines"))
        if not self._is_exported(CSV_LINES):
            zero_counts = [(path, 0) for path in self._landed_paths.values()]
            counts_df = counts_df.union(
                create_local_df(self.spark, zero_counts, "file_path string, lines int")
            )
        return counts_df.groupBy("file_path").agg(F.sum("lines").alias("line_count"))

    @cached_property
    def _landed_paths(self) -> dict[str, str]:
        """CSV files under the inbox (recursive), mapped to their paths relative to this folder."""
        root = Location(self.spark, self.path)
        if not (root / INBOX).exists():
            raise FileNotFoundError(f"{root / INBOX} does not exist")
        files = (file for file in (root / INBOX).files_below() if file.endswith(SUFFIX))
        return {file: file.removeprefix(f"{root}/") for file in files}

    def _landed_lines(self) -> DataFrame:
        relative_path_start = (
            len(strip_scheme(f"{Location(self.spark, self.path)}/")) + 1
        )
        lines_df = read_lines(self.spark, self._landed_paths)
        return lines_df.withColumn(
            "file_path", substr("file_path", lit(relative_path_start))
        )

    def _export_path(self, table: Table) -> str:
        prefix = "wh_" if table in WAREHOUSE_TABLES else ""
        return f"{self.path}/{prefix}{table.name}.parquet"

    def _is_exported(self, table: Table) -> bool:
        return Location(self.spark, self._export_path(table)).exists()
