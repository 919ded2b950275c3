"""Queries that read and inspect the CSV files in a data folder's inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import csv_events, csv_inspection
from shoptrail.sources.tables import DataFolder
from shoptrail.storage.scratch import Scratch


def extract_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed events from every accepted file, numbered in line order."""
    return csv_events.extract_events(
        DataFolder(spark, data_dir).inbox(), Scratch(spark)
    ).numbered()


def csv_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation verdict, missing columns and row counts."""
    files = DataFolder(spark, data_dir).inbox()
    return csv_events.check_files(files, csv_events.parse_events(files))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with too many or too few fields, so that they can be fixed upstream."""
    return csv_inspection.find_malformed_lines(DataFolder(spark, data_dir).inbox())


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to reveal schema drift between files."""
    return csv_inspection.infer_schema(DataFolder(spark, data_dir).inbox()).drop(
        "values"
    )


def csv_folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, event counts by type, top brands and mean price per accepted file."""
    return csv_inspection.profile_files(DataFolder(spark, data_dir).inbox())


def category_value_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prices of all events by category code, directly from the CSV files."""
    return csv_inspection.sum_price_by_category(DataFolder(spark, data_dir).inbox())
