"""Inspect and profile CSV files before loading them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from shoptrail.functions.csv_fields import parse_field, unquote, replace_null_markers
from shoptrail.functions.money import amount, sum_where
from shoptrail.operators.frames import union_all
from shoptrail.operators.ordered import add_row_number
from shoptrail.operators.ranking import ranking_order, top_k_per_group
from shoptrail.sources.csv_events import aggregate_csv_events
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.storage.scratch import materialize

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][' UTC']"


def read_inferred(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read well-formed CSV files that share a header in place, inferring their schema.

    Timestamps are read as `timestamp_ntz` and keep their wall-clock value in any session time zone.
    """
    options = {"header": True, "sep": delimiter, "escape": '"', "enforceSchema": False}
    schema = spark.read.csv(
        path, inferSchema=True, timestampFormat=_TIME_FORMAT, **options
    ).schema
    for field in schema:
        if isinstance(field.dataType, TimestampType):
            field.dataType = TimestampNTZType()
    return spark.read.option("timestampNTZFormat", _TIME_FORMAT).csv(
        path, schema, **options
    )


def find_malformed_lines(files: CsvFiles) -> DataFrame:
    """Return lines with too many fields (skipped) or too few (padded), with their line numbers."""
    found_fields = col("found_fields")
    expected_fields = col("width")

    # Row numbering scans every line several times, so null out the text of valid lines first.
    is_malformed = (col("line_text") != "") & (size("fields") != expected_fields)
    lines_df = files.split_lines().select(
        "source_file",
        "line_seq",
        "width",
        size("fields").alias("found_fields"),
        when(is_malformed, col("line_text")).alias("line_text"),
    )
    numbered_df = add_row_number(
        materialize(lines_df), "line_no", ["line_seq"], per=["source_file"]
    )
    return numbered_df.where(isnotnull("line_text")).select(
        "source_file",
        "line_no",
        expected_fields.alias("expected_fields"),
        found_fields,
        when(found_fields > expected_fields, "skipped")
        .otherwise("padded")
        .alias("action"),
        "line_text",
    )


def infer_schema(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type for each column of each file, using all of its rows.

    `values` is the column's non-null count and `null_values` is its null count.
    """
    columns_df = files.header_table().select(
        "source_file", posexplode("names").alias("index", "column_name")
    )
    non_null_count = col("values")
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(col("bigint") == non_null_count, "bigint")
        .when(col("bigint") + col("double") == non_null_count, "double")
        .when(col("timestamp") == non_null_count, "timestamp")
        .otherwise("string")
    )
    # Every row has at least one field, so the largest per-column field count is the row count.
    row_count = F.max("fields").over(Window.partitionBy("source_file"))
    return (
        columns_df.join(_count_value_types(files), ["source_file", "index"], "left")
        .fillna(0)
        .select(
            "source_file",
            (col("index") + 1).alias("position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            (row_count - non_null_count).alias("null_values"),
            non_null_count,
        )
    )


def profile_files(files: CsvFiles, top_brands: int = 10) -> DataFrame:
    """Compute the row count, mean price, event counts by type and top brands per accepted file.

    The files are parsed once and pre-aggregated by event type and brand for all four measures.
    """
    price_aggs = count("price").alias("prices"), F.sum("price").alias("price_sum")
    aggregated_df = aggregate_csv_events(files, ["event_type", "brand"], *price_aggs)

    def compute_measure(name: str, label: Column, value: Column) -> DataFrame:
        keys = (
            "source_file",
            lit(name).alias("measure"),
            label.cast("string").alias("label"),
        )
        return aggregated_df.groupBy(*keys).agg(value.cast("double").alias("value"))

    brands_df = compute_measure("top_brand", col("brand"), F.sum("events")).dropna(
        subset="label"
    )
    brands_df = top_k_per_group(
        brands_df, top_brands, ["source_file"], ranking_order("value", "label")
    )
    mean_price = try_divide(F.sum("price_sum"), F.sum("prices"))
    return union_all(
        [
            compute_measure("rows", lit(None), F.sum("events")),
            compute_measure("average_price", lit(None), mean_price),
            compute_measure("event_type", col("event_type"), F.sum("events")),
            brands_df.drop("position"),
        ]
    )


def sum_price_by_category(files: CsvFiles) -> DataFrame:
    """Sum the prices of all events by category code across the accepted files."""
    subtotal = F.sum(amount(col("price"))).alias("value")
    total = F.sum("value").cast("decimal(28,2)").alias("total_value")
    return (
        aggregate_csv_events(files, ["category_code"], subtotal)
        .groupBy("category_code")
        .agg(total)
    )


def _count_value_types(files: CsvFiles) -> DataFrame:
    """Count fields, non-null values and values of each type, per file and column `index`."""
    text = col("text")
    value_type = (
        when(isnull(text), None)
        .when(isnotnull(parse_field(text, "bigint")), "bigint")
        .when(isnotnull(parse_field(text, "double")), "double")
        .when(isnotnull(parse_field(text, "timestamp_ntz")), "timestamp")
        .otherwise("string")
    )
    is_row = (col("line_text") != "") & (size("fields") <= col("width"))
    exploded_fields = posexplode(when(is_row, col("fields"))).alias("index", "field")
    line_fields_df = (
        files.split_lines()
        .select("source_file", exploded_fields)
        .withColumns({"field": unquote(col("field")), "weight": lit(1)})
    )
    # The lines include the headers, so cancel out the header fields with a weight of -1.
    headers_df = files.header_table().where("NOT is_blank")
    header_fields_df = headers_df.select("source_file", posexplode("names"), lit(-1))
    weight = col("weight")
    dtypes = ("bigint", "double", "timestamp")
    return (
        line_fields_df.union(header_fields_df)
        .withColumn("text", replace_null_markers(col("field")))
        .withColumn("kind", value_type)
        .groupBy("source_file", "index")
        .agg(
            F.sum(weight).alias("fields"),
            sum_where(weight, isnotnull("kind")).alias("values"),
            *(sum_where(weight, col("kind") == dtype).alias(dtype) for dtype in dtypes),
        )
    )
