"""Parse CSV files into typed events and validate each file."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote as url_decoded

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    col,
    count,
    getbit,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.csv_fields import parse_field, unquote, replace_null_markers
from shoptrail.operators.frames import any_of, create_local_df, union_all
from shoptrail.operators.ordered import add_row_number
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

ACCEPTED = "accepted"

# Metadata columns that `parse_events` returns alongside each line's parsed values.
LINE_COLUMNS = ("row_seq", "source_file", "file_no", "is_skipped", "has_bad_value")

# Columns to read in addition to the event columns: output name -> (header name, data type).
ExtraColumns = Mapping[str, tuple[str, str]]


class FileCheck(NamedTuple):
    """The validation result for one file, as a row of `check_files`."""

    source_file: str
    verdict: str
    missing_columns: str
    rows_extracted: int
    lines_skipped: int


@dataclass(frozen=True)
class ExtractionResult:
    """Events from the accepted files, with the validation result for every file.

    `readable_rows` also includes rows from rejected files. Its `row_seq` orders rows within each
    file, and `file_no` is the file's index in `checks`, which is sufficient for a load.
    """

    readable_rows: DataFrame
    checks: list[FileCheck]
    read_errors: Mapping[str, str | None]

    @property
    def rejected(self) -> dict[str, str]:
        """Rejection reasons, keyed by file name."""
        return {
            name: ": ".join(
                filter(None, [verdict, self.read_errors[name] or missing_columns])
            )
            for name, verdict, missing_columns, *_ in self.checks
            if verdict != ACCEPTED
        }

    @property
    def events(self) -> DataFrame:
        df = self.readable_rows.drop("file_no")
        rejected_df = create_local_df(
            df.sparkSession, zip(self.rejected), "source_file string"
        )
        return _exclude_files(df, rejected_df)

    def numbered(self) -> DataFrame:
        """Return the events with a 1-based `row_no` within each file."""
        numbered_df = add_row_number(
            self.events, "row_no", ["row_seq"], per=["source_file"]
        )
        return numbered_df.select("source_file", "row_no", *EVENT_COLUMNS)

    def as_one_batch(self) -> DataFrame:
        """Return the events with `row_seq` renumbered across all files, in file name order."""
        keyed_df = self.events.select(
            "source_file", "row_seq", struct("*").alias("event")
        )
        numbered_df = add_row_number(keyed_df, "place", ["source_file", "row_seq"])
        event = col("event").withField("row_seq", col("place"))
        return numbered_df.select(event.alias("event")).select("event.*")


def parse_events(
    files: CsvFiles, extra_columns: ExtraColumns | None = None
) -> DataFrame:
    """Parse each non-empty line into the nine typed event columns, resolved by header name.

    Short lines are padded with nulls. `is_skipped` flags lines with more fields than the header.
    `has_bad_value` flags lines with invalid UTF-8, or with a field that is neither a null marker
    nor parseable as its type. The header is parsed like any other line, so in a valid file it is
    the only line with a bad value.
    """
    columns = {name: (name, dtype) for name, dtype in EVENT_COLUMNS.items()} | dict(
        extra_columns or {}
    )
    dtypes = {str(index): dtype for index, (_, dtype) in enumerate(columns.values())}
    field_positions = {
        f"at{index}": array_position("names", name).cast("int") - 1
        for index, (name, _) in enumerate(columns.values())
    }
    fields_df = (
        files.split_lines(**field_positions)
        .where(col("line_text") != "")
        .selectExpr(
            "line_seq AS row_seq",
            "source_file",
            "file_no",
            "size(fields) > width AS is_skipped",
            "is_valid_utf8(line_text) AS is_utf8",
            *(f"get(fields, at{n}) AS field{n}" for n in dtypes),
        )
    )
    typed_df = (
        fields_df.withColumns({f"field{n}": unquote(col(f"field{n}")) for n in dtypes})
        .withColumns(
            {f"text{n}": replace_null_markers(col(f"field{n}")) for n in dtypes}
        )
        .withColumns(
            {f"value{n}": parse_field(col(f"text{n}"), dtypes[n]) for n in dtypes}
        )
    )
    has_parse_error = any_of(
        isnotnull(f"text{n}") & isnull(f"value{n}")
        for n in dtypes
        if dtypes[n] != "string"
    )
    return typed_df.withColumn(
        "has_bad_value", has_parse_error | ~col("is_utf8")
    ).selectExpr(
        *LINE_COLUMNS, *(f"value{n} AS `{name}`" for n, name in enumerate(columns))
    )


def check_files(
    files: CsvFiles, parsed_df: DataFrame, line_count: Column | None = None
) -> DataFrame:
    """Compute each file's validation verdict and row counts from the output of `parse_events`.

    The verdict is the first match among `unreadable`, `missing_columns`, `no_data`, `bad_value`
    and `accepted`. If `parsed_df` is pre-aggregated, `line_count` gives the number of lines that
    each row represents.
    """
    weight = lit(1) if line_count is None else line_count
    is_skipped = col("is_skipped")
    line_stats_df = parsed_df.select(
        "source_file",
        when(~is_skipped, weight).alias("extracted"),
        when(is_skipped, weight).alias("skipped"),
        when(~is_skipped & col("has_bad_value"), weight).alias("bad"),
    )
    # Encode the missing columns as a bitmask, because a string would prevent hash aggregation.
    required = sorted(EVENT_COLUMNS)
    bits = (
        f"IF(array_contains(names, '{name}'), 0, {1 << n})"
        for n, name in enumerate(required)
    )
    header_stats_df = files.header_table().selectExpr(
        "source_file",
        "IF(is_blank, 0, -1) AS extracted",
        f"{' + '.join(bits)} AS missing",
        "error IS NOT NULL AS unreadable",
    )
    missing_columns = F.filter(
        lit(required), lambda _, bit: getbit("missing", bit) == 1
    )
    verdict = (
        when(col("unreadable"), "unreadable")
        .when(col("missing") > 0, "missing_columns")
        .when(col("extracted") == 0, "no_data")
        .when(col("bad") > 1, "bad_value")
        .otherwise(ACCEPTED)
    )
    sums = (
        F.sum(name).alias(name) for name in ("extracted", "skipped", "bad", "missing")
    )
    return (
        union_all([line_stats_df, header_stats_df], pad=True)
        .groupBy("source_file")
        .agg(*sums, bool_or("unreadable").alias("unreadable"))
        .select(
            "source_file",
            verdict.alias("verdict"),
            array_join(missing_columns, ",").alias("missing_columns"),
            col("extracted").alias("rows_extracted"),
            zeroifnull("skipped").alias("lines_skipped"),
        )
    )


def aggregate_csv_events(
    files: CsvFiles, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group each accepted file's events by `keys`, computing `aggregates` and an `events` count.

    Aggregation and file validation share a single scan. Only the aggregated rows are materialized.
    """
    aggregated_df = materialize(
        parse_events(files)
        .groupBy("source_file", "is_skipped", "has_bad_value", *keys)
        .agg(count("*").alias("events"), *aggregates)
    )
    checks_df = check_files(files, aggregated_df, col("events"))
    return _exclude_files(
        _filter_readable_rows(aggregated_df),
        checks_df.where(col("verdict") != ACCEPTED),
    )


def extract_events(
    files: CsvFiles, scratch: Scratch, extra_columns: ExtraColumns | None = None
) -> ExtractionResult:
    """Parse the files once, materialize the rows in `scratch`, and log each file's outcome.

    A rejected file yields no events and does not block the others. If a file fails mid-read, as a
    corrupt compressed file does, parsing is retried without it.
    """
    if not files.names:
        raise FileNotFoundError("there is no CSV file to extract")
    while True:
        try:
            parsed_df = scratch.keep(parse_events(files, extra_columns))
            break
        except Py4JJavaError as error:
            if not (read_failure := _identify_unreadable_file(error, files)):
                raise
            files = files.with_unreadable(read_failure)

    checks = sorted(FileCheck(*row) for row in check_files(files, parsed_df).collect())
    read_errors = {header.source_file: header.error for header in files.headers}
    extraction = ExtractionResult(_filter_readable_rows(parsed_df), checks, read_errors)
    for name, reason in extraction.rejected.items():
        log.warning("%s: rejected (%s)", name, reason)
    for name, verdict, _, rows_extracted, lines_skipped in checks:
        if verdict == ACCEPTED:
            log.info(
                "%s: extracted %d rows, skipped %d lines",
                name,
                rows_extracted,
                lines_skipped,
            )
    return extraction


def _identify_unreadable_file(error: Py4JJavaError, files: CsvFiles) -> dict[str, str]:
    """Return `{file name: root cause}` for the file Spark failed to read, or `{}` if none."""
    cause, path = error.java_exception, None
    while next_cause := cause.getCause():
        if (cause.getMessage() or "").startswith("[FAILED_READ_FILE"):
            path = url_decoded(cause.getMessageParameters()["path"])
        cause = next_cause
    scanned_files = (header.source_file for header in files.headers if not header.error)
    matches = sorted(
        (name for name in scanned_files if path and path.endswith(name)), key=len
    )
    return dict.fromkeys(matches[-1:], cause.toString())


def _filter_readable_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("NOT is_skipped AND NOT has_bad_value").drop(
        "is_skipped", "has_bad_value"
    )


def _exclude_files(df: DataFrame, excluded_files_df: DataFrame) -> DataFrame:
    names_df = excluded_files_df.select(col("source_file").alias("name"))
    return df.join(names_df, df["source_file"] == names_df["name"], "left_anti")
