"""Read CSV files as a DataFrame of lines, resolving each file against its own header.

Spark's CSV source applies one header to all files, maps a declared schema by position, and does
not expose line order. Landed files have different columns, and line order determines which
duplicate of an event comes first. The files are therefore read as text in parallel input splits,
and each line is split into fields during the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    size,
    substring_index,
    when,
)

from shoptrail.functions.csv_fields import parse_header, split_fields
from shoptrail.operators.frames import create_local_df, union_all
from shoptrail.schemas import CSV_LINES
from shoptrail.storage.filesystem import (
    Location,
    input_file_path,
    strip_scheme,
    without_wildcards,
)
from shoptrail.storage.scratch import scratch_path

SUFFIX = ".csv"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_MAX_SPLIT_INDEX = 2 ** (63 - _ROW_BITS) - 1

_MAX_CONCURRENT_HEADER_READS = 16

# Repartition in blocks of 2**_REPARTITION_BITS lines, so that adjacent lines compress together.
_REPARTITION_BITS = 8


class Header(NamedTuple):
    """The column names in a file's first line, or its read error. An empty file has no names."""

    source_file: str
    names: Sequence[str] = ()
    is_blank: bool = True
    error: str | None = None

    @classmethod
    def of(cls, source_file: str, line: str | None) -> Header:
        return (
            cls(source_file)
            if line is None
            else cls(source_file, parse_header(line), not line)
        )


class CsvFiles:
    """A set of CSV files with unique base `names`, sorted in code point order.

    Files are opened lazily, so those filtered out by `only` are never read. Only names and headers
    are collected to the driver: one entry per file, as in any file listing.
    """

    def __init__(
        self,
        names: Iterable[str],
        read_header: Callable[[str], Header],
        read_lines: Callable[[list[str]], DataFrame],
    ):
        self.names = sorted(names)
        self._read_header = read_header
        self._read_lines = read_lines

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Sequence[str]) -> CsvFiles:
        """Create a file set from file paths and directories of CSV files (non-recursive)."""
        files = [file for path in paths for file in _list_files(Location(spark, path))]
        paths_by_name = {file.rsplit("/", 1)[-1]: file for file in files}
        if len(paths_by_name) < len(files):
            raise ValueError(
                "files are told apart by base name, but some of these share one"
            )

        @cache
        def read_header(name: str) -> Header:
            try:
                return Header.of(
                    name, Location(spark, paths_by_name[name]).first_line()
                )
            except OSError as error:
                return Header(name, error=str(error))

        return cls(
            paths_by_name,
            read_header,
            lambda names: read_lines(spark, map(paths_by_name.get, names)),
        )

    @classmethod
    def from_table(cls, lines_df: DataFrame, folder: str) -> CsvFiles:
        """Create a file set from a table of lines, using the CSV files directly under `folder`."""
        path = col("file_path")
        landed_df = lines_df.where(
            path.startswith(f"{folder}/") & path.endswith(SUFFIX)
        )

        # Find each file's minimum `line_seq` first to avoid reading the text of the other lines.
        min_seq_by_path = dict(landed_df.groupBy(path).agg(F.min("line_seq")).collect())
        first_lines_df = landed_df.where(
            col("line_seq").isin(*set(min_seq_by_path.values()))
        )
        headers = {
            name: Header.of(name, line.line_text)
            for line in first_lines_df.collect()
            if line.line_seq == min_seq_by_path[line.file_path]
            and "/" not in (name := line.file_path.removeprefix(f"{folder}/"))
        }

        def read_selected_lines(names: list[str]) -> DataFrame:
            return lines_df.where(path.isin([f"{folder}/{name}" for name in names]))

        return cls(headers, headers.__getitem__, read_selected_lines)

    def only(self, names: Iterable[str]) -> CsvFiles:
        return CsvFiles(names, self._read_header, self._read_lines)

    def with_unreadable(self, errors: Mapping[str, str]) -> CsvFiles:
        """Return a copy with the files in `errors` marked unreadable, so they are not reopened."""

        def read_header(name: str) -> Header:
            return (
                Header(name, error=errors[name])
                if name in errors
                else self._read_header(name)
            )

        return CsvFiles(self.names, read_header, self._read_lines)

    @cached_property
    def headers(self) -> list[Header]:
        with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
            return list(pool.map(self._read_header, self.names))

    @cached_property
    def lines(self) -> DataFrame:
        """One row per line, with `source_file`, `line_seq` and `line_text`. See `read_lines`."""
        lines_df = self._read_lines(
            [header.source_file for header in self.headers if not header.error]
        )
        source_file = base_name(col("file_path")).alias("source_file")
        return lines_df.select(source_file, "line_seq", "line_text")

    def header_table(self) -> DataFrame:
        """Return the headers as a DataFrame with one row per file."""
        ddl = "file_no int, source_file string, names array<string>, is_blank boolean, error string"
        rows = ((file_no, *header) for file_no, header in enumerate(self.headers))
        return create_local_df(self.lines.sparkSession, rows, ddl)

    def split_lines(self, **header_exprs: Column) -> DataFrame:
        """Split each line into `fields`, preserving quotes, and add the header's `width`.

        Header lines are included, because a task cannot tell which of its lines starts a file.
        `header_exprs` defines extra columns, evaluated once per file from the header's `names`.
        """
        headers_df = (
            self.header_table()
            .drop("is_blank", "error")
            .withColumn("width", size("names"))
        )
        headers_df = headers_df.withColumns(header_exprs).drop("names")
        joined_df = _repartition_if_few_splits(self.lines).join(
            headers_df, "source_file"
        )
        return joined_df.withColumn("fields", split_fields(col("line_text")))


def base_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def read_lines(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Read the files in place, with a `line_seq` that orders each file's lines by split, then row.

    The sequence values depend on the input splits, which can change as executors are added or
    removed. A job that needs stable values across multiple passes must materialize its rows first.

    Spark ignores files whose names start with a dot or an underscore, even when passed explicitly.
    Only those files are copied, so that they can be read under another name.
    """
    start = col("_metadata.file_block_start")
    length = col("_metadata.file_block_length")
    is_last_split = start + length >= col("_metadata.file_size")
    split_index = when(is_last_split, _MAX_SPLIT_INDEX).otherwise(
        call_function("div", start, length)
    )
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)

    def scan(paths: Sequence[str], file_path: Column) -> DataFrame:
        df = spark.read.text(list(map(without_wildcards, paths)))
        numbered_df = df.select(
            shiftleft(split_index, _ROW_BITS) + row_index, file_path, "value"
        )
        return numbered_df.toDF(*CSV_LINES.columns)

    scans, visible_files = [], []
    for file in files:
        if (name := file.rsplit("/", 1)[-1]).startswith((".", "_")):
            scratch_copy = Location(spark, f"{scratch_path(spark)}-{name}")
            Location(spark, file).copy_to(scratch_copy)
            scans.append(scan([str(scratch_copy)], lit(strip_scheme(file))))
        else:
            visible_files.append(file)
    if visible_files:
        scans.append(scan(visible_files, input_file_path()))
    return union_all(scans) if scans else create_local_df(spark, [], CSV_LINES.ddl)


def _repartition_if_few_splits(lines_df: DataFrame) -> DataFrame:
    """Repartition if too few input splits would leave most cores idle, as with compressed files.

    Parsing a line is far more expensive than shuffling it.
    """
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    if 2 * lines_df.rdd.getNumPartitions() >= parallelism:
        return lines_df
    return lines_df.repartition(
        parallelism, "source_file", shiftright("line_seq", _REPARTITION_BITS)
    )


def _list_files(location: Location) -> list[str]:
    if not location.exists():
        raise FileNotFoundError(f"{location} does not exist")
    if not location.is_folder():
        return [str(location)]
    files = [
        f"{location}/{name}" for name in location.file_names() if name.endswith(SUFFIX)
    ]
    if not files:
        raise FileNotFoundError(f"{location} holds no {SUFFIX} file")
    return files
