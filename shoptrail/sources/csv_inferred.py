"""Extract events from CSV files using schema inference."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources.csv_events import LINE_COLUMNS, ExtractionResult, extract_events
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.sources.csv_inspection import infer_schema
from shoptrail.storage.scratch import Scratch

# Maps each declared event column type to the inferred types that are compatible with it.
_COMPATIBLE_TYPES = {
    "bigint": ["bigint"],
    "double": ["bigint", "double"],
    "timestamp_ntz": ["timestamp"],
}


def extract_inferred(files: CsvFiles, scratch: Scratch) -> ExtractionResult:
    """Like `extract_events`, but include every column of the valid files and infer its type.

    Each column gets the narrowest type that fits its values across those files; timestamps have no
    time zone. Event columns are then widened to their declared types, with strings keeping their
    original text. Extra columns whose names collide (case-insensitively) get underscores appended.
    """
    column_types = {
        name: _common_type(dtypes)
        for name, dtypes in sorted(
            _get_types_by_column(scratch.keep(infer_schema(files))).collect()
        )
    }
    extra_names = [name for name in column_types if name not in EVENT_COLUMNS]
    aliases = _make_unique_names(extra_names, [*LINE_COLUMNS, *EVENT_COLUMNS])
    return extract_events(
        files, scratch, {a: (n, column_types[n]) for a, n in zip(aliases, extra_names)}
    )


def _get_types_by_column(schemas_df: DataFrame) -> DataFrame:
    """Collect each column's inferred types across files whose event columns are all compatible.

    A column that is entirely null in a file contributes no type for that file.
    """
    name = col("column_name")
    dtype = when(col("values") > 0, col("inferred_type"))
    is_valid_event_column = lit(False)
    for column, declared in EVENT_COLUMNS.items():
        is_compatible = (
            dtype.isNull() | dtype.isin(_COMPATIBLE_TYPES[declared])
            if declared in _COMPATIBLE_TYPES
            else True
        )
        is_valid_event_column |= (name == column) & is_compatible
    valid_counts_df = (
        schemas_df.where(is_valid_event_column).groupBy("source_file").count()
    )
    return (
        schemas_df.join(
            valid_counts_df.where(col("count") >= len(EVENT_COLUMNS)),
            "source_file",
            "left_semi",
        )
        .groupBy(name)
        .agg(collect_set(dtype))
    )


def _common_type(dtypes: Collection[str]) -> str:
    candidates = (
        name
        for name, compatible in _COMPATIBLE_TYPES.items()
        if dtypes and set(dtypes) <= set(compatible)
    )
    return next(candidates, "string")


def _make_unique_names(names: Iterable[str], used_names: Iterable[str]) -> list[str]:
    used_names, unique_names = {"", *(name.lower() for name in used_names)}, []
    for name in (name.replace("`", "'") for name in names):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
