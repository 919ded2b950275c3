"""Field splitting and type parsing for the shop's CSV dialect.

Each record is one line. Fields are comma-delimited and never trimmed. A field may be enclosed in
double quotes, with embedded quotes escaped by doubling.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Strings that exporters write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# The accepted format for each type. Spark's casts alone are too permissive.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z",
    "timestamp_ntz": r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?(?: UTC)?\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, keeping quotes. A trailing comma adds an empty one."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its embedded quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def parse_header(line: str) -> list[str]:
    """Parse a header line into unquoted column names."""
    fields = re.findall(_FIELD_PATTERN, f"{line},")
    return [
        f[1:-1].replace('""', '"') if re.fullmatch('".*"', f) else f for f in fields
    ]


def replace_null_markers(text: Column) -> Column:
    """Replace an unquoted field with null if it is one of `NULL_MARKERS`."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_field(text: Column, data_type: str) -> Column:
    """Parse `text` as a string, bigint, double or timestamp_ntz, returning null if invalid."""
    if data_type == "string":
        return text
    value = replace(text, lit(" UTC")) if data_type == "timestamp_ntz" else text
    return when(text.rlike(_TYPE_PATTERNS[data_type]), value.try_cast(data_type))
