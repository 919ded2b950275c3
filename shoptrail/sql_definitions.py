"""What each query returns, stated a second time as plain SQL for DuckDB.

A query's statement lies in the `sql` folder of its package, under the query's name. The tests
compare the two. Steps that several statements share are kept once and named as
`{{package/step}}`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def get_sql_definition(query: Callable) -> str | None:
    """The statement for one of the functions in a `queries` module, if it has one."""
    match query.__module__.split("."):
        case ["shoptrail", package, _] if (
            file := _sql_file(package, query.__name__)
        ).is_file():
            return _read_expanded_sql(file)
    return None


def _sql_file(package: str, name: str) -> Traversable:
    return files(f"shoptrail.{package}") / "sql" / f"{name}.sql"


def expand_sql_includes(statement: str) -> str:
    """The statement with the text of each shared step that it names."""
    return _SQL_INCLUDE_PATTERN.sub(
        lambda step: _read_expanded_sql(_sql_file(*step.groups())), statement.strip()
    )


def _read_expanded_sql(file: Traversable) -> str:
    return expand_sql_includes(file.read_text(encoding="utf-8"))
