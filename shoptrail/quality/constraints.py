"""Validation of the constraints declared in `shoptrail.schemas`, which Parquet cannot enforce."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import epoch_micros
from shoptrail.functions.money import sum_where
from shoptrail.operators.frames import any_of, union_all
from shoptrail.operators.lookups import look_up
from shoptrail.schemas import Table, TableFrames

_KEY_ROLES = ("added", "held", "referring")


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a constraint."""


@dataclass
class AuditResult:
    """One run's new row counts by table name, and its constraint violation messages."""

    rows: Counter[str] = field(default_factory=Counter)
    complaints: list[str] = field(default_factory=list)

    @property
    def error(self) -> str:
        return "; ".join(self.complaints)


def build_violation_conditions(
    table: Table, df: DataFrame
) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) to its violation condition. Nulls violate only `not_null`.

    Rules on columns missing from `df` are skipped, so a subset of columns can be validated.
    """
    conditions = {(name, "not_null"): isnull(name) for name in table.not_null}
    for name, values in table.allowed_values.items():
        conditions[name, "allowed_values"] = isnotnull(name) & ~col(name).isin(*values)
    for name in table.non_negative:
        conditions[name, "non_negative"] = isnotnull(name) & (col(name) < 0)
    return {
        (name, rule): cond
        for (name, rule), cond in conditions.items()
        if name in df.columns
    }


def violates_row_rule(table: Table, df: DataFrame) -> Column:
    return any_of(build_violation_conditions(table, df).values())


def count_row_violations(tables: TableFrames) -> DataFrame:
    """Count violations of each not-null and value constraint, scanning each table once."""

    def count_for_table(table: Table, df: DataFrame) -> DataFrame:
        violation_structs = [
            _build_violation_struct(table, name, rule, count_if(cond))
            for (name, rule), cond in build_violation_conditions(table, df).items()
        ]
        return _aggregate_and_unpivot(df, violation_structs)

    return union_all(count_for_table(table, df) for table, df in tables.items())


def count_key_collisions(tables: TableFrames) -> DataFrame:
    """Count null keys, duplicated keys and surplus rows for each unique column."""

    def count_for_column(table: Table, df: DataFrame, name: str) -> DataFrame:
        row_count = col("count")
        is_duplicate = isnotnull(name) & (row_count > 1)
        value_counts = df.groupBy(name).count()
        return value_counts.select(
            lit(table.name).alias("table_name"),
            lit(name).alias("key_column"),
            zeroifnull(F.sum(row_count)).alias("total_rows"),
            sum_where(row_count, isnull(name)).alias("null_keys"),
            count_if(is_duplicate).alias("repeated_keys"),
            sum_where(row_count - 1, is_duplicate).alias("surplus_rows"),
        )

    return union_all(
        count_for_column(table, df, name)
        for table, df in tables.items()
        for name in table.unique
    )


def find_missing_foreign_keys(tables: TableFrames, parents: TableFrames) -> DataFrame:
    """Return foreign key values in `tables` missing from `parents`, with their orphan row counts.

    Rows are aggregated by key before the join to avoid skew from popular products.
    """

    def find_orphans(table: Table, df: DataFrame, name: str) -> DataFrame:
        key_counts = df.where(isnotnull(name)).groupBy(name).count()
        return key_counts.join(
            parents[table.parents[name]].select(name), name, "left_anti"
        ).select(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            col(name).alias("missing_key"),
            col("count").alias("orphan_rows"),
        )

    return union_all(
        find_orphans(table, df, name)
        for table, df in tables.items()
        for name in table.parents
    )


def violating_rows(tables: TableFrames) -> DataFrame:
    """Count total rows and rows violating any constraint, per table of a complete star schema."""

    def count_for_table(table: Table, df: DataFrame) -> DataFrame:
        valid_df = df.where(~violates_row_rule(table, df))
        for name, parent in table.parents.items():
            valid_df = look_up(
                valid_df, tables[parent].select(name), name, table.key, "left_semi"
            )
        for name in table.unique:
            duplicate_keys = df.groupBy(name).count().where(col("count") > 1)
            valid_df = valid_df.join(duplicate_keys, name, "left_anti")
        table_name = lit(table.name).alias("table_name")
        total_df = df.select(
            table_name, F.count("*").alias("rows"), lit(0).alias("sound")
        )
        return total_df.union(valid_df.select(table_name, lit(0), F.count("*")))

    return (
        union_all(count_for_table(table, df) for table, df in tables.items())
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("candidate_rows"),
            (F.sum("rows") - F.sum("sound")).alias("violating_rows"),
        )
    )


def count_all_violations(
    new: TableFrames, stored: TableFrames | None = None
) -> DataFrame:
    """Count the `new` rows that would violate each constraint if appended to `stored`.

    Only new rows are validated, so existing violations do not block later loads.
    """
    return count_row_violations(new).unionByName(
        _count_key_violations(new, stored or {})
    )


def require_valid(new: TableFrames, stored: TableFrames | None = None) -> None:
    """Raise `ConstraintError` if `count_all_violations` reports any violations."""
    if (
        violations := count_all_violations(new, stored)
        .where(col("violations") > 0)
        .collect()
    ):
        raise ConstraintError("; ".join(map(_format_violation, sorted(violations))))


def audit_runs(new: TableFrames, stored: TableFrames) -> dict[int, AuditResult]:
    """Count and validate the `new` rows of each `run_id` in a single query.

    Row-level violations come from a file's data and are attributed to its run. Keys are assigned
    by the load itself, so key violations cannot be attributed to a file and raise
    `ConstraintError`.
    """

    def select_violation_mask(table: Table, df: DataFrame) -> DataFrame:
        conditions = build_violation_conditions(table, df).values()
        mask = sum(
            when(cond, 1 << bit).otherwise(0) for bit, cond in enumerate(conditions)
        )
        return df.select(
            lit(table.name).alias("table_name"), "run_id", mask.alias("mask")
        )

    by_run = union_all(select_violation_mask(*item) for item in new.items()).groupBy(
        "table_name", "run_id", "mask"
    )
    key_violations_df = _count_key_violations(new, stored).where(col("violations") > 0)
    results = union_all([key_violations_df, by_run.count()], pad=True).collect()
    if key_violations := [row for row in results if row.violations]:
        raise ConstraintError("; ".join(sorted(map(_format_violation, key_violations))))

    audits = defaultdict(AuditResult)
    violations = Counter()
    tables = {table.name: table for table in new}
    for row in results:
        audits[row.run_id].rows[row.table_name] += row["count"]
        conditions = (
            build_violation_conditions(table := tables[row.table_name], new[table])
            if row.mask
            else ()
        )
        for bit, (name, rule) in enumerate(conditions):
            violations[row.run_id, table.name, name, rule] += row["count"] * (
                row.mask >> bit & 1
            )
    for (run_id, *rule), count in sorted((+violations).items()):
        audits[run_id].complaints.append(_format_violation((*rule, count)))
    return dict(audits)


def _format_violation(finding: Row | tuple) -> str:
    table_name, column_name, rule, violations, *_ = finding
    return f"{table_name}.{column_name}: {violations} rows break {rule}"


def _count_key_violations(new: TableFrames, stored: TableFrames) -> DataFrame:
    """Count all unique and foreign key violations with a single shuffle.

    Each table is scanned once, tagging its key values as new (`added`), already stored (`held`)
    or foreign key references (`referring`).
    """
    keys = [(table, name) for table in {**stored, **new} for name in table.unique]
    children = {
        (parent, name): table for table in new for name, parent in table.parents.items()
    }

    def tag_key(table: Table, name: str, role: str) -> Column:
        is_timestamp = table.columns[name] == "timestamp_ntz"
        value = epoch_micros(col(name)) if is_timestamp else col(name)
        struct_sql = f"named_struct('key', {keys.index((table, name))}, 'role', {_KEY_ROLES.index(role)})"
        return expr(struct_sql).withField("value", value)

    def unpivot_keys(table: Table, df: DataFrame, role: str) -> DataFrame:
        structs = [tag_key(table, name, role) for name in table.unique]
        if role == "added":
            structs += [
                tag_key(*key, "referring") for key in keys if children.get(key) is table
            ]
        return df.select(inline(array(*structs)))

    inputs = ((new, "added"), (stored, "held"))
    value_counts = (
        union_all(
            unpivot_keys(*item, role)
            for tables, role in inputs
            for item in tables.items()
        )
        .where("value IS NOT NULL")
        .groupBy("value", "key")
        .agg(
            *(
                expr(f"count_if(role = {n}) AS {role}")
                for n, role in enumerate(_KEY_ROLES)
            )
        )
    )

    def sum_for_key(count_sql: str, key: tuple[Table, str]) -> Column:
        return expr(
            f"zeroifnull(sum({count_sql}) FILTER (WHERE key = {keys.index(key)}))"
        )

    violation_structs = []
    for key in keys:
        duplicates = sum_for_key("IF(held > 0, added, greatest(added - 1, 0))", key)
        violation_structs.append(_build_violation_struct(*key, "unique", duplicates))
        if key in children:
            orphans = sum_for_key("IF(added + held = 0, referring, 0)", key)
            violation_structs.append(
                _build_violation_struct(children[key], key[1], "foreign_key", orphans)
            )
    return _aggregate_and_unpivot(value_counts, violation_structs)


def _build_violation_struct(
    table: Table, name: str, rule: str, violations: Column
) -> Column:
    struct_sql = f"named_struct('table_name', '{table.name}', 'column_name', '{name}', 'rule', '{rule}')"
    return expr(struct_sql).withField("violations", violations)


def _aggregate_and_unpivot(df: DataFrame, violation_structs: list[Column]) -> DataFrame:
    """Evaluate `violation_structs` in a single aggregation and return one row per struct."""
    return df.agg(array(*violation_structs).alias("findings")).select(
        inline("findings")
    )
