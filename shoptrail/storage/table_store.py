"""Parquet tables with atomic multi-table commits.

Spark commits one folder at a time, but a load updates five tables. Jobs therefore use
write-audit-publish: rows are staged in new folders invisible to readers, then a single small
manifest records the folders that make up each table. Published folders are immutable and retained
after being replaced, so running queries see a consistent snapshot. A store supports only one
writer at a time.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.operators.frames import create_local_df
from shoptrail.schemas import Table
from shoptrail.session import NO_SUCCESS_MARKER_OPTIONS, writing
from shoptrail.storage.filesystem import (
    Location,
    ManagedFolder,
    input_file_path,
    strip_scheme,
    without_wildcards,
)

PartitionLabel = tuple[int | None, ...]
TimeSpan = tuple[int, ...]

# Manifests store a delta against the last full manifest until more than this many parts differ.
_CHANGES_PER_FULL_MANIFEST = 200


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has published since this one opened the store."""


class Part(NamedTuple):
    """One Parquet folder of a table. Its label holds the partition values, such as a month.

    Streaming jobs also record the event-time range of its rows in `span`.
    """

    table: str
    path: str
    label: PartitionLabel = ()
    span: TimeSpan = ()


@dataclass(frozen=True)
class Change:
    """An atomic change set: parts to add and drop, schemas to declare and progress marks to set."""

    add: tuple[Part, ...] = ()
    drop: tuple[Part, ...] = ()
    schemas: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    marks: Mapping[str, int | None] = field(default_factory=dict)

    def __add__(self, other: Change) -> Change:
        return Change(
            self.add + other.add,
            self.drop + other.drop,
            {**self.schemas, **other.schemas},
            {**self.marks, **other.marks},
        )

    def only(self, partition_value: int) -> Change:
        """Return a copy restricted to the parts whose label starts with `partition_value`."""
        return replace(
            self,
            add=tuple(
                part for part in self.add if part.label[:1] == (partition_value,)
            ),
            drop=tuple(
                part for part in self.drop if part.label[:1] == (partition_value,)
            ),
        )


class TableStore:
    """A snapshot of the tables under a root folder, taken on open and advanced by `publish`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.schemas: dict[str, Mapping[str, str]] = {}
        self.marks: dict[str, int | None] = {}
        self._parts: list[Part] = []
        self._unpublished: list[ManagedFolder] = []
        self._written: dict[Part, ManagedFolder] = {}
        self._manifests = self.root / "_manifests"
        self._full_version, self._full_parts = 0, set()
        self.version = self._newest_version()
        if self.version:
            manifest = self._read_manifest(self.version)
            self.schemas = manifest["schemas"]
            self.marks = manifest["marks"]
            self._full_version = manifest.get("since") or self.version
            self._parts = self._listed(manifest["parts"])
            self._full_parts = set(self._parts)
            if self._full_version < self.version:
                base_parts = self._listed(
                    self._read_manifest(self._full_version)["parts"]
                )
                dropped = set(self._listed(manifest["dropped"]))
                self._full_parts = set(base_parts)
                self._parts = [
                    part for part in base_parts if part not in dropped
                ] + self._parts

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open a store, raising if it is missing so a wrong path is not read as an empty store."""
        store = cls(spark, root)
        if not store.version:
            raise FileNotFoundError(f"{root} holds no tables")
        return store

    @property
    def tables(self) -> list[Table]:
        """The stored tables, with their names and columns."""
        return [Table(name, columns) for name, columns in self.schemas.items()]

    def create_missing(self, tables: Iterable[Table]) -> None:
        """Create any missing `tables` as empty tables, leaving existing ones unchanged."""
        missing = {t.name: t.columns for t in tables if t.name not in self.schemas}
        if missing:
            self.publish(Change(schemas=missing))

    def parts(
        self, table: Table, labels: Collection[PartitionLabel] | None = None
    ) -> tuple[Part, ...]:
        """Return the table's published parts, optionally filtered by partition label."""
        return tuple(
            part
            for part in self._parts
            if part.table == table.name and (labels is None or part.label in labels)
        )

    def read(
        self, table: Table, labels: Collection[PartitionLabel] | None = None
    ) -> DataFrame:
        """Read the table's published rows, optionally filtered by partition label."""
        return self.read_parts(table, self.parts(table, labels))

    def read_parts(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        """Read the table's rows from `parts`, whether or not they are published."""
        paths = [
            without_wildcards(part.path) for part in parts if part.table == table.name
        ]
        if not paths:
            return create_local_df(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def count_by_part(
        self,
        table: Table,
        parts: Collection[Part],
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> dict[Part, int]:
        """Count the rows in each part in a single scan, optionally applying `row_filter` first."""
        counts = dict.fromkeys(parts, 0)
        parts_by_path = {strip_scheme(p.path): p for p in parts}
        if parts:
            rows = self.read_parts(table, parts).withColumn("_file", input_file_path())
            for file, count in row_filter(rows).groupBy("_file").count().collect():
                counts[
                    parts_by_path.get(file) or parts_by_path[file.rpartition("/")[0]]
                ] += count
        return counts

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        by: Mapping[str, Column] | None = None,
        sort: Collection[str] = (),
    ) -> Change:
        """Write rows for `table` without publishing them, and return the change that adds them.

        `by` maps partition column names to integer expressions. Each combination of values is
        written as a separate part, labelled with those values. Sorting files by the `sort` columns
        lets predicate pushdown skip row groups.
        """
        by = dict(by or {})
        folder = ManagedFolder(self.spark, f"{self.root}/{table.name}")
        self._unpublished.append(folder)
        output_df = table.conform(rows.withColumns(by), keep=by)
        if sort:
            output_df = output_df.sortWithinPartitions(*by, *sort)
        with writing(self.spark):
            output_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                *by
            ).parquet(str(folder))

        parts = [Part(table.name, str(folder))]
        if by:
            parts = [
                Part(
                    table.name,
                    f"{folder}/{path}",
                    tuple(map(int, re.findall(r"=(-?\d+)", path))),
                )
                for path in folder.matches("/".join(f"{name}=*" for name in by))
            ]
        self._written.update(dict.fromkeys(parts, folder))
        return Change(add=tuple(parts), schemas={table.name: table.columns})

    def stage_replacement(
        self, table: Table, rows: DataFrame, by: Mapping[str, Column] | None = None
    ) -> Change:
        """Like `stage`, but the change also drops all of the table's current parts."""
        return self.stage(table, rows, by) + Change(drop=self.parts(table))

    def replace(
        self, table: Table, rows: DataFrame, by: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Create or replace a table and return its published rows."""
        self.publish(self.stage_replacement(table, rows, by))
        return self.read(table)

    def publish(self, change: Change) -> None:
        """Commit `change` atomically, making it visible to readers that open the store later."""
        # A failed manifest write may still have committed, so exclude its folders from cleanup.
        self._unpublished = [
            folder
            for folder in self._unpublished
            if not any(part.path.startswith(str(folder)) for part in change.add)
        ]
        dropped = set(change.drop)
        parts = [part for part in self._parts if part not in dropped] + list(change.add)
        schemas = {**self.schemas, **change.schemas}
        marks = {**self.marks, **change.marks}
        added = [part for part in parts if part not in self._full_parts]
        removed = self._full_parts.difference(parts)
        is_full = (
            not self.version or len(added) + len(removed) > _CHANGES_PER_FULL_MANIFEST
        )
        listing = {"parts": self._entries(parts if is_full else added)}
        if not is_full:
            listing |= {"since": self._full_version, "dropped": self._entries(removed)}
        try:
            self._manifest(self.version + 1).create_text(
                json.dumps({"schemas": schemas, "marks": marks, **listing})
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} was changed by another writer"
            ) from error
        self.version += 1
        self.schemas, self.marks, self._parts = schemas, marks, parts
        if is_full:
            self._full_version, self._full_parts = self.version, set(parts)

    def discard_unpublished(self) -> None:
        """Delete the folders that this instance staged but never attempted to publish."""
        while self._unpublished:
            self._unpublished.pop().delete()

    def discard_replaced(self, parts: Iterable[Part]) -> None:
        """Delete any of `parts` that this instance wrote and that no table still references."""
        for part in self._written.keys() & set(parts).difference(self._parts):
            self._written.pop(part).delete_within(part.path)

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"

    def _read_manifest(self, version: int) -> dict:
        return json.loads(self._manifest(version).read_text())

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing."""
        upper = 1
        while self._manifest(upper).exists():
            upper *= 2
        versions = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            versions, True, key=lambda v: not self._manifest(v).exists()
        )

    def _entries(self, parts: Iterable[Part]) -> list[Part]:
        return [part._replace(path=self._relative(part.path)) for part in parts]

    def _listed(self, entries: Iterable[list]) -> list[Part]:
        return [
            Part(table, self._absolute(path), *map(tuple, label_and_span))
            for table, path, *label_and_span in entries
        ]

    def _relative(self, path: str) -> str:
        """Make a path under the root relative, so that the store can be copied or moved."""
        root_prefix = f"{self.root}/"
        return (
            f"./{path.removeprefix(root_prefix)}"
            if path.startswith(root_prefix)
            else path
        )

    def _absolute(self, path: str) -> str:
        return (
            f"{self.root}/{path.removeprefix('./')}" if path.startswith("./") else path
        )
