"""Storage for the star schema and its load log."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, input_file_name, regexp_extract

from shoptrail import schemas
from shoptrail.operators.frames import create_local_df
from shoptrail.schemas import FACT_EVENTS, Table
from shoptrail.storage.filesystem import Location
from shoptrail.storage.table_store import Change, Part, TableStore

# Progress mark keys: the highest stored event id, and the run that last rebuilt the star schema.
LAST_EVENT_ID = "last_event_id"
REBUILT_BY_RUN = "rebuilt_by_run"

# Placeholder run id in the label of a part compacted from the facts of multiple runs.
MULTI_RUN_LABEL = None

# Most reports filter facts on these columns, so each file is sorted by them.
_FACT_SORT_COLUMNS = ("event_type", "date_key")


class StarReader(ABC):
    """Storage-independent accessors for the five warehouse tables."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame: ...

    @property
    def facts(self) -> DataFrame:
        return self.read(schemas.FACT_EVENTS)

    @property
    def products(self) -> DataFrame:
        return self.read(schemas.DIM_PRODUCT)

    @property
    def categories(self) -> DataFrame:
        return self.read(schemas.DIM_CATEGORY)

    @property
    def dates(self) -> DataFrame:
        return self.read(schemas.DIM_DATE)

    @property
    def load_log(self) -> DataFrame:
        return self.read(schemas.LOAD_LOG)


class Warehouse(TableStore, StarReader):
    """A table store in which each load run writes its own parts, labelled with its run id.

    Facts are additionally partitioned and labelled by month (YYYYMM).
    """

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, paths: Mapping[Table, str]
    ) -> Warehouse:
        """Create a warehouse by importing unpartitioned Parquet tables in place."""
        parts = [
            Part(table.name, str(Location(spark, path)))
            for table, path in paths.items()
        ]
        return cls._starting_with(spark, root, Change(add=tuple(parts)))

    def clone(self, root: str) -> Warehouse:
        """Create a shallow clone that shares data files. Later changes to either are isolated."""
        snapshot = Change(
            add=tuple(self._parts), schemas=self.schemas, marks=self.marks
        )
        return self._starting_with(self.spark, root, snapshot)

    @classmethod
    def _starting_with(
        cls, spark: SparkSession, root: str, initial_change: Change
    ) -> Warehouse:
        warehouse = cls(spark, root)
        if warehouse.version:
            raise FileExistsError(f"{root} already holds tables")
        table_schemas = {
            table.name: table.columns for table in schemas.WAREHOUSE_TABLES
        }
        warehouse.publish(Change(schemas=table_schemas) + initial_change)
        return warehouse

    def create_tables(self) -> None:
        """Create any missing warehouse tables. Idempotent."""
        self.create_missing(schemas.WAREHOUSE_TABLES)

    def reopen(self) -> Warehouse:
        """Return a new instance of this warehouse at the latest published version."""
        return Warehouse(self.spark, str(self.root))

    def facts_of_month(self, year: int, month: int) -> DataFrame:
        """Read the facts whose `date_key` is in the given month, pruning other months' partitions.

        Imported facts are always scanned until `split_facts_by_month` has partitioned them.
        """
        month_key = 100 * year + month
        parts = (
            part
            for part in self.parts(FACT_EVENTS)
            if part.label[1:] in ((), (month_key,))
        )
        in_month = col("date_key").between(
            10_000 * month_key, 10_000 * month_key + 9_999
        )
        return self.read_parts(FACT_EVENTS, parts).where(in_month)

    def split_facts_by_month(self) -> None:
        """Partition imported facts by run and month, as regular loads do. Idempotent."""
        if parts := tuple(
            part for part in self.parts(FACT_EVENTS) if not part.label[1:]
        ):
            self.publish(self.stage_rewrite(FACT_EVENTS, parts, lambda facts: facts))

    def last_run_id(self) -> int:
        """Return the highest run id in the load log, or 0 if it is empty."""
        return _get_max_value(self.load_log, "run_id")

    def last_event_id(self) -> int:
        """Return the highest event id, or 0. Each load records it so the next can skip a scan."""
        if self.marks.get(LAST_EVENT_ID) is None:
            self.marks[LAST_EVENT_ID] = _get_max_value(self.facts, "event_id")
        return self.marks[LAST_EVENT_ID]

    def publish(self, change: Change) -> None:
        """Commit `change`. Modifying facts invalidates `LAST_EVENT_ID` unless `change` sets it."""
        if any(part.table == FACT_EVENTS.name for part in change.add + change.drop):
            change = Change(marks={LAST_EVENT_ID: None}) + change
        super().publish(change)

    def stage_by_run(self, table: Table, df: DataFrame) -> Change:
        """Stage `df` partitioned by `run_id`. Facts are also partitioned by month."""
        partition_by = {"run": col("run_id")}
        if table is not FACT_EVENTS:
            return self.stage(table, df, partition_by)
        partition_by["month"] = expr("coalesce(date_key DIV 10000, 0)")
        return self.stage(table, df, partition_by, sort=_FACT_SORT_COLUMNS)

    def read_by_run(self, table: Table, parts: Collection[Part]) -> DataFrame:
        """Read the table's rows from `parts`, each with the `run_id` that wrote it, if known."""
        df = self.read_parts(table, parts)
        if "run_id" in table.columns:
            return df
        run_partition = regexp_extract(input_file_name(), r"/run=(-?\d+)/[^/]*$", 1)
        return df.withColumn("run_id", run_partition.try_cast("bigint"))

    def stage_run_rewrite(
        self,
        table: Table,
        run_ids: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Change:
        """Stage a rewrite of only the fact or log parts that contain the given runs."""
        parts = self._own_parts(table, run_ids) + self._shared_parts(table, run_ids)
        return self.stage_rewrite(table, parts, transform)

    def stage_run_removal(self, table: Table, run_ids: Collection[int]) -> Change:
        """Stage the removal of the given runs' fact or log rows.

        Single-run parts are simply dropped. Imported or compacted parts contain multiple runs and
        must be rewritten. The rewrite partitions them by run, so it is needed only once.
        """
        shared = self._shared_parts(table, run_ids)
        rewrite = self.stage_rewrite(
            table, shared, partial(self._of_runs, run_ids, "left_anti")
        )
        return rewrite + Change(drop=self._own_parts(table, run_ids))

    def stage_rewrite(
        self,
        table: Table,
        parts: tuple[Part, ...],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Change:
        """Apply `transform` to the given fact or log parts and stage the result to replace them."""
        if not parts:
            return Change()
        return self.stage_by_run(
            table, transform(self.read_parts(table, parts))
        ) + Change(drop=parts)

    def _own_parts(self, table: Table, run_ids: Collection[int]) -> tuple[Part, ...]:
        labels = {(run_id,) for run_id in run_ids}
        return tuple(part for part in self.parts(table) if part.label[:1] in labels)

    def _shared_parts(self, table: Table, run_ids: Collection[int]) -> tuple[Part, ...]:
        shared = [
            p
            for p in self.parts(table)
            if run_ids and p.label[:1] in ((), (MULTI_RUN_LABEL,))
        ]
        counts = self.count_by_part(
            table, shared, partial(self._of_runs, run_ids, "left_semi")
        )
        return tuple(part for part, row_count in counts.items() if row_count)

    def _of_runs(
        self, run_ids: Collection[int], join_type: str, df: DataFrame
    ) -> DataFrame:
        if join_type == "left_semi":
            df = df.where(col("run_id").between(min(run_ids), max(run_ids)))
        return df.join(
            create_local_df(self.spark, zip(run_ids), "run_id bigint"),
            "run_id",
            join_type,
        )


def _get_max_value(df: DataFrame, column: str) -> int:
    return next((row[0] for row in df.select(column).orderBy(desc(column)).take(1)), 0)
