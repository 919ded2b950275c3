"""Table storage for a single streaming job.

Events can arrive weeks late and must still be processed, so no job here sets a watermark. State
that grows with event volume is stored in these tables instead of executor memory. They are
journals: a batch reads only the event-time intervals it can affect, and appends only its changes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import timedelta
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.frames import null_safe_join
from shoptrail.schemas import Table
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change, PartitionLabel, Part, TableStore
from shoptrail.streaming.journals import (
    FIRST,
    LAST,
    WEIGHT_COLUMN,
    Journal,
    IntervalSet,
    apply_retractions,
    to_epoch_seconds,
)


class StreamStore(TableStore):
    """A table store that commits each micro-batch exactly once.

    Each batch is partitioned by event-time period, so a few late rows do not widen the time range
    of the other partitions. `period_days` is fixed by the first batch. When a running job replaces
    a partition it wrote, the old directory is kept for `retention` so that readers can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_days: int = 7,
        retention: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, root)
        self.period_days = self.marks.get("period_days", period_days)
        self._retention = retention
        self._expiring: deque[tuple[float, Collection[Part]]] = deque()

    def writer(
        self, stream: DataFrame, stage_batch: Callable[[DataFrame, Scratch], Change]
    ) -> DataStreamWriter:
        """Create a writer that commits `stage_batch`'s result for each batch of new or updated rows.

        The batch ID is committed with the data. When Spark replays the last batch after a crash,
        the ID shows whether it was already committed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.marks.get("batch_id", -1):
                # A stateful query still has to run the batch, to bring its state up to date.
                batch_df.write.format("noop").mode("append").save()
                return
            progress = Change(
                marks={"batch_id": batch_id, "period_days": self.period_days}
            )
            try:
                with Scratch(self.spark) as scratch:
                    change = stage_batch(batch_df, scratch)
                self.publish(change + progress)
            finally:
                self.discard_unpublished()
            self._expire(change.drop)

        return (
            create_checkpointed_writer(stream, self)
            .outputMode("update")
            .foreachBatch(process_batch)
        )

    def read(
        self, table: Table, labels: Collection[PartitionLabel] | None = None
    ) -> DataFrame:
        """Read a table, excluding retracted rows if it is a journal."""
        df = super().read(table, labels)
        return (
            table.values.conform(apply_retractions(df))
            if isinstance(table, Journal)
            else df
        )

    def read_near(
        self, journal: Journal, intervals: IntervalSet, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the journal's current rows that overlap `intervals`, optionally filtered to `keys`."""
        if self.schemas.get(journal.name, journal.columns) != journal.columns:
            raise ValueError(f"{self.root} holds {journal.name} in another layout")
        parts = (part for part in self.parts(journal) if intervals.touches(part.span))
        df = self.read_parts(journal, parts).where(intervals.touches_row())
        if keys is not None:
            df = null_safe_join(df, keys.distinct(), keys.columns, "left_semi")
        return journal.values.conform(apply_retractions(df))

    def stage_entries(
        self, journal: Journal, df: DataFrame, replacing: DataFrame | None = None
    ) -> Change:
        """Stage `df` as journal entries and retract `replacing`. Unchanged rows are not rewritten."""
        entries = journal.values.conform(df).withColumn(WEIGHT_COLUMN, lit(1))
        if replacing is not None:
            entries = apply_retractions(
                entries.union(replacing.withColumn(WEIGHT_COLUMN, lit(-1)))
            )
        first_period, last_period = (
            floor(col(bound) / (86_400 * self.period_days)) for bound in (FIRST, LAST)
        )
        # Rows that span multiple periods, such as a crawler's visit, go into separate partitions.
        partition_exprs = {
            "period": first_period,
            "overhang": last_period - first_period,
        }
        entries = entries.withColumns(
            {
                FIRST: to_epoch_seconds(col(journal.start)),
                LAST: to_epoch_seconds(col(journal.end)),
            }
        ).withColumns(partition_exprs)
        # Rebalance to keep the file count per period low and to split large periods across tasks.
        staged = self.stage(
            journal,
            entries.hint("rebalance", *partition_exprs),
            partition_exprs,
            sort=[FIRST],
        )

        by_partition = self.read_parts(journal, staged.add).groupBy(
            *partition_exprs.values()
        )
        spans = {
            row[:2]: row[2:]
            for row in by_partition.agg(F.min(FIRST), F.max(LAST)).collect()
        }
        return replace(
            staged, add=tuple(p._replace(span=spans[p.label]) for p in staged.add)
        )

    def stage_upsert(self, table: Table, updates: DataFrame, keys: DataFrame) -> Change:
        """Stage a rewrite of a summary table, replacing the rows that match `keys` with `updates`."""
        unchanged = null_safe_join(self.read(table), keys, keys.columns, "left_anti")
        return self.stage_replacement(
            table, unchanged.unionByName(updates).hint("rebalance")
        )

    def stage_increments(
        self, table: Table, increments: DataFrame, key_columns: Sequence[str]
    ) -> Change:
        """Stage a rewrite of a summary table, adding `increments` to all non-key columns."""
        sums = (
            F.sum(name).alias(name) for name in table.columns if name not in key_columns
        )
        totals = (
            self.read(table)
            .union(table.conform(increments))
            .groupBy(*key_columns)
            .agg(*sums)
        )
        return self.stage_replacement(table, totals)

    def _expire(self, replaced_parts: Collection[Part]) -> None:
        self._expiring.append(
            (monotonic() + self._retention.total_seconds(), replaced_parts)
        )
        while self._expiring and self._expiring[0][0] <= monotonic():
            self.discard_replaced(self._expiring.popleft()[1])


def create_checkpointed_writer(
    stream: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under the store's root directory."""
    return stream.writeStream.option("checkpointLocation", f"{store.root}/_checkpoint")
