"""Append-only streaming tables, and the event-time intervals that a batch can affect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from shoptrail.functions.clock import bucket_number
from shoptrail.operators.frames import any_of
from shoptrail.schemas import Table
from shoptrail.storage.table_store import TimeSpan

# Stored as epoch seconds, because Parquet row group pruning works on integers but not timestamp_ntz.
FIRST, LAST = "first_second", "last_second"
WEIGHT_COLUMN = "weight"

# Above this limit, intervals are merged across the smallest gaps. This only widens the range read.
_MAX_INTERVALS = 32

# Epoch seconds used for a null timestamp. Sorts before any real timestamp.
_NULL_TIME_SENTINEL = -(2**45)


@dataclass(frozen=True, eq=False)
class Journal(Table):
    """A table whose rows each cover an event-time interval. A copy with weight -1 retracts a row."""

    start: str = ""
    end: str = ""

    @classmethod
    def of(
        cls,
        name: str,
        value_columns: Mapping[str, str],
        start: str,
        end: str = "",
        retracts: bool = False,
    ) -> Journal:
        metadata_columns = (FIRST, LAST, WEIGHT_COLUMN) if retracts else (FIRST, LAST)
        columns = {**value_columns, **dict.fromkeys(metadata_columns, "bigint")}
        return cls(name, columns, start=start, end=end or start)

    @property
    def values(self) -> Table:
        """The schema exposed to readers, without the metadata columns."""
        names = (
            name for name in self.columns if name not in (FIRST, LAST, WEIGHT_COLUMN)
        )
        return Table(self.name, {name: self.columns[name] for name in names})


@dataclass(frozen=True)
class IntervalSet:
    """Sorted, disjoint event-time intervals in epoch seconds, with inclusive bounds."""

    stretches: Sequence[TimeSpan]

    @classmethod
    def of(cls, df: DataFrame, start: Column, end: Column) -> IntervalSet:
        """Build intervals that cover all rows. Collects one interval per start hour to the driver."""
        by_hour = df.groupBy(floor(to_epoch_seconds(start) / 3600))
        hourly_bounds = by_hour.agg(
            F.min(to_epoch_seconds(start)), F.max(to_epoch_seconds(end))
        ).collect()
        intervals: list[TimeSpan] = []
        for _, first, last in sorted(hourly_bounds):
            if intervals and first <= intervals[-1][1] + 1:
                first = intervals[-1][0]
                last = max(last, intervals.pop()[1])
            intervals.append((first, last))

        gap_indices = sorted(
            range(1, len(intervals)),
            key=lambda i: intervals[i - 1][1] - intervals[i][0],
        )
        boundaries = (
            [0, *sorted(gap_indices[: _MAX_INTERVALS - 1]), len(intervals)]
            if intervals
            else []
        )
        return cls(
            [
                (intervals[i][0], intervals[j - 1][1])
                for i, j in zip(boundaries, boundaries[1:])
            ]
        )

    def touches(self, span: TimeSpan) -> bool:
        return any(
            first <= span[1] and span[0] <= last for first, last in self.stretches
        )

    def touches_row(self) -> Column:
        return any_of(
            (col(FIRST) <= last) & (col(LAST) >= first)
            for first, last in self.stretches
        )


def to_epoch_seconds(timestamp: Column) -> Column:
    return coalesce(
        bucket_number(timestamp, timedelta(seconds=1)), lit(_NULL_TIME_SENTINEL)
    )


def apply_retractions(entries: DataFrame) -> DataFrame:
    """Sum the weights of identical entries and drop those with a net weight of zero."""
    if WEIGHT_COLUMN not in entries.columns:
        return entries
    net_weights = entries.groupBy(*entries.drop(WEIGHT_COLUMN).columns).agg(
        F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)
    )
    return net_weights.where(col(WEIGHT_COLUMN) != 0)
