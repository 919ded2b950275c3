"""Skew-aware window functions (running aggregates, lag and lead) over groups of any size.

A Spark window sends each group to one task, which fails when a single product, session or file
has a large share of all rows. `OrderedGroups` splits such hot groups into contiguous slices, runs
the window within each slice, and combines the results using one summary row per slice. Other groups
are not split. Sampling only picks the slice boundaries: results are exact for any boundaries.

    groups = OrderedGroups.split(facts, ["product_id"], ["event_time", "event_id"])
    groups.with_columns(step=running_count(), old_price=lag_value("price")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.frames import create_local_df, null_safe_join

# Bounds the size of the sample, the boundary list and the broadcast table of slice summaries.
MAX_SLICES = 20_000

# Slices are hash-partitioned, so using several per task balances the load.
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 40

# `condense` merges 2**_MERGE_BITS slices at a time.
_MERGE_BITS = 3


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into the four steps that evaluate it over a sliced group."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_aggregate(
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    combine: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        lambda window: aggregate(value).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        lambda order: aggregate(value),
        lambda summary, window: aggregate(summary).over(window.rowsBetween(start, -1)),
        combine,
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum the non-null values up to and including the current row."""
    return _running_aggregate(
        F.sum, value, lambda local, carry: coalesce(local + carry, local, carry)
    )


def running_count() -> SlicedWindowFunction:
    """Compute the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the maximum non-null value up to and including the current row."""
    return _running_aggregate(F.max, value, greatest)


def running_min(value: Column | str) -> SlicedWindowFunction:
    """Compute the minimum non-null value up to and including the current row."""
    return _running_aggregate(F.min, value, least)


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum the values over the current row's entire group."""
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(*full_frame)),
        lambda order: F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(*full_frame)),
        lambda local, carry: coalesce(carry, local),
    )


def _neighbour(
    column: str,
    shift: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
    wrapped = struct(col(column).alias("value"))
    return SlicedWindowFunction(
        lambda window: shift(wrapped).over(window),
        lambda order: boundary_agg(wrapped, order),
        lambda summary, window: shift(summary).over(window),
        lambda local, carry: coalesce(local, carry)["value"],
    )


def lag_value(column: str) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row of a group."""
    return _neighbour(column, lag, max_by)


def lead_value(column: str) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row of a group."""
    return _neighbour(column, lead, min_by)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, with hot groups split into slices.

    `is_hot` is true for rows in hot groups. Slices are numbered from 0 to `cut_count`.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_hot: Column
    cut_count: int

    @classmethod
    def split(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Detect hot groups and split them into slices. Without keys, all rows form one group.

        The `order` columns sort ascending and must uniquely identify a row within its group. `df`
        is read several times, so write it to scratch first if it is expensive to compute. Pass an
        approximate `row_count` to skip counting it.
        """
        group_hash = _group_hash(keys)
        sort_key = struct(group_hash.alias("_group"), *order)
        sort_keys = df.select(sort_key.alias("point"))
        boundaries = _choose_slice_boundaries(
            sort_keys, sort_keys.count() if row_count is None else row_count
        )
        if not boundaries:
            return cls(df.withColumn("_slice", lit(0)), keys, order, lit(False), 0)

        # A subquery keeps the boundaries out of the plan text and ships them to tasks as one block.
        ddl = f"cuts array<{sort_keys.schema['point'].dataType.simpleString()}>"
        boundary_array = create_local_df(df.sparkSession, [[boundaries]], ddl).scalar()
        is_hot = group_hash.isin(*{boundary["_group"] for boundary in boundaries})
        sliced = _with_slice_id(
            df, when(is_hot, sort_key), boundary_array, len(boundaries)
        )
        return cls(sliced, keys, order, is_hot, len(boundaries))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    @property
    def slice_keys(self) -> list[str]:
        """The columns of `sliced` that uniquely identify a slice."""
        return [*self.keys, "_slice"]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply `func` to filter rows or add columns, preserving the slice boundaries."""
        return replace(self, sliced=func(self.sliced))

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **funcs: SlicedWindowFunction) -> OrderedGroups:
        """Add one new column for each window function."""
        window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: func.within_slice(window) for name, func in funcs.items()}
        )
        carry_cols = {name: f"_carried_{name}" for name in funcs}
        if self.cut_count:
            carry_df = broadcast(self._carries(funcs).withColumnsRenamed(carry_cols))
            df = null_safe_join(df, carry_df, self.slice_keys, "left")
        else:
            df = df.withColumns(dict.fromkeys(carry_cols.values(), lit(None)))
        combined = {
            name: func.combine(col(name), col(carry_cols[name]))
            for name, func in funcs.items()
        }
        return replace(self, sliced=df.withColumns(combined).drop(*carry_cols.values()))

    def condense(
        self, reducer: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        """Apply `reducer(df, keys)` to each group without sending a whole hot group to one task.

        Hot groups are tree-reduced: first per slice, then over ever larger runs of adjacent slices.
        `reducer` must be safe to apply to any contiguous range of a group and preserve the columns.
        """
        if not self.cut_count:
            return reducer(self.sliced, self.slice_keys).drop("_slice")
        hot_df = reducer(self.sliced.where(self.is_hot), self.slice_keys)
        for _ in range(0, self.cut_count.bit_length(), _MERGE_BITS):
            merged = hot_df.withColumn("_slice", shiftright("_slice", _MERGE_BITS))
            hot_df = reducer(merged, self.slice_keys)
        return hot_df.union(
            reducer(self.sliced.where(~self.is_hot), self.slice_keys)
        ).drop("_slice")

    def _carries(self, funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute each hot slice's carry-over from other slices (at most two rows per boundary)."""
        order = struct(*self.order)
        summaries = (
            func.summarize_slice(order).alias(name) for name, func in funcs.items()
        )
        # Partitioning by `_group` avoids Spark's unpartitioned window warning when there are no
        # keys. This window processes only one row per slice.
        window = Window.partitionBy("_group", *self.keys).orderBy("_slice")
        return (
            self.sliced.where(self.is_hot)
            .groupBy(*self.slice_keys)
            .agg(F.max(_group_hash(self.keys)).alias("_group"), *summaries)
            .select(
                *self.slice_keys,
                *(
                    func.across_slices(col(n), window).alias(n)
                    for n, func in funcs.items()
                ),
            )
        )


def add_row_number(
    df: DataFrame, output_col: str, order: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers as `output_col`, globally or within `per` groups."""
    return (
        OrderedGroups.split(df, per, order)
        .with_columns(**{output_col: running_count()})
        .rows
    )


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _slice_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    task_count = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return min(task_count * _SLICES_PER_TASK, MAX_SLICES)


def _choose_slice_boundaries(sort_keys: DataFrame, row_count: int) -> list[Row]:
    """Sample `sort_keys` and return sorted boundaries for the groups larger than one slice."""
    sample_size = _slice_count(sort_keys.sparkSession) * _SAMPLES_PER_SLICE
    sample = sort_keys.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    sorted_sample = sort_array(collect_list("point"))
    selected = F.filter(
        sorted_sample, lambda _, index: (index + 1) % _SAMPLES_PER_SLICE == 0
    )
    boundaries = (
        sample.groupBy("point._group")
        .agg(selected.alias("cuts"))
        .where(size("cuts") > 0)
    )
    return [
        bound
        for _, group_bounds in sorted(boundaries.collect())
        for bound in group_bounds
    ]


def _with_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Column, boundary_count: int
) -> DataFrame:
    """Add `_slice`: the number of sorted `boundaries` at or before `sort_key`, or 0 for a null key.

    Each binary search step is a separate projection, which keeps the search in generated code.
    """
    df = df.withColumns({"_point": sort_key, "_slice": lit(0)})
    slice_id = col("_slice")
    for stride in (2**power for power in reversed(range(boundary_count.bit_length()))):
        should_advance = get(boundaries, slice_id + (stride - 1)) <= col("_point")
        df = df.withColumn(
            "_slice", slice_id + when(should_advance, stride).otherwise(0)
        )
    # Spark traces a join key back through projections, and the traced expression would double in
    # size with every step. Tracing stops at a generator, so the explode acts as a barrier.
    return df.withColumn("_slice", explode(array(slice_id))).drop("_point")
