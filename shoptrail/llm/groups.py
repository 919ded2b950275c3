"""Skew-tolerant aggregations, lookups and pairwise tiling within groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.lookups import look_up

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]

# Filters a DataFrame or adds columns to it, based on a per-row value.
LookupTransform = Callable[[DataFrame, Column], DataFrame]


def salt_column(df: DataFrame, *salt_by: Column | str) -> Column:
    """Return a salt with one value per shuffle partition, deterministic across task retries."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*salt_by), lit(n_partitions)).cast("int")


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    aggregates: Mapping[str, AggregateSpec],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy `having`.

    Each aggregate pairs `F.sum`, `F.min` or `F.max` with its input. Groups are salted by `salt_by`,
    so the final aggregation only combines one partial result per salt.
    """
    salted = df.withColumn("_lane", salt_column(df, salt_by))
    partial_totals = salted.groupBy(key, "_lane").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(key)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    group_totals = group_totals if having is None else group_totals.where(having)
    return salted.join(group_totals, [key, "_lane"]).drop("_lane")


def apply_salted_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, transform: LookupTransform
) -> DataFrame:
    """Left join `lookup_df` on `key` and apply `transform` with the matched `value`, or null.

    Hot keys are salted. Columns of `df` may have any name without colliding with the join's.
    """
    partition_id = spark_partition_id().alias("task")
    value_col = f"value_{uuid4().hex}"
    keyed = df.select(key.alias("key"), partition_id, struct("*").alias("row"))
    joined = look_up(keyed, lookup_df, "key", spread="task", how="left")
    return transform(
        joined.select("row.*", col("value").alias(value_col)), col(value_col)
    ).drop(value_col)


def replicate_into_tiles(
    df: DataFrame,
    key: str,
    salt_by: Column | str,
    left_weight: Column,
    right_weight: Column,
) -> DataFrame:
    """Replicate rows into numbered tiles so that every left-right pair in a group shares a tile.

    Each weight is the fraction of a tile's capacity on that side that the row uses, or null if the
    row is not on that side. Weights are decimals, so their sums do not depend on row order. Groups
    with an empty side are dropped.
    """
    with_totals = with_group_totals(
        df,
        key,
        salt_by,
        {"_left": (F.sum, left_weight), "_right": (F.sum, right_weight)},
        having=isnotnull("_left") & isnotnull("_right"),
    )
    n_cols, n_rows = (ceil(side).cast("bigint") for side in ("_left", "_right"))
    salt_hash = xxhash64(salt_by, key)
    column_start = pmod(salt_hash, n_cols) * n_rows
    row_start = pmod(salt_hash, n_rows)
    column_tiles = sequence(column_start, column_start + n_rows - 1)
    row_tiles = sequence(row_start, n_cols * n_rows - 1, n_rows)
    tiles = array_union(
        when(left_weight.isNotNull(), column_tiles).otherwise(array()),
        when(right_weight.isNotNull(), row_tiles).otherwise(array()),
    )
    return with_totals.withColumn("tile", explode(tiles)).drop("_left", "_right")
