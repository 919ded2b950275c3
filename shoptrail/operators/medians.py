"""Exact medians, and median ratios between two phases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from shoptrail.functions.money import ratio
from shoptrail.operators.ordered import OrderedGroups, group_sum, running_sum
from shoptrail.storage.scratch import materialize


def compute_upper_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Compute each group's median, taking the higher of two middle values. Nulls are ignored.

    Spark's exact percentiles hold a group's values in one task. This counts each distinct value
    instead, and finds the first whose cumulative count exceeds half of the total. Each row counts
    `weight` times.
    """
    count = F.sum(lit(1) if weight is None else weight).alias("count")
    value_counts = materialize(
        df.dropna(subset=value_col).groupBy(*keys, value_col).agg(count)
    )
    ranked = OrderedGroups.split(value_counts, keys, [value_col]).with_columns(
        _up_to=running_sum("count"), _all=group_sum("count")
    )
    cumulative = col("_up_to")
    half = shiftright("_all", 1)
    return ranked.rows.where(
        (cumulative > half) & (cumulative - col("count") <= half)
    ).select(*keys, value_col)


def compute_median_ratio(
    df: DataFrame,
    key: str,
    phase_col: str,
    value_col: str,
    phases: tuple[str, str],
    weight: Column | None = None,
) -> DataFrame:
    """Compute each phase's upper median per key, and the ratio of the first to the second."""
    medians = compute_upper_medians(
        df.where(col(phase_col).isin(*phases)), [key, phase_col], value_col, weight
    )
    median_cols = [f"{name}_median" for name in phases]
    pivoted = (
        medians.groupBy(key)
        .pivot(phase_col, list(phases))
        .agg(F.max(value_col))
        .toDF(key, *median_cols)
    )
    return pivoted.withColumn("ratio", ratio(*map(col, median_cols)))
