"""Top-k selection with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order: `measure` descending, then `tie_breakers` ascending, all nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def top_k(df: DataFrame, k: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the `k` rows with the highest `measure`. Each task emits only its local top `k`."""
    return df.orderBy(*ranking_order(measure, *tie_breakers)).limit(k)


def top_k_per_group(
    df: DataFrame, k: int, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `position`.

    Spark applies the limit within each task before the shuffle, so even a skewed group shuffles at
    most `k` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys are grouped like any other value."""
    return top_k_per_group(df, 1, keys, order).drop("position")
