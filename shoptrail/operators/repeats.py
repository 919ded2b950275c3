"""Duplicate row detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by

from shoptrail.operators.frames import null_safe_join
from shoptrail.storage.scratch import materialize


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_col: str, recall: Sequence[str] = ()
) -> DataFrame:
    """Add `is_repeat`: whether a row with a lower `order_col` has the same keys (null-safe).

    Duplicates also get `first_<name>` for `order_col` and each `recall` column, taken from the
    first occurrence.

    Occurrences are counted by partial aggregation on the key columns alone, so millions of copies
    of a row are never collected in one task. Only duplicated keys are joined back.
    """
    first_values = [min_by(name, order_col).alias(f"first_{name}") for name in recall]
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(
            F.min(order_col).alias(f"first_{order_col}"),
            *first_values,
            count("*").alias("_copies"),
        )
        .where(col("_copies") > 1)
        .drop("_copies")
    )
    is_duplicate = coalesce(col(order_col) > col(f"first_{order_col}"), lit(False))
    joined = null_safe_join(df, materialize(duplicate_keys), keys, "left")
    return joined.withColumn("is_repeat", is_duplicate)
