"""Column expressions shared across models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

_FIXED_POINT_SCALE = 2**36


def damped(value: Column | str) -> Column:
    """Return ln(1 + value), treating nulls and negatives as 0, so that crawlers don't dominate."""
    return log1p(greatest(value, lit(0)))


def deterministic_sum(col_name: str) -> Column:
    """Sum a column of fractions in fixed-point arithmetic, so that tie-breaking is reproducible."""
    return (
        F.sum((col(col_name) * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE
    )
