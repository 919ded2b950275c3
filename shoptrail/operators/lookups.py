"""Lookup joins that handle skewed join keys by salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    explode,
    ifnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.storage.scratch import materialize

# Keys with more rows are salted, so at most one key is broadcast per this many rows.
ROWS_PER_LANE = 2_000_000


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-aware `rows.join(table, on, how)`. Supports the inner and left join types.

    If `table` is small enough for Spark to broadcast, this is a plain join. Otherwise hot keys are
    found by counting, their rows are salted with a hash of the `spread` column, and the matching
    rows of `table` are replicated for each salt value.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _fits_broadcast(table):
        return rows.join(table, keys, how)

    key_stats = rows.groupBy(*keys).agg(
        ceil(count("*") / ROWS_PER_LANE).alias("_lanes")
    )
    hot_keys = broadcast(materialize(key_stats.where("_lanes > 1")))
    salt_count = ifnull("_lanes", lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_lane", pmod(xxhash64(spread), salt_count)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "_lane", explode(sequence(lit(0), salt_count - 1))
    )
    return (
        salted.drop("_lanes")
        .join(replicated.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
