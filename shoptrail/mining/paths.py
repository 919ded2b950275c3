"""Sequential pattern mining over the categories visited in each session."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from shoptrail.mining.sessions import order_by_session
from shoptrail.operators.lookups import look_up
from shoptrail.operators.ordered import lag_value, running_count
from shoptrail.schemas import SESSION_KEY
from shoptrail.storage.scratch import materialize

# `_drop_redundant_steps` is only guaranteed to preserve paths up to this length.
MAX_PATH_LENGTH = 4

# Maximum size of a projected database that PrefixSpan processes locally in a single task.
_STEPS_PER_TASK = 2_000_000


def frequent_category_paths(
    facts: DataFrame,
    products: DataFrame,
    min_sessions: int = 5,
    min_share: Fraction = Fraction(1, 200),
) -> DataFrame:
    """Find paths of two to four categories that meet the minimum support, allowing gaps."""
    sessions = materialize(build_category_sequences(facts, products))
    is_multi_step = size("trail") > 1
    num_sessions, num_multi_step = sessions.agg(
        count("*"), count_if(is_multi_step)
    ).first()
    min_count = max(min_sessions, math.ceil(num_sessions * min_share))
    # PrefixSpan takes a fraction and rounds the count up. Subtracting 0.5 makes the count exact.
    prefix_span = PrefixSpan(
        minSupport=min(1.0, (min_count - 0.5) / max(num_multi_step, 1)),
        maxPatternLength=MAX_PATH_LENGTH,
        maxLocalProjDBSize=_STEPS_PER_TASK,
    )
    sequences = sessions.where(is_multi_step).select(
        transform("trail", lambda category: array(category)).alias("sequence")
    )
    path = flatten("sequence")
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .where((size(path) > 1) & (col("freq") >= min_count))
        .select(
            array_join(path.cast("array<string>"), ">").alias("path"),
            size(path).alias("path_length"),
            col("freq").alias("sessions"),
        )
    )


def build_category_sequences(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return each session's sequence of category ids as `trail`, with redundant steps pruned.

    Pruning preserves paths up to `MAX_PATH_LENGTH`, and bounds the sequence length in terms of the
    number of categories, regardless of session length.
    """
    steps = (
        order_by_session(facts)
        .transform(lambda df: look_up(df, products, "product_id", spread="event_id"))
        .with_columns(step=running_count(), came_from=lag_value("category_id"))
        .where(~col("category_id").eqNullSafe(col("came_from")))
        .condense(_drop_redundant_steps)
    )
    ordered = sort_array(collect_list(struct("step", "category_id")))
    return (
        steps.groupBy(*SESSION_KEY)
        .agg(ordered["category_id"].alias("trail"))
        .select("trail")
    )


def _drop_redundant_steps(steps: DataFrame, trail: Sequence[str]) -> DataFrame:
    """Drop steps that add no path of up to four categories to their sequence (keyed by `trail`).

    Any path a>b>c>d in a sequence can be matched by the first a, the next b, the last c before the
    last d, and that d. The sequence is therefore split into segments at each category's first and
    last occurrence. Within a segment, only a category's first and last step are needed. Pruning
    part of a sequence this way also preserves the paths of the full sequence.
    """
    seq_window = Window.partitionBy(*trail).orderBy("step")
    category_window = Window.partitionBy(*trail, "category_id").orderBy("step")
    prior = seq_window.rowsBetween(Window.unboundedPreceding, -1)
    segment_id = col("stretch")
    is_inner = (lag(segment_id).over(category_window) == segment_id) & (
        lead(segment_id).over(category_window) == segment_id
    )
    return (
        steps.withColumn("is_first", lag("step").over(category_window).isNull())
        .withColumn("is_last", lead("step").over(category_window).isNull())
        .withColumn(
            "stretch",
            count_if("is_first").over(prior) + count_if("is_last").over(seq_window),
        )
        .withColumn("is_inner", coalesce(is_inner, lit(False)))
        .where(~col("is_inner"))
        .select(*steps.columns)
    )
