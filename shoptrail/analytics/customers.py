"""Customer reports: cohort retention, rolling active users and RFM scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from shoptrail.functions.clock import GRAINS, period_start, periods_between
from shoptrail.functions.events import is_event_type
from shoptrail.functions.money import percent
from shoptrail.operators.ordered import OrderedGroups, group_sum, running_sum
from shoptrail.storage.scratch import materialize


def cohort_retention(facts: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Assign users to cohorts by first active period and compute retention per period offset."""
    first_day = col("days")[0]

    def build_cohort_activity(grain: str) -> Column:
        offsets = transform("days", lambda day: periods_between(first_day, day, grain))
        return struct(
            lit(grain).alias("grain"),
            period_start(first_day, grain).alias("cohort"),
            array_distinct(offsets).alias("offsets"),
        )

    # Every user is active in their first period, so the maximum count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("grain", "cohort"))
    retention = percent(col("active_users"), col("cohort_size")).cast("decimal(5,2)")
    return (
        _collect_active_days(facts)
        .select(inline(array(*map(build_cohort_activity, grains))))
        .select("grain", "cohort", explode("offsets").alias("period_offset"))
        .groupBy("grain", "cohort", "period_offset")
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_pct", retention)
    )


def rolling_active_users(
    facts: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """For each day with activity, count new users and distinct users in each trailing window.

    A user is counted once per window, on their last active day in it: the one whose next active
    day falls after the window ends. Users are pre-aggregated by active day and gap to the next
    active day, so only that small table is exploded over the following days.
    """
    max_window_size = max(window_sizes)
    day = col("day")
    age = col("age")
    gaps = transform(
        "days", lambda active_day, index: datediff(get("days", index + 1), active_day)
    )
    users_by_gap = (
        _collect_active_days(facts)
        .select(
            posexplode(arrays_zip("days", gaps.alias("pause"))).alias("index", "stay")
        )
        .groupBy(
            col("stay.days").alias("day"),
            least("stay.pause", lit(max_window_size)).alias("pause"),
        )
        .agg(count("*").alias("users"), count_if(col("index") == 0).alias("new_users"))
    )
    return (
        users_by_gap.withColumn("age", explode(sequence(lit(0), col("pause") - 1)))
        .groupBy(date_add(day, age).alias("event_date"))
        .agg(
            *(
                F.sum(when(age < size, col("users"))).alias(f"active_{size}d")
                for size in window_sizes
            ),
            F.sum(when(age == 0, col("new_users"))).alias("new_users"),
        )
        .dropna(subset="new_users")
    )


def rfm_scores(facts: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is based on the share of buyers who rank strictly lower on that metric.
    """
    latest_day = facts.agg(to_date(F.max("event_time"))).scalar()
    buyers = materialize(
        facts.where(is_event_type("purchase"))
        .groupBy("user_id")
        .agg(
            to_date(F.max("event_time")).alias("recency_days"),
            count_distinct("user_session").alias("frequency"),
            F.sum("price").alias("monetary"),
        )
        .withColumn("recency_days", datediff(latest_day, "recency_days"))
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(
        _compute_score_thresholds(buyers, metrics).collect()
    ):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores)


def _compute_score_thresholds(df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Return the minimum value for each score, up to five per metric. Higher values are better."""
    value_counts = materialize(
        df.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = OrderedGroups.split(value_counts, ["measure"], ["merit"]).with_columns(
        up_to=running_sum("count"), everyone=group_sum("count")
    )
    score = expr("1 + 5 * (up_to - count) DIV everyone")
    return ranked.rows.groupBy("measure", score).agg(F.min("merit"))


def _collect_active_days(facts: DataFrame) -> DataFrame:
    """Collect each user's distinct active dates into a sorted `days` array.

    The array size is bounded by the date range, regardless of the user's event count.
    """
    user_days = facts.select("user_id", to_date("event_time").alias("day")).distinct()
    return user_days.groupBy("user_id").agg(
        sort_array(collect_list("day")).alias("days")
    )
