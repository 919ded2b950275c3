"""Data quality audits: revenue reconciliation, duplicates, drift, late arrivals and crawlers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    to_date,
    when,
    zeroifnull,
)

from shoptrail.functions.clock import bucket_number, seconds_between
from shoptrail.functions.events import is_event_type
from shoptrail.functions.money import amount, sum_where
from shoptrail.operators.ordered import OrderedGroups, running_max
from shoptrail.operators.ranking import first_per_group
from shoptrail.operators.repeats import flag_duplicates
from shoptrail.quality.rules import DEFAULT_RULES, QualityRules
from shoptrail.schemas import EVENT_KEY, Table
from shoptrail.storage.scratch import materialize


def reconcile_revenue(
    events: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Break down daily revenue from leniently cleaned purchases by quality gate outcome.

    lenient_revenue = strict_revenue + duplicate_revenue + invalid_revenue, where a duplicate is a
    purchase that fails only because an earlier row has the same key.
    """
    price, is_valid = col("price"), col("valid")
    per_event = (
        events.where(is_event_type("purchase"))
        .withColumns({"valid": rules.is_valid(), "price": amount(price)})
        .groupBy(*EVENT_KEY)
        .agg(
            count(price).alias("copies"),
            F.sum(price).alias("of_all"),
            sum_where(price, is_valid).alias("of_valid"),
            min_by(when(is_valid, price), "row_seq").alias("of_passed"),
        )
        .where(col("copies") > 0)
    )
    total_revenue = F.sum("of_all")
    valid_revenue = F.sum("of_valid")
    strict_revenue = zeroifnull(F.sum("of_passed"))
    revenues = {
        "lenient_revenue": total_revenue,
        "strict_revenue": strict_revenue,
        "duplicate_revenue": valid_revenue - strict_revenue,
        "invalid_revenue": total_revenue - valid_revenue,
    }
    return per_event.groupBy(to_date("event_time").alias("event_date")).agg(
        F.sum("copies").alias("lenient_purchases"),
        count("of_passed").alias("strict_purchases"),
        *(
            revenue.cast("decimal(28,2)").alias(name)
            for name, revenue in revenues.items()
        ),
    )


def file_overlaps(events: DataFrame) -> DataFrame:
    """Count the rows in each file that duplicate an event first seen in another file.

    Loads deduplicate each file independently, so they miss cross-file duplicates.
    """
    flagged_df = flag_duplicates(events, EVENT_KEY, "row_seq", recall=["source_file"])
    return (
        flagged_df.where("source_file <> first_source_file")
        .groupBy("source_file", "first_source_file")
        .agg(
            count("*").alias("repeats"),
            count_if(is_event_type("purchase")).alias("purchases"),
        )
    )


def dimension_drift(
    dimension: Table, incoming: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare `columns` of incoming and stored rows by key, returning one row per mismatch.

    Dimension loads are insert-only, so these incoming values will not appear in reports.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        string_values = array(*(col(name).cast("string") for name in columns))
        return df.select(col(dimension.key).alias("key"), string_values.alias(alias))

    comparisons = arrays_zip(
        lit(list(columns)).alias("column_name"), "stored", "incoming"
    )
    return (
        pack_values(stored, "stored")
        .join(pack_values(incoming, "incoming"), "key")
        .select(lit(dimension.name).alias("table_name"), "key", inline(comparisons))
        .where("stored IS DISTINCT FROM incoming")
    )


def audit_late_arrivals(
    events: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how far rows lag behind the running maximum event time within each file.

    Out-of-range timestamps are excluded, since one bad value could mark all later rows as late.
    """
    in_range_df = events.where(rules.in_time_range()).select(
        "source_file", "row_seq", "event_time"
    )
    file_groups = OrderedGroups.split(in_range_df, ["source_file"], ["row_seq"])
    delay = col("delay")
    return (
        file_groups.with_columns(latest=running_max("event_time"))
        .rows.withColumn("delay", seconds_between(col("event_time"), col("latest")))
        .groupBy("source_file")
        .agg(
            count("*").alias("timed_rows"),
            count_if(delay > 0).alias("late_rows"),
            count_if(delay > 3_600).alias("late_over_hour"),
            count_if(delay > 86_400).alias("late_over_day"),
            F.max(delay).alias("max_delay_sec"),
        )
    )


def crawler_accounts(
    facts: DataFrame, min_events: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Find users with at least `min_events` events in under `window_seconds`, and their peak count.

    Events are bucketed by the window length. A burst spans at most two adjacent buckets, one of
    which contains at least half of it, so bucket counts filter out nearly all events. The rest are
    windowed by user and bucket pair, which spreads a crawler over many tasks to avoid skew.
    """
    bucket = bucket_number(col("event_time"), timedelta(seconds=window_seconds))
    candidate_buckets = materialize(
        facts.groupBy("user_id", bucket.alias("busy"))
        .count()
        .where(col("count") * 2 >= min_events)
        .selectExpr("user_id", "explode(sequence(busy - 1, busy + 1)) AS bucket")
    )
    counts_by_timestamp = (
        facts.withColumn("bucket", bucket)
        .join(candidate_buckets, ["user_id", "bucket"], "left_semi")
        .groupBy("user_id", "event_time")
        .agg(count("*").alias("events"))
    )
    rolling_count = expr(
        "sum(events) OVER (PARTITION BY user_id, pair ORDER BY event_time"
        f" RANGE BETWEEN INTERVAL '{window_seconds - 1}.999999' SECOND PRECEDING AND CURRENT ROW)"
    )
    bursts = (
        counts_by_timestamp.withColumn("pair", explode(array(bucket, bucket + 1)))
        .withColumn("peak_events", rolling_count)
        .where((col("pair") == bucket) & (col("peak_events") >= min_events))
        .select("user_id", "peak_events", col("event_time").alias("peak_at"))
    )
    peaks = first_per_group(bursts, ["user_id"], [desc("peak_events"), "peak_at"])
    user_totals = facts.groupBy("user_id").agg(
        count("*").alias("total_events"),
        count_if(is_event_type("purchase")).alias("purchases"),
    )
    return peaks.join(user_totals, "user_id")
