"""Conversion funnel reports over view, cart and purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    to_date,
    when,
    zeroifnull,
)

from shoptrail.analytics.activity import session_summary
from shoptrail.functions.clock import seconds_between
from shoptrail.functions.events import STAGE_COLUMNS, is_event_type
from shoptrail.functions.money import percent, ratio
from shoptrail.operators.lookups import look_up
from shoptrail.operators.ordered import (
    OrderedGroups,
    running_max,
    running_min,
    running_sum,
)
from shoptrail.operators.ranking import top_k
from shoptrail.schemas import SESSION_KEY
from shoptrail.storage.scratch import materialize

_JOURNEY_KEY = [*SESSION_KEY, "product_id"]


def conversion_rate(events: DataFrame) -> DataFrame:
    """Compute purchases as a percentage of views. A type with no events yields null, not 0."""
    views, purchases = (
        F.sum(when(is_event_type(stage), 1)) for stage in ("view", "purchase")
    )
    return events.agg(views.alias("views"), purchases.alias("purchases")).withColumn(
        "conversion_rate_percent", percent(col("purchases"), col("views"))
    )


def daily_session_funnel(facts: DataFrame) -> DataFrame:
    """Compute session funnel counts, conversion and mean basket value by session start date.

    A bounce is a session with a single event.
    """
    sessions = count("*")
    buying_sessions = count_if(col("purchases") > 0)
    revenue = F.sum("revenue")
    return (
        session_summary(facts)
        .groupBy(to_date("started_at").alias("event_date"))
        .agg(
            sessions.alias("sessions"),
            count_if(col("events") == 1).alias("bounces"),
            count_if(col("carts") > 0).alias("carting_sessions"),
            buying_sessions.alias("buying_sessions"),
            percent(buying_sessions, sessions).alias("conversion_pct"),
            ratio(revenue, buying_sessions).alias("basket_value"),
        )
    )


def category_funnel(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Count distinct users per funnel stage for the top `k` categories by viewers.

    Stages are independent, so buyers can outnumber viewers. Pre-aggregating by category and user
    avoids the threefold row expansion that three distinct counts would cause.
    """
    stage_flags = (
        bool_or(is_event_type(stage)).alias(name)
        for stage, name in STAGE_COLUMNS.items()
    )
    funnels = (
        look_up(
            facts, products.select("product_id", "category_id"), "product_id", "user_id"
        )
        .groupBy("category_id", "user_id")
        .agg(*stage_flags)
        .groupBy("category_id")
        .agg(*(count_if(name).alias(name) for name in STAGE_COLUMNS.values()))
    )
    return top_k(funnels, k, "views", "category_id")


def ordered_funnel(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count journeys per category that reach view, cart and purchase in that order.

    A journey is one product within one session. Equal timestamps count as in order. Ordering is
    checked using aggregates, so a journey's events are never sorted or collected.
    """
    viewed_journeys = materialize(_build_viewed_journeys(facts))
    completed_counts = (
        facts.where(is_event_type("cart"))
        .join(viewed_journeys.select("product_id", "promising.*"), _JOURNEY_KEY)
        .where("event_time BETWEEN first_view AND last_purchase")
        .groupBy("product_id")
        .agg(count_distinct("journey_id").alias("purchased"))
    )
    stages = ("viewed", "carted", "purchased")
    return (
        viewed_journeys.groupBy("product_id")
        .agg(count("*").alias("viewed"), count_if("was_carted").alias("carted"))
        .join(completed_counts, "product_id", "left")
        .join(products, "product_id")
        .groupBy("category_id")
        .agg(*(zeroifnull(F.sum(stage)).alias(stage) for stage in stages))
    )


def time_to_purchase(facts: DataFrame) -> DataFrame:
    """Link each purchase to the buyer's prior views of the product, across all sessions.

    Uses running aggregates over each user's time-ordered events for a product to avoid joining
    every purchase to every view. Views sort before purchases when timestamps tie.
    """
    is_view = ~col("is_purchase")
    event_time = col("event_time")
    timeline = facts.where(is_event_type("view") | is_event_type("purchase")).select(
        "user_id",
        "product_id",
        "event_time",
        "event_id",
        is_event_type("purchase").alias("is_purchase"),
    )
    with_view_history = OrderedGroups.split(
        timeline, ["user_id", "product_id"], ["event_time", "is_purchase", "event_id"]
    ).with_columns(
        prior_views=running_sum(is_view.cast("int")),
        first_view=running_min(when(is_view, event_time)),
        last_view=running_max(when(is_view, struct("event_time", "event_id"))),
    )
    return with_view_history.rows.where("is_purchase").select(
        "event_id",
        "user_id",
        "product_id",
        "prior_views",
        col("last_view.event_id").alias("last_view_event_id"),
        seconds_between(col("first_view"), event_time).alias(
            "seconds_since_first_view"
        ),
        seconds_between(col("last_view.event_time"), event_time).alias(
            "seconds_since_last_view"
        ),
    )


def _build_viewed_journeys(facts: DataFrame) -> DataFrame:
    """Return each viewed journey's product and whether it `was_carted` after its first view.

    The `promising` struct holds the journey key and time bounds. It is null unless a purchase also
    follows the first view, since only those candidates need their cart timestamps checked.
    """
    stage_times = {
        stage: when(is_event_type(stage), col("event_time")) for stage in STAGE_COLUMNS
    }
    journeys = facts.groupBy(*_JOURNEY_KEY).agg(
        F.min("event_id").alias("journey_id"),
        F.min(stage_times["view"]).alias("first_view"),
        F.max(stage_times["cart"]).alias("last_cart"),
        F.max(stage_times["purchase"]).alias("last_purchase"),
    )
    was_carted = col("last_cart") >= col("first_view")
    is_candidate = was_carted & (col("last_purchase") >= col("first_view"))
    details = struct(*SESSION_KEY, "journey_id", "first_view", "last_purchase")
    return journeys.dropna(subset="first_view").select(
        "product_id",
        was_carted.alias("was_carted"),
        when(is_candidate, details).alias("promising"),
    )
