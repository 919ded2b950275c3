"""Propensity models for cart conversion and user retention.

Both models train only on events before a `cutoff` and are evaluated on later events. Feature
selection also uses only pre-cutoff data, with a validation set held out from the training data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import combinations
from operator import itemgetter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    cos,
    count,
    count_if,
    exp,
    hour,
    lit,
    pmod,
    sin,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.functions.clock import timestamp_ntz_lit, seconds_between
from shoptrail.functions.events import STAGE_COLUMNS, is_event_type, stage_counts
from shoptrail.models.features import damped
from shoptrail.models.outcome import Predictions, report
from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.lookups import look_up
from shoptrail.schemas import SESSION_KEY
from shoptrail.storage.scratch import materialize

# Cart events in this window before the cutoff form the validation set for feature selection.
VALIDATION_WINDOW = timedelta(days=14)

_CART_FEATURES = ("of_price", "of_hour", "of_user", "of_product")
_USER_FEATURES = ("recency", "tenure", "active_days", "volume")


def predict_cart_purchases(
    facts: DataFrame, products: DataFrame, cutoff: datetime
) -> Predictions:
    """Predict the probability that each cart event from `cutoff` on converts in the same session.

    Features are the price, the hour of day, and the user's and product's activity on prior days.
    """
    time = col("event_time")
    purchase_key = [*SESSION_KEY, "product_id"]
    is_train = time < timestamp_ntz_lit(cutoff)
    purchases = materialize(
        facts.where(is_event_type("purchase"))
        .groupBy(*purchase_key)
        .agg(
            F.max(time).alias("bought_at"),
            F.max(when(is_train, time)).alias("bought_early_at"),
        )
    )
    purchase_time = when(is_train, col("bought_early_at")).otherwise(col("bought_at"))
    log_price = damped(col("price"))
    hour_angle = hour(time) * (2 * math.pi / 24)
    markup = log_price - damped(coalesce("base_price", "price"))
    carts = facts.where(is_event_type("cart")).withColumn("day", to_date(time))
    for lookup, join_keys in (
        (purchases, purchase_key),
        (products, ["product_id"]),
        (_history_on_cart_days(facts, "user_id", "of_user"), ["user_id", "day"]),
        (
            _history_on_cart_days(facts, "product_id", "of_product"),
            ["product_id", "day"],
        ),
    ):
        carts = look_up(carts, lookup, join_keys, "event_id", "left")
    carts = materialize(
        carts.select(
            "event_id",
            is_train.alias("is_early"),
            coalesce(purchase_time >= time, lit(False)).alias("purchased"),
            (time >= timestamp_ntz_lit(cutoff - VALIDATION_WINDOW)).alias(
                "is_set_aside"
            ),
            array(log_price, markup).alias("of_price"),
            array(sin(hour_angle), cos(hour_angle)).alias("of_hour"),
            "of_user",
            "of_product",
        )
    )
    training = carts.where("is_early")
    test = carts.where("NOT is_early")
    score = _fit_logistic_regression(
        training, select_features(training, _CART_FEATURES, "purchased"), "purchased"
    )
    return _evaluate_predictions(
        "cart purchases", test.select("event_id", "purchased", score), "purchased"
    )


def predict_user_returns(
    facts: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=14)
) -> Predictions:
    """Predict the probability that each user seen before `cutoff` returns within `horizon` of it.

    Any event counts as a return. The model trains on a snapshot taken one `horizon` earlier, whose
    labels are fully observed by `cutoff`.
    """
    training, test = (
        _user_features_as_of(facts, as_of, horizon)
        for as_of in (cutoff - horizon, cutoff)
    )
    training = training.withColumn(
        "is_set_aside", pmod(xxhash64("user_id"), lit(4)) == 0
    )
    score = _fit_logistic_regression(
        training, select_features(training, _USER_FEATURES, "returned"), "returned"
    )
    return _evaluate_predictions(
        "user returns", test.select("user_id", "returned", score), "returned"
    )


def select_features(
    training: DataFrame, groups: Sequence[str], outcome: str
) -> Sequence[str]:
    """Select all feature groups or all but one, whichever has the lowest validation Brier score."""
    candidates = [groups, *combinations(groups, len(groups) - 1)]
    fit_tasks = [
        partial(
            _fit_logistic_regression,
            training.where("NOT is_set_aside"),
            subset,
            outcome,
        )
        for subset in candidates
    ]
    errors = (
        avg(F.pow(score - col(outcome).cast("double"), 2))
        for score in run_concurrently(training.sparkSession, fit_tasks)
    )
    metrics = training.where("is_set_aside").agg(
        *(F.round(zeroifnull(e), 6) for e in errors)
    )
    return min(zip(metrics.first(), candidates), key=itemgetter(0))[1]


def _history_on_cart_days(facts: DataFrame, key: str, alias: str) -> DataFrame:
    """Compute log-scaled funnel stage counts over all prior days, per `key` and day with a cart."""
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = array(
        *(damped(F.sum(stage).over(prior_days)) for stage in STAGE_COLUMNS.values())
    )
    daily = facts.groupBy(key, to_date("event_time").alias("day")).agg(*stage_counts())
    return materialize(
        daily.withColumn(alias, counts).where("carts > 0").select(key, "day", alias)
    )


def _user_features_as_of(
    facts: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features for users seen before `cutoff`.

    The `returned` label indicates any event within `horizon` after the cutoff.
    """
    time = col("event_time")
    as_of = timestamp_ntz_lit(cutoff)
    is_past = col("is_past")
    daily = (
        facts.where(time < timestamp_ntz_lit(cutoff + horizon))
        .groupBy("user_id", (time < as_of).alias("is_past"), to_date(time))
        .agg(F.max(time).alias("last_seen"), count("*").alias("events"))
    )
    age_days = when(is_past, seconds_between(col("last_seen"), as_of) / 86_400)
    features = (
        [F.min(age_days)],
        [F.max(age_days)],
        [count(age_days), count_if(age_days <= 14), count_if(age_days <= 28)],
        [F.sum(when(is_past, col("events")))],
    )
    users = daily.groupBy("user_id").agg(
        bool_or(is_past).alias("was_seen"),
        bool_or(~is_past).alias("returned"),
        *(
            array(*map(damped, aggs)).alias(name)
            for name, aggs in zip(_USER_FEATURES, features)
        ),
    )
    return materialize(users.where("was_seen"))


def _fit_logistic_regression(
    training: DataFrame, features: Sequence[str], outcome: str
) -> Column:
    """Fit a logistic regression and return its predicted probability as a `score` expression.

    `features` names array columns and `outcome` names the boolean label. If either class is missing
    from the training data, every row gets the Laplace-smoothed positive rate.
    """
    num_rows, num_positives = _count_rows_and_positives(training, outcome)
    if not 0 < num_positives < num_rows:
        return lit((num_positives + 1) / (num_rows + 2)).alias("score")
    values = concat(*features)
    input_cols = {
        "features": array_to_vector(values),
        "label": col(outcome).cast("double"),
    }
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        training.withColumns(input_cols)
    )
    terms = (values[i] * float(weight) for i, weight in enumerate(model.coefficients))
    return (1 / (1 + exp(-sum(terms, lit(model.intercept))))).alias("score")


def _evaluate_predictions(
    model_name: str, scored: DataFrame, outcome: str
) -> Predictions:
    scored = materialize(scored)
    num_rows, num_positives = _count_rows_and_positives(scored, outcome)
    auc = None
    if 0 < num_positives < num_rows:
        labelled = scored.withColumn("label", col(outcome).cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    return report(model_name, scored, {"scored_rows": num_rows, "area_under_roc": auc})


def _count_rows_and_positives(df: DataFrame, outcome: str) -> tuple[int, int]:
    return tuple(df.agg(count("*"), count_if(outcome)).first())
