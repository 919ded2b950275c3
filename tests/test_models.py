"""Test holdout model quality on the largest sample, and invariants that hold for any dataset."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from operator import attrgetter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shoptrail.functions.clock import timestamp_ntz_lit
from shoptrail.models import (
    affinity,
    categories,
    forecast,
    propensity,
    recommendations,
    segments,
)
from shoptrail.models.queries import FORECAST_START, TRAINING_CUTOFF
from shoptrail.schemas import SESSION_KEY
from shoptrail.storage.scratch import Scratch
from tests.support import (
    assert_same_rows,
    event,
    make_fact_table,
    collect_sorted_rows,
    collect_sorted_values,
)


def area_under_roc(rows):
    labels = np.array([row[1] for row in rows])
    ranks = pd.Series([row.score for row in rows]).rank()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def before(facts, cutoff):
    return facts.where(col("event_time") < timestamp_ntz_lit(cutoff))


def collect_ranked_lists(df):
    """Return ranked items per key, asserting consecutive positions and non-increasing scores."""
    items, last_score = defaultdict(list), None
    for key, position, item, score in collect_sorted_rows(df):
        assert position == len(items[key]) + 1 and math.isfinite(score)
        assert position == 1 or score <= last_score
        items[key].append(item)
        last_score = score
    return items


def test_cart_model_meets_holdout_auc_threshold(large_sample):
    scored = propensity.predict_cart_purchases(
        large_sample.facts, large_sample.products, TRAINING_CUTOFF
    )
    auc = area_under_roc(scored.rows.collect())
    assert auc >= 0.65
    assert scored.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_future_events_determine_cart_labels_without_leaking_into_scores(rough):
    facts = rough.facts.collect()
    session_product_key = attrgetter(*SESSION_KEY, "product_id")
    last_purchase_times = {
        session_product_key(row): row.event_time
        for row in sorted(facts, key=lambda row: row.event_time)
        if row.event_type == "purchase"
    }
    carts = [
        row
        for row in facts
        if row.event_type == "cart" and row.event_time >= TRAINING_CUTOFF
    ]
    sentinel_time = TRAINING_CUTOFF - timedelta(days=1)
    labels = [
        (
            cart.event_id,
            last_purchase_times.get(session_product_key(cart), sentinel_time)
            >= cart.event_time,
        )
        for cart in carts
    ]
    scored = propensity.predict_cart_purchases(
        rough.facts, rough.products, TRAINING_CUTOFF
    ).rows
    assert collect_sorted_rows(scored, "event_id", "purchased") == sorted(labels)

    is_target_cart = col("event_id") == carts[0].event_id
    as_of_facts = before(rough.facts, carts[0].event_time).union(
        rough.facts.where(is_target_cart)
    )
    as_of_scored = propensity.predict_cart_purchases(
        as_of_facts, rough.products, TRAINING_CUTOFF
    ).rows
    as_of_score, score = (
        df.where(is_target_cart).first().score for df in (as_of_scored, scored)
    )
    assert as_of_score == pytest.approx(score)


def test_user_return_model_meets_auc_threshold(large_sample):
    scored = propensity.predict_user_returns(large_sample.facts, TRAINING_CUTOFF)
    assert area_under_roc(scored.rows.collect()) >= 0.75


def test_events_after_cutoff_affect_only_return_labels(rough):
    offsets_by_user = defaultdict(list)
    for user, time in collect_sorted_rows(rough.facts, "user_id", "event_time"):
        offsets_by_user[user].append(time - TRAINING_CUTOFF)
    expected = [
        (user, any(timedelta() <= offset < timedelta(days=14) for offset in offsets))
        for user, offsets in offsets_by_user.items()
        if min(offsets) < timedelta()
    ]
    scored = propensity.predict_user_returns(rough.facts, TRAINING_CUTOFF).rows
    as_of_scored = propensity.predict_user_returns(
        before(rough.facts, TRAINING_CUTOFF), TRAINING_CUTOFF
    ).rows
    assert collect_sorted_rows(scored, "user_id", "returned") == expected
    assert_same_rows(
        collect_sorted_rows(scored, "user_id", "score"),
        collect_sorted_rows(as_of_scored, "user_id", "score"),
    )


def test_feature_selection_rejects_feature_that_fails_on_validation_set(spark):
    training_df = spark.range(400).selectExpr(
        "id % 2 = 0 AS outcome",
        "id >= 300 AS is_set_aside",
        "array(double(id % 2 + id % 3)) AS weak",
        "array(double(id % 2 = int(id >= 300))) AS fickle",
    )
    assert propensity.select_features(training_df, ("weak", "fickle"), "outcome") == (
        "weak",
    )


def test_cart_score_defaults_to_half_without_history(rough):
    unknown_product = event(
        event_type="cart", event_time=TRAINING_CUTOFF, product_id=777
    )
    facts = make_fact_table(rough.spark, [unknown_product])
    scored = propensity.predict_cart_purchases(facts, rough.products, TRAINING_CUTOFF)
    assert scored.rows.collect() == [(1, False, 0.5)]
    assert scored.quality["area_under_roc"] is None


@pytest.mark.parametrize("folder", ["rough", "large_sample"])
def test_recommends_unseen_products_to_every_user(folder, request):
    facts = request.getfixturevalue(folder).facts
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for user, item, time in facts.select(
        "user_id", "product_id", "event_time"
    ).collect():
        (train_items if time < TRAINING_CUTOFF else test_items)[user].add(item)
    user_counts = Counter(item for items in train_items.values() for item in items)
    by_popularity = sorted(user_counts, key=lambda item: (-user_counts[item], item))

    predictions = recommendations.recommend(facts, TRAINING_CUTOFF)
    ranked_lists = collect_ranked_lists(predictions.rows)
    assert set(ranked_lists) <= set(train_items)
    hits = []
    for user, seen in train_items.items():
        assert (
            len(ranked_lists[user])
            == len(set(ranked_lists[user]))
            == min(10, len(user_counts) - len(seen))
        )
        assert all(
            item in user_counts and item not in seen for item in ranked_lists[user]
        )
        if relevant := {
            item for item in test_items[user] - seen if item in user_counts
        }:
            popular = [
                item for item in by_popularity[: len(seen) + 10] if item not in seen
            ][:10]
            hits.append(
                (
                    not relevant.isdisjoint(ranked_lists[user]),
                    not relevant.isdisjoint(popular),
                )
            )
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert list(predictions.quality.values()) == pytest.approx(
        [len(hits), hit_rate, baseline_hit_rate]
    )
    assert len(hits) < 1_000 or hit_rate > 1.2 * baseline_hit_rate


def test_top_k_recommendations_match_full_catalog_ranking(sample):
    history = before(sample.facts, TRAINING_CUTOFF)
    interactions = history.select("user_id", "product_id").distinct()
    model = recommendations.product_groups(
        history, interactions, Scratch(sample.spark)
    ).collect()
    group_by_product = {row.product_id: row.group for row in model}
    seen_by_user = defaultdict(set)
    for user, item in interactions.collect():
        seen_by_user[user].add(item)
    assert (
        1 < max(Counter(group_by_product.values()).values()) < len(group_by_product) / 3
    )

    ranked_lists = collect_ranked_lists(
        recommendations.recommend(sample.facts, TRAINING_CUTOFF).rows
    )
    for user, seen in seen_by_user.items():
        group_counts, smoothed_size = (
            Counter(map(group_by_product.get, seen)),
            len(seen) + recommendations.HISTORY_PRIOR,
        )
        ranking = sorted(
            (
                -group_counts[group] / smoothed_size * group_share
                - recommendations.POPULARITY_WEIGHT * share,
                item,
            )
            for item, group, share, group_share in model
            if item not in seen
        )
        assert ranked_lists[user] == [item for _, item in ranking[:10]]


def test_recommendations_are_independent_of_future_events_and_partitioning(sample):
    history = before(sample.facts, TRAINING_CUTOFF).repartition(5)
    history_only_df = recommendations.recommend(history, TRAINING_CUTOFF).rows
    assert collect_sorted_rows(
        recommendations.recommend(sample.facts, TRAINING_CUTOFF).rows
    ) == collect_sorted_rows(history_only_df)


@pytest.mark.parametrize("folder", ["rough", "large_sample"])
def test_every_eligible_product_gets_five_similar_products(folder, request):
    data = request.getfixturevalue(folder)
    views = collect_sorted_rows(
        data.facts.where("event_type = 'view'"), "product_id", *SESSION_KEY
    )
    session_counts = Counter(item for item, *_ in set(views))
    eligible = {item for item, count in session_counts.items() if count >= 5}
    predictions = affinity.similar_products(data.facts, data.products)
    ranked_lists = collect_ranked_lists(predictions.rows)
    assert set(ranked_lists) == eligible
    for item, neighbors in ranked_lists.items():
        assert len(neighbors) == len(eligible.intersection(neighbors) - {item}) == 5

    category_by_product = dict(
        collect_sorted_rows(data.products, "product_id", "category_id")
    )
    pairs = [
        (item, neighbor)
        for item, neighbors in ranked_lists.items()
        for neighbor in neighbors
    ]
    share = np.mean(
        [
            category_by_product.get(item, "none") == category_by_product.get(neighbor)
            for item, neighbor in pairs
        ]
    )
    assert predictions.quality["same_category_share"] == pytest.approx(share)
    assert len(eligible) < 1_000 or share > 0.5


def test_products_without_co_views_fall_back_to_other_eligible_products(rough):
    single_views = [event(product_id=1 + user // 5, user_id=user) for user in range(15)]
    similar = affinity.similar_products(
        make_fact_table(rough.spark, single_views), rough.products
    )
    assert collect_ranked_lists(similar.rows) == {1: [2, 3], 2: [1, 3], 3: [1, 2]}


def test_segments_have_low_variance_and_match_nearest_centroid(large_sample):
    predictions = segments.segment_users(large_sample.facts)
    users = pd.DataFrame(predictions.rows.collect(), columns=predictions.rows.columns)
    assert (
        users[["views", "carts", "purchases"]].to_numpy().sum()
        == large_sample.facts.count()
    )
    features = np.log1p(users[list(segments.MEASURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == users.segment) >= 0.98
    unexplained_variance = ((features - centroids[users.segment]) ** 2).sum() / (
        features**2
    ).sum()
    assert unexplained_variance < 0.25
    assert predictions.quality["variance_left"] == pytest.approx(
        unexplained_variance, abs=0.005
    )


@pytest.mark.parametrize(
    "views, distinct", [([1], 1), ([2, 2, 2], 1), ([1, 1, 9, 9], 2)]
)
def test_users_with_identical_activity_share_a_segment(spark, views, distinct):
    events = [
        event(user_id=user) for user, count in enumerate(views) for _ in range(count)
    ]
    users = segments.segment_users(make_fact_table(spark, events)).rows
    assert len(set(collect_sorted_rows(users, "views", "segment"))) == distinct
    assert len(set(collect_sorted_values(users, "segment"))) == distinct


def test_forecast_beats_seasonal_naive_and_mean_baselines(large_sample):
    star_tables = (large_sample.facts, large_sample.products, large_sample.categories)
    categorized = (
        star_tables[0]
        .join(star_tables[1], "product_id")
        .join(star_tables[2], "category_id")
    )
    counts = Counter(
        (name, time.replace(minute=0, second=0, microsecond=0))
        for name, time in categorized.select("main_category", "event_time").collect()
    )
    history_hours = [
        FORECAST_START - timedelta(hours=lag) for lag in range(1, 28 * 24 + 1)
    ]
    category_names = {name for name, _ in counts}
    mean_counts = {
        name: np.mean([counts[name, hour] for hour in history_hours])
        for name in category_names
    }

    predictions = forecast.forecast_hourly_traffic(*star_tables, FORECAST_START)
    errors = []
    for name, hour, actual, predicted in predictions.rows.collect():
        assert actual == counts[name, hour]
        estimates = (
            predicted,
            counts[name, hour - timedelta(days=7)],
            mean_counts[name],
        )
        errors.append([abs(estimate - actual) for estimate in estimates])
    model_mae, *baseline_maes = np.mean(errors, axis=0)
    assert len(errors) == 168 * len(mean_counts)
    assert model_mae < 0.9 * min(baseline_maes)
    assert list(predictions.quality.values()) == pytest.approx(
        [model_mae, *baseline_maes]
    )


def test_forecast_ignores_events_in_forecast_horizon(rough):
    def collect_forecasts(facts):
        predictions = forecast.forecast_hourly_traffic(
            facts, rough.products, rough.categories, FORECAST_START
        )
        return collect_sorted_rows(predictions.rows.drop("actual_events"))

    forecasts = collect_forecasts(rough.facts)
    assert_same_rows(forecasts, collect_forecasts(before(rough.facts, FORECAST_START)))
    assert forecasts and all(0 <= predicted < math.inf for _, _, predicted in forecasts)


def test_forecast_covers_168_hours_across_dst_transition(rough):
    start = datetime(2019, 10, 3)
    forecast_df = forecast.forecast_hourly_traffic(
        rough.facts, rough.products, rough.categories, start
    ).rows
    hours = collect_sorted_values(
        forecast_df.where("main_category = 'a'"), "event_hour"
    )
    assert hours == [start + timedelta(hours=hour) for hour in range(168)]


def test_category_model_meets_holdout_accuracy_threshold(sample):
    predictions = categories.predict_categories(
        sample.facts, sample.products, sample.categories
    )
    rows = predictions.rows.collect()
    assert (
        np.mean(
            [label == predicted for _, label, predicted in rows if label is not None]
        )
        > 0.75
    )


def test_product_category_does_not_leak_into_its_own_prediction(rough):
    def predict(products):
        predictions = categories.predict_categories(
            rough.facts, products, rough.categories
        )
        return {
            item: (label, predicted)
            for item, label, predicted in predictions.rows.collect()
        }

    original = predict(rough.products)
    assert sorted(original) == collect_sorted_values(rough.products, "product_id")
    labels, predicted_labels = map(set, zip(*original.values(), strict=True))
    assert predicted_labels <= labels - {None}
    for item in (0, 900):
        new_category_id = col("category_id") + when(
            col("product_id") == item, 9
        ).otherwise(0)
        label, predicted = predict(
            rough.products.withColumn("category_id", new_category_id)
        )[item]
        assert label != original[item][0] and predicted == original[item][1]
