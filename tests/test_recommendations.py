"""Test correctness and shuffle volume of recommendations and product groups without broadcasts."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from shoptrail.models import recommendations
from shoptrail.models.queries import TRAINING_CUTOFF
from shoptrail.operators import communities
from shoptrail.operators.frames import create_local_df
from shoptrail.storage.scratch import Scratch
from tests.support import event, make_fact_table, collect_sorted_rows, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def shuffled_rows(spark, tmp_path):
    """Provide a runner that returns a job's result and its shuffle row count from the event log."""

    def run(job):
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf()
        conf.set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            with session_settings(spark, NO_BROADCAST):
                result = job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with open(tmp_path / "events") as lines:
            task_metrics = filter(
                None, (json.loads(line).get("Task Metrics") for line in lines)
            )
            records_written = (
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
                for metrics in task_metrics
            )
            return result, sum(records_written)

    return run


def make_co_view_events(product_groups):
    """Build events for one user, with a co-view session for each product pair within a group."""
    pairs = (pair for group in product_groups for pair in combinations(group, 2))
    return [
        event(user_id=0, user_session=str(p), product_id=item)
        for p in pairs
        for item in p
    ]


def make_single_view_sessions(user, items):
    return [
        event(user_id=user, user_session=str(item), product_id=item) for item in items
    ]


def test_candidates_are_not_shuffled_as_individual_rows(spark, shuffled_rows):
    product_groups = [range(start, start + 12) for start in range(0, 240, 12)]
    events = make_co_view_events(product_groups)
    for user in range(1, 801):
        events += make_single_view_sessions(
            user, (group[user % 12] for group in product_groups)
        )
    facts = Scratch(spark).keep(make_fact_table(spark, events))

    result_df, shuffle_row_count = shuffled_rows(
        lambda: recommendations.recommend(facts, TRAINING_CUTOFF).rows
    )
    assert result_df.count() == 800 * 10
    assert shuffle_row_count < 20 * len(events)


def test_community_detection_shuffles_edges_once_per_iteration_and_is_unaffected_by_salting(
    spark, shuffled_rows, monkeypatch
):
    cliques = [range(start, start + 40) for start in range(1, 401, 40)]
    edges = [pair for clique in cliques for pair in permutations([0, *clique], 2)]
    weighted_edges = ((src, dst, 1 + (src * dst) % 3 / 2) for src, dst in edges)
    scratch = Scratch(spark)
    edges_df = create_local_df(
        spark, weighted_edges, "node bigint, other bigint, weight double"
    )
    edges_df = scratch.keep(edges_df.repartition(8))

    def collect_communities():
        return collect_sorted_rows(
            communities.find_communities(edges_df, scratch, sweeps=2)
        )

    assignments, shuffle_row_count = shuffled_rows(collect_communities)
    # Edges are shuffled once up front and once per iteration; node shuffles add under 2x the edges.
    assert shuffle_row_count < 5 * len(edges)
    monkeypatch.setattr(communities, "LINKS_PER_LANE", 15)
    assert collect_communities() == assignments


def test_recommendations_for_long_histories_match_full_catalog_ranking(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 3)
    monkeypatch.setattr(recommendations, "HISTORY_PER_LANE", 7)
    model = []
    original_product_groups = recommendations.product_groups

    def recording_product_groups(*args):
        groups_df = original_product_groups(*args)
        model.extend(groups_df.collect())
        return groups_df

    monkeypatch.setattr(recommendations, "product_groups", recording_product_groups)
    events = make_co_view_events(range(start, 80, 8) for start in range(8))
    for user in range(1, 80):
        events += make_single_view_sessions(
            user, range(user)
        ) + make_single_view_sessions(100 + user, range(0, 80, user))
    events += make_single_view_sessions(None, [0, 1])
    result_df = recommendations.recommend(
        make_fact_table(spark, events), TRAINING_CUTOFF, k=4
    ).rows

    group_by_product = {row.product_id: row.group for row in model}
    seen_by_user = defaultdict(set)
    assert max(Counter(group_by_product.values()).values()) > 3
    for row in events:
        seen_by_user[row["user_id"]].add(row["product_id"])
    seen_by_user[None].clear()
    expected = []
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
        expected += [
            (user, rank, item, -score)
            for rank, (score, item) in enumerate(ranking[:4], 1)
        ]
    assert Counter(collect_sorted_rows(result_df)) == Counter(expected)
