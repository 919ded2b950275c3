"""Test graph scores and category paths against pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby, pairwise, product
from random import Random
from statistics import fmean

import pytest

from shoptrail.mining import graphs, paths
from shoptrail.operators.frames import create_local_df
from tests.support import assert_same_rows, event, make_fact_table


@pytest.fixture(params=["rough", "sample"])
def facts(request):
    return request.getfixturevalue(request.param).facts


def group_by_session(facts, *event_types):
    sessions = defaultdict(list)
    for row in sorted(facts.collect(), key=lambda row: (row.event_time, row.event_id)):
        if row.event_type in event_types:
            sessions[row.user_id, row.user_session].append(
                (row.product_id, row.event_type)
            )
    return list(sessions.values())


def test_pagerank_matches_reference_power_iteration(facts):
    sessions = [
        [item for item, _ in session] for session in group_by_session(facts, "view")
    ]
    nodes = {item for session in sessions for item in session}
    transitions = (pair for session in sessions for pair in pairwise(session))
    edges = [(src, dst) for src, dst in transitions if src != dst]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual = graphs.product_pagerank(facts).collect()
    assert_same_rows(
        actual,
        [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes],
    )
    assert sum(row.score for row in actual) == pytest.approx(1)


def test_purchase_probability_matches_reference_value_iteration(facts):
    transitions = defaultdict(list)
    for session in group_by_session(facts, "view", "cart", "purchase"):
        for state, target in pairwise([*session, (None, "exit")]):
            if state[1] != "purchase":
                transitions[state].append(target)
    probabilities = {}
    for _ in range(10):
        probabilities = {
            state: fmean(
                probabilities.get(target, target[1] == "purchase") for target in targets
            )
            for state, targets in transitions.items()
        }
    expected = [
        (*state, len(targets), probabilities[state])
        for state, targets in transitions.items()
    ]
    assert_same_rows(graphs.purchase_path_probability(facts).collect(), expected)


def test_pruning_long_session_preserves_all_paths(spark):
    rng = Random(2)
    phases = [(0, 1), (1, 2, 3), (4,), (2, 5), (3,), (0, 5), (6,), (1, 6)]
    sequence = [rng.choice(phase) for phase in phases for _ in range(300)]
    facts = make_fact_table(
        spark, [event(product_id=category) for category in sequence]
    )
    products = create_local_df(
        spark, zip(range(7), range(7)), "product_id bigint, category_id bigint"
    )

    def is_subsequence(path):
        steps = (category for category, _ in groupby(sequence))
        return all(category in steps for category in path)

    candidates = (
        path for length in (2, 3, 4) for path in product(range(7), repeat=length)
    )
    expected = [
        (">".join(map(str, path)), len(path), 1)
        for path in candidates
        if is_subsequence(path)
    ]
    actual = paths.frequent_category_paths(
        facts, products, min_sessions=1, min_share=Fraction(0)
    )
    assert_same_rows(actual.collect(), expected)
    assert len(paths.build_category_sequences(facts, products).first().trail) < 50
