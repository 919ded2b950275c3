from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise
from random import Random
from statistics import median_high

import pytest

from shoptrail.operators.components import connected_components
from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.frames import create_local_df
from shoptrail.operators.itemsets import (
    find_frequent_itemsets,
    generate_pair_occurrences,
)
from shoptrail.operators.medians import compute_median_ratio, compute_upper_medians
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.propagation import propagate
from shoptrail.operators.repeats import flag_duplicates
from tests.support import assert_same_rows, collect_sorted_rows


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item, len(items))
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    return create_local_df(spark, rows, "basket bigint, item bigint, size bigint")


def random_baskets():
    rng = Random(3)
    return [set(rng.sample(range(12), rng.randint(1, 7))) for _ in range(25)]


def test_connected_components_handles_long_chain_hub_and_cycle(spark):
    chain = Random(1).sample(range(-100, 100), 200)
    hub_edges = [(2**62, leaf) for leaf in range(1_000, 1_050)]
    edges = [
        *pairwise(chain),
        *hub_edges,
        *hub_edges,
        (500, 501),
        (501, 502),
        (502, 500),
        (700, 700),
    ]
    expected = [
        *((node, -100) for node in chain if node != -100),
        *((node, 1_000) for node in (*range(1_001, 1_050), 2**62)),
        (501, 500),
        (502, 500),
    ]
    components = connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    )
    assert_same_rows(components.collect(), expected)


def test_propagation_with_salted_hubs_matches_reference(spark):
    rng = Random(4)
    edges = [
        (source, target, rng.random() / 3, rng.random())
        for target in range(40)
        for source in (0, 1, rng.randrange(40))
    ]
    values = dict.fromkeys(range(40), 0.5)
    for _ in range(6):
        contributions = Counter()
        for source, target, weight, constant in edges:
            contributions[target] += values[source] * weight + constant
        values = contributions
    edges_df = create_local_df(
        spark, edges, "source int, target int, weight double, constant double"
    )
    assert_same_rows(
        propagate(edges_df, 0.5, 6, links_per_lane=3).collect(), values.items()
    )


def test_pagerank_with_no_dangling_nodes_and_min_bigint_id(spark):
    min_id = -(2**63)
    nodes = create_local_df(
        spark, [(min_id, 1), (5, 3)], "node bigint, out_weight bigint"
    )
    ddl = "source bigint, target bigint, weight bigint"
    edges = create_local_df(spark, [(min_id, 5, 1), (5, min_id, 3)], ddl)
    assert_same_rows(
        pagerank(nodes, edges, 3, 0.85).collect(), [(min_id, 1, 0.5), (5, 3, 0.5)]
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_each_frequent_pair_occurrence_is_generated_once(spark, min_baskets):
    baskets = random_baskets()
    expected = defaultdict(list)
    for index, items in enumerate(baskets):
        for pair in combinations(sorted(items), 2):
            expected[pair].append(index)
    actual = defaultdict(list)
    occurrences = generate_pair_occurrences(
        make_basket_items_df(spark, baskets), min_baskets, items_per_tile=2
    )
    for basket_id, *pair in collect_sorted_rows(occurrences):
        actual[tuple(sorted(pair))].append(basket_id)

    def filter_frequent(pairs):
        return {
            pair: basket_ids
            for pair, basket_ids in pairs.items()
            if len(basket_ids) >= min_baskets
        }

    assert filter_frequent(actual) == filter_frequent(expected)


def test_full_catalog_basket_generates_no_infrequent_pairs(spark):
    baskets = [range(4_000), *({item, item + 1} for item in range(0, 4_000, 2))]
    assert (
        generate_pair_occurrences(make_basket_items_df(spark, baskets), 2).count()
        == 2 * 2_000
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    baskets = random_baskets()
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, 8)
        for subset in combinations(sorted(items), size)
    )
    actual = find_frequent_itemsets(make_basket_items_df(spark, baskets), 3).collect()
    assert_same_rows(
        actual, [(list(items), count) for items, count in counts.items() if count >= 3]
    )


def test_upper_medians_handle_hot_keys_small_groups_and_nulls(spark):
    rng = Random(5)
    groups = {
        "hot": [rng.randrange(900) for _ in range(2_000)],
        "pair": [1, 2],
        None: [7, 7, 3],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians = compute_upper_medians(
        create_local_df(spark, rows, "key string, value int"), ["key"], "value"
    )
    assert dict(medians.collect()) == {
        key: median_high(values) for key, values in groups.items()
    }


def test_median_ratio_compares_two_phases_of_any_measurement(spark):
    timings = [
        *(("scan", "before", seconds) for seconds in (0.9, 0.0312, 0.03)),
        ("scan", "after", 0.0125),
        ("join", "before", 2.0),
        ("join", "after", 0.0),
        ("sort", "before", 1.0),
        ("idle", "other", 1.0),
    ]
    df = create_local_df(spark, timings, "step string, phase string, seconds double")
    assert collect_sorted_rows(
        compute_median_ratio(df, "step", "phase", "seconds", ("before", "after"))
    ) == [
        ("join", 2.0, 0.0, None),
        ("scan", 0.0312, 0.0125, Decimal("2.50")),
        ("sort", 1.0, None, None),
    ]


def test_flag_duplicates_is_null_safe_and_returns_first_occurrence_values(spark):
    rows = [
        (None, 1, 3, "c"),
        (None, 1, 2, "b"),
        (1, None, 4, "d"),
        (None, None, 1, "a"),
    ]
    df = create_local_df(spark, rows, "x int, y int, seq int, tag string")
    flagged_df = flag_duplicates(df, ["x", "y"], "seq", recall=["tag"])
    assert flagged_df.count() == 4
    assert collect_sorted_rows(
        flagged_df.where("is_repeat"), "seq", "first_seq", "first_tag"
    ) == [(3, 2, "b")]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
