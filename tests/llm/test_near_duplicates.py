from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.llm import confirmation, near_duplicates, queries
from shoptrail.llm.chosen_path import ChosenPathLSH
from shoptrail.llm.groups import replicate_into_tiles
from shoptrail.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    lower_ascii,
    random_words,
    split_words,
    with_conflicting_columns,
)


def brute_force_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in shingles
    )


def test_sample_matches_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample.path, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.near_duplicates(spark, sample.path).collect()
    ) == brute_force_near_duplicates(rows, 4)


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    chain_words = random_words(0, 400)
    long_doc = random_words(1, 200_000)
    texts = [
        *(
            random_words(seed, num_words)
            for seed in range(10, 60)
            for num_words in (104, 84 - seed % 2)
        ),
        *(chain_words[start : start + 100] for start in range(0, 300, 10)),
        long_doc,
        apply_random_edits(long_doc, 0, 1000),
        *(
            ["One", "two"],
            ["one\ttwo"],
            ["É"],
            ["é"],
            ["la"] * 9,
            ["la"] * 90,
            ["la"] * 4,
        ),
    ]
    rows = list(
        enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -20)
    )
    documents = with_conflicting_columns(
        make_corpus(spark, rows), "node", "digest", "kept", "component_id"
    )
    assert sorted(
        near_duplicate_groups(documents).collect()
    ) == brute_force_near_duplicates(rows, 5)


def test_splitting_large_cluster_preserves_connectivity(spark, monkeypatch):
    monkeypatch.setattr(confirmation, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 100)
    base = random_words(0, 150)
    footer = random_words(1, 60)
    variants = [apply_random_edits(base, seed, 1 + seed % 7) for seed in range(200)]
    distant_variants = [
        apply_random_edits(variant, 1000 + seed, 2)
        for seed, variant in enumerate(variants[::3])
    ]
    distant_variants += [base[offset:] for offset in range(5, 75, 5)]
    distant_variants += [variant[:-20] for variant in variants[::9]]
    templated = [
        random_words(100 + seed // 2, 25 + seed % 2) + footer for seed in range(200)
    ]
    rows = list(
        enumerate(
            map(" ".join, [*distant_variants, *variants, *templated, *[base] * 100])
        )
    )
    groups = near_duplicate_groups(
        make_corpus(spark, rows), paths=ChosenPathLSH(leaf_size=25)
    )
    assert sorted(groups.collect()) == brute_force_near_duplicates(rows, 5)


def test_large_cluster_just_below_threshold_skips_pairwise_comparison(
    spark, monkeypatch
):
    original_link_in_tiles = confirmation._link_in_tiles
    tiled_row_counts = []

    def spy_link_in_tiles(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_link_in_tiles(tiled_df, *args)

    monkeypatch.setattr(confirmation, "_link_in_tiles", spy_link_in_tiles)
    monkeypatch.setattr(confirmation, "FEW_BLOCKS", 1)
    rows = [
        (i, " ".join(random_words(0, 130) + random_words(i + 1, 20)))
        for i in range(3000)
    ]
    assert near_duplicate_groups(make_corpus(spark, rows)).where("kept").count() == 3000
    assert tiled_row_counts == [0]


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(random_words(0, 100))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    documents = with_conflicting_columns(make_corpus(spark, rows), "place", "kept")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert Counter(deduplicated.collect()) == Counter(documents.collect()[2:])


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        ChosenPathLSH(recall=0.9).trees
        < ChosenPathLSH().trees
        < ChosenPathLSH(threshold=0.6).trees
    )
    assert ChosenPathLSH(threshold=1).trees == 1
    with pytest.raises(ValueError):
        ChosenPathLSH(recall=1)


def test_tiles_have_bounded_size_and_cover_all_left_right_pairs(spark):
    df = spark.range(400).withColumn("key", (col("id") < 300).cast("int"))
    row_weight = lit(Decimal("0.05"))
    side_weights = when(col("id") < 120, row_weight), when(col("id") >= 100, row_weight)
    tiles = defaultdict(set)
    for row in replicate_into_tiles(df, "key", "id", *side_weights).collect():
        tiles[row.key, row.tile].add(row.id)
    covered_pairs = {pair for ids in tiles.values() for pair in product(ids, ids)}
    assert covered_pairs >= set(product(range(120), range(100, 300)))
    assert {key for key, _ in tiles} == {1} and max(map(len, tiles.values())) < 70
