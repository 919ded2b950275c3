from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.decontamination import (
    MAX_BENCHMARK_BYTES,
    NgramIndex,
    decontaminate,
    find_contamination,
)
from shoptrail.llm.words import WordBatch
from shoptrail.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    lower_ascii,
    random_words,
    with_conflicting_columns,
)
from tests.support import session_settings

BENCHMARK_ITEM = random_words(1, 20)

text_strategy = st.none() | st.text("aAb É.\n_", max_size=25)


def benchmark(spark, *items):
    return create_local_df(spark, items, "item_id bigint, text string")


def brute_force_overlap(text, items, ngram_size):
    def tokenize(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def collect_overlaps(documents, items, ngram_size):
    schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, item)) for item in items], schema
    )
    overlaps = (
        NgramIndex(table, ngram_size)
        .overlap(pa.array(documents, pa.string()))
        .to_pylist()
    )
    return [(row["n_words"], row["n_hit"], row["item_ids"]) for row in overlaps]


@settings(max_examples=300)
@given(
    st.lists(text_strategy),
    st.lists(st.tuples(st.sampled_from(["9", "10", None]), text_strategy)),
)
def test_index_matches_brute_force(documents, items):
    assert collect_overlaps(documents, items, 3) == [
        brute_force_overlap(text, items, 3) for text in documents
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda _, starts, widths: np.zeros(len(starts), np.uint64)
    )
    items = [("1", "a b c"), ("2", "c c")]
    assert collect_overlaps(["c b a", "b a b c"], items, 3) == [
        (3, 0, []),
        (4, 3, ["1"]),
    ]


def test_repeated_ngrams_avoid_pairwise_matching():
    items = [(str(item_id), "la " * 5000) for item_id in range(10)]
    assert collect_overlaps(["la " * 300_000], items, 13) == [
        (300_000, 300_000, list("0123456789"))
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    def make_padded_text(num_words):
        return " ".join(random_words(2, num_words - 13) + BENCHMARK_ITEM[4:17])

    rows = [
        (1, make_padded_text(260)),
        (2, make_padded_text(261)),
        (3, " ".join(BENCHMARK_ITEM[:12])),
        (4, make_padded_text(400_000)),
    ]
    items = benchmark(
        spark, (10, " ".join(BENCHMARK_ITEM).upper()), (9, ", ".join(BENCHMARK_ITEM))
    )
    actual = find_contamination(make_corpus(spark, rows), items).orderBy("doc_id")
    assert actual.select("n_words", "n_hit", "item_ids", "contaminated").collect() == [
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (12, 0, [], False),
        (400_000, 13, ["10", "9"], False),
    ]
    assert sorted(decontaminate(make_corpus(spark, rows), items).collect()) == rows[1:]


def test_span_removal_preserves_other_text_and_columns(spark):
    rows = [
        (None, "Éa: Two-Words!\nand two words"),
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, rows), "n_hit", "clean_text"
    )
    items = benchmark(spark, (None, "two words"), (1, None), (2, "?"))
    cleaned = decontaminate(documents, items, remove="spans")
    assert cleaned.columns == documents.columns
    assert cleaned.collect() == [
        (None, "Éa: !\nand ", *["mine"] * 4),
        *documents.collect()[1:],
    ]
    assert find_contamination(documents, items).first().hit_spans == [(1, 3), (4, 6)]


@pytest.mark.parametrize("limit", [MAX_BENCHMARK_BYTES, 5])
def test_empty_tables(spark, limit):
    documents = make_corpus(spark, [(1, "some words")])
    items = benchmark(spark, (1, "some words"))
    assert (
        find_contamination(
            make_corpus(spark, []), items, max_benchmark_bytes=limit
        ).collect()
        == []
    )
    assert (
        decontaminate(documents, benchmark(spark), max_benchmark_bytes=limit).count()
        == 1
    )


def test_sharded_benchmark_matches_unsharded_and_limits_broadcast_size(
    spark, monkeypatch
):
    words = random_words(3, 80)
    overlapping = [(n, " ".join(words[10 * n : 10 * n + 20])) for n in range(6)]
    items = benchmark(
        spark, *overlapping, overlapping[0], (None, "x"), (0, "é" * 5), (9, None)
    )
    rows = [
        (1, " ".join(words)),
        (None, " ".join(words[5:41])),
        *enumerate(EDGE_CASE_TEXTS),
    ] * 2
    documents = with_conflicting_columns(
        make_corpus(spark, rows), "key", "value", "task", "_lane", "n_hit"
    )
    jobs = find_contamination, decontaminate, partial(decontaminate, remove="spans")
    expected = [sorted(map(repr, job(documents, items).collect())) for job in jobs]

    shard_sizes = []
    original_init = NgramIndex.__init__

    def spy_init(index, shard, ngram_size):
        shard_sizes.append(sum(shard["size"].to_pylist()))
        original_init(index, shard, ngram_size)

    monkeypatch.setattr(NgramIndex, "__init__", spy_init)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = [
            job(documents, items, max_benchmark_bytes=400).collect() for job in jobs
        ]
    assert [sorted(map(repr, result)) for result in actual] == expected
    assert len(shard_sizes) >= 2 * len(jobs)
    assert max(shard_sizes) <= 400 + max(len(text) for _, text in overlapping)
