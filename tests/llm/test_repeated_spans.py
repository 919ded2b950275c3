from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shoptrail.llm.reference_shards import shard_passages
from shoptrail.llm.repeated_spans import remove_repeated_spans
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from shoptrail.llm.words import VERBATIM, WordBatch
from shoptrail.storage.scratch import Scratch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    random_words,
    split_words,
    with_conflicting_columns,
)

passages_strategy = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", max_size=12)), max_size=6
)


def brute_force_repeated_spans(rows, width):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids, result = {}, Counter()
    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        ngrams = extract_ngrams(text) if doc_id is not None else ()
        duplicate_starts = (
            start for start, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        result[
            doc_id,
            len(kept_words) + len(removed_positions),
            len(removed_positions),
            " ".join(kept_words),
        ] += 1
    return result


def outcome(cleaned_df):
    rows = cleaned_df.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text))) for r in rows
    )


@settings(max_examples=300)
@given(passages_strategy, passages_strategy)
def test_matching_statistics_use_only_earlier_documents(references, probes):
    def to_arrays(rows):
        texts = pa.array([" ".join(letters) for _, letters in rows], pa.string())
        return WordBatch(texts, VERBATIM), np.array(
            [doc_id for doc_id, _ in rows], np.int64
        )

    def get_longest_suffix_length(doc_id, letters):
        earlier_text = "|".join(text for ref_id, text in references if ref_id < doc_id)
        return max(
            len(letters) - i
            for i in range(len(letters) + 1)
            if letters[i:] in earlier_text
        )

    match_lengths = SuffixAutomaton(*to_arrays(references)).matching_statistics(
        *to_arrays(probes)
    )
    assert match_lengths.tolist() == [
        get_longest_suffix_length(doc_id, text[: end + 1])
        for doc_id, text in probes
        for end in range(len(text))
    ]


@pytest.fixture(scope="module")
def crowded_rows():
    boilerplate = random_words(0, 30)
    base_doc = random_words(1, 80)
    long_doc = random_words(2, 5000)
    texts = [
        *(
            random_words(100 + i, i % 9)
            + boilerplate[i % 5 :]
            + random_words(500 + i, i % 7)
            for i in range(150)
        ),
        *(apply_random_edits(base_doc, seed, seed % 4) for seed in range(150)),
        *(random_words(seed, 60, vocabulary=2) for seed in range(60)),
        *(
            long_doc,
            apply_random_edits(long_doc, 0, 200),
            ["la"] * 3000,
            ["la"] * 12,
            ["la"] * 11,
        ),
    ]
    return [(i * 37 % 401 - 200, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("broadcast_bytes", [0, 30_000, 10**7])
def test_matches_brute_force_across_broadcast_thresholds(
    spark, crowded_rows, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr("shoptrail.llm.repeated_spans.PROBE_BYTES", 5000)
    cleaned_df = remove_repeated_spans(
        make_corpus(spark, crowded_rows), 12, 1000, broadcast_bytes
    )
    assert outcome(cleaned_df) == brute_force_repeated_spans(crowded_rows, 12)


def test_shared_passage_is_deduplicated_in_reference_shards(spark):
    rows = [
        (
            i,
            " ".join(
                random_words(i + 1, 30)
                + random_words(0, 60)
                + random_words(500 + i, 30)
            ),
        )
        for i in range(400)
    ]
    texts_df = make_corpus(spark, rows).selectExpr(
        "*", "xxhash64(text) AS text_hash", "0L AS offset"
    )
    with Scratch(spark) as scratch:
        references_df = shard_passages(texts_df, 50, 1000, scratch).where(
            "is_reference"
        )
        copies = references_df.where(
            col("text").contains(" ".join(random_words(0, 60)))
        ).collect()
    # One copy is keyed by its full text and the other by its n-grams.
    assert len(copies) == 2


def test_handles_edge_case_rows_and_minimum_span_length(spark):
    words = random_words(0, 120)
    rows = [
        (None, " ".join(words)),
        (1, "\n".join(words)),
        (1, " ".join(words[:70])),
        (2, " ".join(words[:49])),
        *[(3, f"Né  {' '.join(words[5:55])}\tend")] * 2,
        (4, " ".join(words).upper()),
        *enumerate(EDGE_CASE_TEXTS * 2, 5),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, rows), "n_words", "spans", "text_hash"
    )
    cleaned_df = remove_repeated_spans(documents_df)
    assert outcome(cleaned_df) == brute_force_repeated_spans(rows, 50)
    by_id = {row.doc_id: row for row in cleaned_df.collect()}
    assert (by_id[3].text, by_id[3].removed_spans) == ("Né  \tend", [(1, 51)])
    assert [
        by_id[doc_id].text for doc_id, _ in enumerate(EDGE_CASE_TEXTS, 5)
    ] == EDGE_CASE_TEXTS
    assert by_id[3].spans == by_id[3].text_hash == by_id[3]["odd.name"] == "mine"


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).collect() == []
