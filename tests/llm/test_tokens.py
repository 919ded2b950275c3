from __future__ import annotations

import json
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import tokens
from shoptrail.llm.token_counts import TokenLedger, count_tokens
from shoptrail.llm.tokens import Vocabulary
from shoptrail.operators.frames import create_local_df
from shoptrail.storage.table_store import TableStore
from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_conflicting_columns

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")

FRAGMENTS = [
    *"aZ9 .,'\n\t\r!éΣςİßя中😀\u00a0\u0301\u2003\u0085\x00ªǅ",
    *("  ", "'s", "'LL", " the", "...", "<|endoftext|>", "<|startoftext|>"),
]


@cache
def library(name: str) -> tuple[Vocabulary, Tokenizer]:
    vocabulary = Vocabulary.load(name)
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


def assert_same_ids(vocabulary, tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*library(name), texts)


def test_token_ids_are_independent_of_word_cache(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    for seed in range(4):
        assert_same_ids(
            *library(TOKENIZER_FILES[0]),
            [" ".join(random_words(seed, 200, 60)), *EDGE_CASE_TEXTS],
        )


def test_unknown_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(library(TOKENIZER_FILES[1])[0].definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary("prefixed", json.dumps(definition))
    assert_same_ids(
        vocabulary, Tokenizer.from_str(vocabulary.definition), ["one, two.", None]
    )


def counts(spark, *rows):
    ddl = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"
    return create_local_df(spark, rows, ddl)


def totals(ledger):
    return {tuple(row[:3]): tuple(row[3:]) for row in ledger.totals().collect()}


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path)
    initial_rows = [
        (1, "a", "en", "v1", 10),
        (2, "a", "en", "v1", 20),
        (3, "b", "de", "v1", 5),
    ]
    ledger.commit(
        "1",
        counts(spark, *initial_rows, (1, "a", "en", "v2", 11), (3, "b", "de", "v2", 6)),
    )
    updates_df = counts(spark, (1, "c", None, "v1", 12))
    ledger.commit(
        "2",
        updates_df,
        create_local_df(spark, [(3,), (3,), (99,), (None,)], "doc_id bigint"),
    )
    assert totals(ledger) == {
        ("a", "en", "v1"): (1, 20),
        ("c", None, "v1"): (1, 12),
        ("a", "en", "v2"): (1, 11),
    }
    reinserted_df = counts(spark, (1, "a", "en", "v1", 1), (3, "a", "en", "v1", 2))
    ledger.commit("3", reinserted_df, deletes=reinserted_df)
    assert totals(ledger) == {("a", "en", "v1"): (3, 23)}


def test_commit_is_idempotent_across_crashes_and_retries(spark, tmp_path, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped before the commit")

    batch_df = counts(spark, (None, "a", "en", "v", 7))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "publish", fail_publish)
        TokenLedger(spark, tmp_path).commit("only", batch_df)
    assert totals(TokenLedger(spark, tmp_path)) == {}
    assert TokenLedger(spark, tmp_path).commit("only", batch_df)
    assert not TokenLedger(spark, tmp_path).commit("only", batch_df)
    assert totals(TokenLedger(spark, tmp_path)) == {("a", "en", "v"): (1, 7)}


def test_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    ledger = TokenLedger(spark, tmp_path)
    assert ledger.commit("empty", counts(spark)) and totals(ledger) == {}
    rows = [
        (1, None, None, None, 3),
        (1, None, None, None, 9),
        (2, None, None, None, None),
    ]
    ledger.commit(
        "odd",
        with_conflicting_columns(counts(spark, *rows, *rows), "n_documents", "version"),
    )
    assert totals(ledger) == {(None, None, None): (2, 9)}
    ledger.commit("revised", counts(spark, (1, None, None, None, 4)))
    assert totals(ledger) == {(None, None, None): (2, 4)}


def test_counts_tokens_for_every_row_without_truncation(spark):
    vocabulary, tokenizer = library(TOKENIZER_FILES[0])
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(0, 30_000)), "x"]
    rows = [(i // 2, text, None, "s") for i, text in enumerate(texts)]
    documents_df = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    counts_df = count_tokens(
        with_conflicting_columns(documents_df, "n_tokens"), vocabulary
    )
    assert Counter(row.n_tokens for row in counts_df.collect()) == Counter(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )
    assert count_tokens(documents_df.limit(0), vocabulary).collect() == []
