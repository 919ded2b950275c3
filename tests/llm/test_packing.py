from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import packing, queries
from shoptrail.llm.packing_plan import plan_sequences
from shoptrail.llm.tokens import Vocabulary
from shoptrail.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE)


def encode_texts(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


def sequence_lengths(pieces, capacity):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 9) | st.integers(0, 10**12)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts, at_most_half_full = Counter(), 0
    for pieces, num_sequences in plan_sequences(histogram, 40):
        assert 0 < sum(pieces.elements()) <= 40 and num_sequences > 0
        assigned_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
        at_most_half_full += num_sequences * (sum(pieces.elements()) <= 20)
    assert assigned_counts == Counter(histogram) and at_most_half_full <= 1


def test_exact_fit_uses_fewer_sequences_than_best_fit_decreasing():
    # Best-fit decreasing needs eleven sequences for this input.
    plan = plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)
    assert plan == [(Counter([51, 26, 23]), 6), (Counter([27, 27, 23, 23]), 3)]


def test_packing_is_near_optimal_on_sample_data(spark, sample, vocabulary):
    documents = queries.read_table(spark, sample.path, "documents").collect()
    expected = [
        (row.doc_id, start // 2048, start, len(chunk), zlib.crc32(chunk))
        for row, ids in zip(
            documents, encode_texts(vocabulary, [row.text for row in documents])
        )
        for start in range(0, len(ids), 2048)
        for chunk in [np.array(ids[start : start + 2048], "<u4")]
    ]
    pieces = queries.packed_sequences(spark, sample.path).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = sequence_lengths(pieces, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        *(" ".join(random_words(n, n)) for n in range(40)),
    ]
    texts += ["same length"] * 200
    documents_df = with_conflicting_columns(
        make_corpus(spark, enumerate(texts)), "length", "piece"
    )
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents_df, vocabulary, 32), 32
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(restored.values()) == encode_texts(vocabulary, texts)


def test_handles_null_duplicate_empty_and_oversized_pieces(spark):
    rows = [(None, 0, 3), (1, 0, 3), (1, 0, 3), (1, None, 10), (2, 0, None), (3, 0, 0)]
    pieces_df = create_local_df(spark, rows, "doc_id bigint, piece int, length bigint")
    packed = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "lane", "rank"), 10
    ).collect()
    assert sorted(
        sequence_lengths([piece for piece in packed if piece.length], 10)
    ) == [9, 10]
    assert [piece.sequence_id for piece in packed if not piece.length] == [None, None]
    assert {piece.rank for piece in packed} == {"mine"}
    assert packing.pack_pieces(pieces_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="lengths"):
        packing.pack_pieces(pieces_df, 9)
