from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm import queries
from shoptrail.llm.attention import GatedAttention
from shoptrail.llm.passages import MAX_PASSAGES, encode_passages
from shoptrail.llm.quality import QualityClassifier
from shoptrail.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def make_corrupted_text(seed, passage_index):
    """Generate eight passages of text, corrupting the one at `passage_index` unless it is None."""
    words = random_words(seed, 8 * 64)
    if passage_index is not None:
        words[64 * passage_index : 64 * passage_index + 64] = ["BUY!!"] * 64
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 4))
    offsets = np.array([0, 1, 4, 9])
    targets = np.array([1, 0, 1])
    model = GatedAttention.untrained(features, rng)

    def compute_loss():
        probabilities = model.forward(features, offsets).chance
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(features, offsets, targets).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    rows = [
        (seed, make_corrupted_text(seed, None if seed % 2 else seed // 2 % 8))
        for seed in range(80)
    ]
    labels_df = labels(spark, [(seed, seed % 2) for seed, _ in rows])
    classifier = QualityClassifier.fit(make_corpus(spark, rows), labels_df)
    test_df = make_corpus(
        spark, [(1, make_corrupted_text(101, None)), (2, make_corrupted_text(102, 5))]
    )
    clean, corrupted = classifier.score(test_df).collect()
    assert corrupted.score < 0.3 and clean.score > 0.7
    assert np.argmax(corrupted.attention) == 5 and sum(
        corrupted.attention
    ) == pytest.approx(1)
    assert classifier.keep_good(test_df).collect() == test_df.collect()[:1]


def test_encoding_includes_end_of_long_text():
    text = " ".join(random_words(0, 300_000))
    features, offsets = encode_passages(pa.array([f"{text} a", f"{text} $"]))
    assert offsets.tolist() == [0, MAX_PASSAGES, 2 * MAX_PASSAGES]
    assert (features[MAX_PASSAGES - 1] != features[-1]).any()


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    documents_df, labels_df = (
        queries.read_table(spark, sample.path, t) for t in ("documents", "labels")
    )
    scores = sorted(queries.quality_scores(spark, sample.path).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in scores
        if r.held_out and r.doc_id in true_labels
    ]
    assert len(scores) == documents_df.count() and np.mean(is_correct) >= 0.97

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores


def test_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, "some words"),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, rows), "score", "label", "quality", "features"
    )
    dirty_labels_df = labels(
        spark, [(0, 1), (1, 0), (3, 1), (3, 1), (4, 0), (4, 1), (5, None), (None, 0)]
    )
    for labels_df in (dirty_labels_df, dirty_labels_df.limit(0)):
        classifier = QualityClassifier.fit(documents_df, labels_df)
        scores = [row.score for row in classifier.score(documents_df).collect()]
        assert (
            scores[:3] == [0, 0, 0] and scores[3] > 0.7 and scores[:6] == scores[6:12]
        )
        assert all(0 <= score <= 1 for score in scores) and len(scores) == len(rows)
        assert classifier.score(make_corpus(spark, [])).collect() == []
