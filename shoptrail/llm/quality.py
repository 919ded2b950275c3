"""A quality classifier that learns attention weights over passages from document-level labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from shoptrail.llm import arrays
from shoptrail.llm.attention import GatedAttention
from shoptrail.llm.passages import NUM_FEATURES, encode_passages
from shoptrail.llm.tasks import make_text_udf

MIN_SCORE = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from 0 to 1, using only the text.

    A null text, or one without words, scores 0. A classifier fitted with no training examples
    has no model and scores all other texts 1, so that nothing is rejected without evidence.
    """

    model: GatedAttention | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 8000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train a model to predict `labels.quality` (0 or 1) from `text`, joined on `doc_id`.

        Up to `max_documents` labelled documents are sampled by hash. Executors encode all their
        passages, and at most 16 kB of features per document is collected for training. Null
        labels, ids with conflicting labels and texts without words are ignored. Duplicate rows
        count once.
        """
        sampled_labels = (
            labels.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
            .where(col("label").isin(0, 1))
            .join(documents.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id", lit(seed)))
            .limit(max_documents)
        )
        encode_udf = make_text_udf(
            documents.sparkSession, _encode_binary_features, "binary"
        )
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "label", encode_udf("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        data, byte_offsets = arrays.to_bytes_and_offsets(
            examples["features"].combine_chunks()
        )
        features = data.view(np.float16).reshape(-1, NUM_FEATURES)
        if not len(features):
            return cls(None)
        targets = examples["label"].to_numpy()[np.diff(byte_offsets) > 0]
        offsets = np.unique(byte_offsets) // features[0].nbytes
        return cls(GatedAttention.fit(features, offsets, targets, seed))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score` and `attention` (the weight of each passage, in text order).

        Rows are scored independently, without a shuffle. All rows and other columns are preserved.
        """
        prediction = self._verdict(documents.sparkSession)
        return documents.withColumns(
            {name: prediction[name] for name in ("score", "attention")}
        )

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return the rows that score at least `min_score`, unchanged."""
        return documents.where(
            self._verdict(documents.sparkSession)["score"] >= min_score
        )

    def _verdict(self, spark: SparkSession) -> Column:
        return_type = "struct<score: double, attention: array<double>>"
        return make_text_udf(spark, self._judge, return_type)("text")

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        features, offsets = encode_passages(texts)
        num_passages = np.diff(offsets)
        scores = (num_passages > 0).astype(float)
        attention = 1 / num_passages.repeat(num_passages)
        if self.model and len(features):
            output = self.model.forward(features, np.unique(offsets))
            # Round off floating-point noise, which depends on the other texts in the batch.
            scores[num_passages > 0], attention = (
                output.chance.round(9),
                output.attention,
            )
        return arrays.struct_array(
            score=scores, attention=arrays.list_array(attention, offsets)
        )


def _encode_binary_features(texts: pa.Array) -> pa.Array:
    features, offsets = encode_passages(texts)
    return arrays.binary_array(features.ravel(), offsets * NUM_FEATURES).cast(
        pa.binary()
    )
