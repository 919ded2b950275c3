"""Queries that run the corpus operators on a data directory, replacing long outputs with digests.

The directory holds Parquet tables: `documents` (doc_id, text, lang, source, n_chars), `benchmark`
(item_id, text), `labels` (doc_id, quality), `pages` (page_id, url) and `embeddings` (vec_id,
embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    ifnull,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shoptrail.llm import packing
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.near_duplicates import near_duplicate_groups
from shoptrail.llm.neighbours import NeighbourIndex
from shoptrail.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from shoptrail.llm.quality import MIN_SCORE, QualityClassifier
from shoptrail.llm.repeated_spans import remove_repeated_spans
from shoptrail.llm.tokens import Vocabulary
from shoptrail.llm.url_filter import ALLOW, BLOCK, UrlFilter
from shoptrail.operators.frames import create_local_df

TOKENIZER_FILE = "word_bpe_49k.json"

# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the quality classifier's 25% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_classifier(spark: SparkSession, sf_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the training split of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return QualityClassifier.fit(read_table(spark, sf_dir, "documents"), labels)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and verdict."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = UrlFilter.build(rules).judge(read_table(spark, sf_dir, "pages"))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4
    )


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a text digest."""
    normalized_text = trim(regexp_replace(ifnull("text", lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 20 == 0)
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's position."""
    documents = read_table(spark, sf_dir, "documents")
    pieces = packing.tokenize_into_pieces(documents, Vocabulary.load(TOKENIZER_FILE))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    classifier = fit_quality_classifier(spark, sf_dir)
    return classifier.score(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
