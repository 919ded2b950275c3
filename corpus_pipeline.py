"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns. `sf_dir` is a data directory with the layout described in `shoptrail.llm.queries`.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptrail.llm import packing
from shoptrail.llm.decontamination import decontaminate
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.personal_data import mask_personal_data
from shoptrail.llm.queries import TOKENIZER_FILE, fit_quality_classifier, read_table
from shoptrail.llm.tokens import Vocabulary
from shoptrail.session import get_session
from shoptrail.storage.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    return fit_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on 5-word shingles), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute `n_chars`."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and position.

    Use `packing.assemble_sequences` to concatenate the pieces into sequences.
    """
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs, Vocabulary.load(TOKENIZER_FILE))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", mask_people),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is checkpointed as Parquet on shared storage, so executor loss never
    recomputes an earlier stage. A checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new Parquet folder, for one row per sequence")
    args = parser.parse_args()
    packing.assemble_sequences(run(get_session(), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
