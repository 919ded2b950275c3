"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "a\u00a0b\u2003c \x00 İß 😀 \ufeff",
    "é" * 5000,
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the columns `odd.name`, `row` and `names`, all set to "mine", to test name handling."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in ("odd.name", "row", *names))
    )


def random_words(seed: int, num_words: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    rng, edited = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"e{rng.randrange(10**9)}"
    return edited


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
