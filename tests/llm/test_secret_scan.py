"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, cos, lit, sin

from shoptrail.llm.forest import Forest
from shoptrail.llm.secret_features import DICTIONARY
from shoptrail.llm.secret_scan import SecretScanner, find_candidates
from shoptrail.operators.frames import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns

FAKE_SECRET_KEY = "q7Zt2LmX9vRb4KcW8nYd"


def findings(spark, seed):
    """Generate labelled candidates. Each false positive differs only in value, context or path."""
    rng, rows = random.Random(seed), []
    for _ in range(150):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 40))
        )
        rows += [
            *[(1, f"password = '{key}'", "src/app.py")] * 2,
            (0, f"password = '{'_'.join(rng.choices(DICTIONARY, k=3))}'", "src/app.py"),
            (0, f"checksum = '{key}'", "src/app.py"),
            (0, f"password = '{key}'", "tests/app.py"),
        ]
    snippets_df = create_local_df(
        spark, rows, "doc_id bigint, text string, file string"
    )
    return find_candidates(snippets_df, "file").withColumn(
        "is_secret", col("doc_id") == 1
    )


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(findings(spark, 0))


def test_finds_candidate_values_and_offsets(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    text = (
        f'😀 a="{FAKE_SECRET_KEY}", b: short, db=pg://me:hunter2@host.invalid {FAKE_SECRET_KEY}\n{pem_block} '
        "averyveryverylongplainword https://host.invalid/page"
    )
    candidates = find_candidates(make_corpus(spark, [(1, text)])).collect()
    assert [row.value for row in candidates] == [
        FAKE_SECRET_KEY,
        "hunter2",
        FAKE_SECRET_KEY,
        pem_block,
    ]
    assert all(text[row.start : row.end] == row.value for row in candidates)


def test_accuracy_on_held_out_findings(spark, scanner):
    scored_df = scanner.score(findings(spark, 1))
    is_correct = col("is_secret") == (col("doc_id") == 1)
    assert scored_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.98


def test_forest_expression_matches_mllib_probabilities(spark):
    features = array(*(sin(col("id") * factor) for factor in (1, 2.7, 9.1)))
    label = sin("id") + cos(col("id") * 2.7) > 0
    train_df = spark.range(300).select(features.alias("features"), label.alias("label"))
    forest = Forest.fit(train_df, trees=5, depth=4, seed=3)

    vectors_df = (
        train_df.repartition(1)
        .sortWithinPartitions("features")
        .select(
            "features",
            array_to_vector("features").alias("v"),
            col("label").cast("double"),
        )
    )
    model = RandomForestClassifier(
        featuresCol="v",
        numTrees=5,
        maxDepth=4,
        featureSubsetStrategy="onethird",
        seed=3,
    ).fit(vectors_df)
    error = F.abs(vector_to_array("probability")[1] - forest.chance(col("features")))
    assert model.transform(vectors_df).agg(F.max(error)).first()[0] < 1e-12


def test_scans_and_masks_edge_case_rows_without_python_udfs(spark, scanner, capsys):
    padding = "word " * 200_000
    text = f"{padding}\nchecksum = '{FAKE_SECRET_KEY}'\npassword = '{FAKE_SECRET_KEY}'"
    rows = [
        (None, text),
        (None, text),
        (0, "sha=" + "7" * 500_000),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents_df = with_conflicting_columns(
        make_corpus(spark, rows), "value", "score", "path", "start"
    )
    findings_df = scanner.scan(documents_df)
    assert [row.is_secret for row in findings_df.collect()] == [
        False,
        True,
        False,
        True,
        False,
    ]
    assert [row.text for row in scanner.mask(documents_df).collect()] == [
        *[f"{padding}\nchecksum = '{FAKE_SECRET_KEY}'\npassword = '<SECRET>'"] * 2,
        *(text for _, text in rows[2:]),
    ]
    assert scanner.scan(make_corpus(spark, [])).collect() == []
    findings_df.explain(extended=True)
    assert not re.search("Python|Arrow|UDF|Exchange", capsys.readouterr().out)


def test_flags_all_candidates_when_trained_without_labels(spark):
    candidates_df = find_candidates(
        make_corpus(spark, [(1, f"checksum={FAKE_SECRET_KEY}")])
    )
    scanner = SecretScanner.fit(candidates_df.withColumn("is_secret", lit(None)))
    assert scanner.score(candidates_df).select("score", "is_secret").collect() == [
        (1.0, True)
    ]
