from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.operators.frames import create_local_df
from shoptrail.sql_definitions import get_sql_definition
from shoptrail.storage.scratch import materialize
from tests.llm.support import apply_random_edits

TABLES = ("documents", "benchmark", "labels", "pages")


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.url_verdicts, queries.repeated_spans]
)
def test_query_matches_sql_definition(spark, sample, query):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{sample.path}/{table}.parquet").create_view(table)
        expected = conn.sql(get_sql_definition(query))
        actual = query(spark, sample.path)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_each_stage_removes_only_targeted_content(spark, sample):
    documents, benchmark, labels, _ = (
        queries.read_table(spark, sample.path, t) for t in TABLES
    )
    uncontaminated = queries.benchmark_overlap(spark, sample.path).where(
        "n_hit = 0 AND n_words > 300"
    )
    high_quality = documents.join(labels.where("quality = 1"), "doc_id").join(
        uncontaminated, "doc_id"
    )
    first, second = (
        high_quality.where("text NOT RLIKE '[0-9]'")
        .orderBy("doc_id")
        .select("text")
        .take(2)
    )
    items = [row.text for row in benchmark.orderBy("item_id").take(4)]
    # The spam text and the email address are synthetic.
    texts = [
        first.text,
        "BUY!! NOW!! " * 100,
        " ".join(apply_random_edits(first.text.split(" "), 0, 1)),
        "\n".join(items),
        f"{second.text} ada@example.com",
        None,
    ]
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs, ids_per_stage = create_local_df(spark, rows, documents.schema.toDDL()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample.path))
        assert docs.dtypes == documents.dtypes
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4]]
    masked = f"{second.text} <EMAIL>"
    assert sorted(docs.collect()) == [rows[0], (4, masked, "en", "web", len(masked))]


def test_pipeline_packs_most_sample_documents(spark, sample_root):
    segments = corpus_pipeline.run(spark, str(sample_root / "sf0.001")).collect()
    assert 130 < len({segment.doc_id for segment in segments}) < 190
    assert all(len(segment.token_ids) == 4 * segment.length for segment in segments)
    assert max(segment.offset + segment.length for segment in segments) == 2048


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for table in TABLES:
        empty_df = queries.read_table(spark, sample.path, table).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
