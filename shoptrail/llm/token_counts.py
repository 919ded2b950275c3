"""Token totals by source, language and tokenizer version, maintained with signed deltas."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from shoptrail.llm.tasks import make_text_udf
from shoptrail.llm.tokens import Vocabulary
from shoptrail.operators.frames import create_local_df, union_all
from shoptrail.schemas import Table
from shoptrail.storage.table_store import Change, TableStore

_GROUP_FIELDS = {"source": "string", "lang": "string", "tokenizer_version": "string"}
_MEASURE_FIELDS = {"n_documents": "bigint", "n_tokens": "bigint"}

DELTAS = Table("token_deltas", {"doc_id": "bigint", **_GROUP_FIELDS, **_MEASURE_FIELDS})
TOTALS = Table("token_totals", {**_GROUP_FIELDS, **_MEASURE_FIELDS})


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer_version` and `n_tokens` for each row.

    The full text is counted. A null or empty text has 0 tokens. Other columns are ignored.
    """

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(vocabulary.encode(texts)[1]))

    return documents.select(
        "doc_id",
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer_version"),
        make_text_udf(documents.sparkSession, count_batch_tokens, "bigint")(
            "text"
        ).alias("n_tokens"),
    )


class TokenLedger:
    """Stores token totals and the signed per-document deltas that sum to them.

    Each batch retracts the stored counts of its documents and appends their new counts. Other
    documents are not recounted, and stored deltas are never rewritten. The deltas, new totals
    and batch id are committed atomically, so retries are idempotent. Only one writer at a time
    is supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = TableStore(spark, root)

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` per non-empty group, including null group keys."""
        return self._store.read(TOTALS)

    def has_committed(self, batch_id: str) -> bool:
        return batch_id in self._store.marks

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch and return True, or return False if `batch_id` is already committed.

        `counts` has the output schema of `count_tokens`. Each row is upserted by document and
        tokenizer version, and may change the document's source or language. A null count is
        treated as 0. Duplicates are resolved by keeping the highest count. A row with a null
        `doc_id` is inserted as a separate document and can never be updated.

        `deletes` lists the `doc_id` values to delete across all versions; unknown ids are
        ignored. Deletes are applied before upserts. Either input may be empty.
        """
        if self.has_committed(batch_id):
            return False
        store = self._store
        empty_df = create_local_df(store.spark, [], DELTAS.ddl)
        try:
            change = self._stage_deltas(
                _build_insert_deltas(empty_df if counts is None else counts)
            )
            upserts = store.read_parts(DELTAS, change.add)
            retractions = self._retractions(
                upserts, empty_df if deletes is None else deletes
            )
            change += self._stage_deltas(retractions)
            deltas = store.read_parts(DELTAS, change.add).drop("doc_id")
            change += store.stage_replacement(
                TOTALS, _sum_deltas(self.totals().union(deltas), *_GROUP_FIELDS)
            )
            store.publish(change + Change(marks={batch_id: store.version + 1}))
        finally:
            store.discard_unpublished()
        return True

    def _stage_deltas(self, deltas: DataFrame) -> Change:
        return self._store.stage(DELTAS, deltas, sort=["doc_id"])

    def _retractions(self, upserts: DataFrame, deletes: DataFrame) -> DataFrame:
        """Return deltas that negate the stored counts of updated and deleted documents."""
        version = struct("tokenizer_version")
        affected_docs = union_all(
            [
                upserts.select("doc_id", version.alias("version")),
                deletes.select("doc_id", lit(None).alias("version")),
            ]
        )
        min_doc_id, max_doc_id = affected_docs.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        affected_docs = affected_docs.groupBy("doc_id").agg(
            collect_set("version").alias("revised"),
            F.max(isnull("version")).alias("deleted"),
        )
        stale_deltas = (
            self._store.read(DELTAS)
            .where(col("doc_id").between(lit(min_doc_id), lit(max_doc_id)))
            .join(affected_docs, "doc_id")
            .where(col("deleted") | array_contains("revised", version))
        )
        return _sum_deltas(stale_deltas, "doc_id", *_GROUP_FIELDS).withColumns(
            {m: -col(m) for m in _MEASURE_FIELDS}
        )


def _build_insert_deltas(counts: DataFrame) -> DataFrame:
    counts = counts.select(
        "doc_id", *_GROUP_FIELDS, zeroifnull("n_tokens").alias("n_tokens")
    )
    deduplicated = (
        counts.where(isnotnull("doc_id"))
        .groupBy("doc_id", "tokenizer_version")
        .agg(F.max(struct("n_tokens", "source", "lang")).alias("highest"))
        .select("doc_id", "tokenizer_version", "highest.*")
    )
    null_id_rows = counts.where(isnull("doc_id"))
    return deduplicated.unionByName(null_id_rows).withColumn("n_documents", lit(1))


def _sum_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_FIELDS)
    )
    return sums.where(col("n_documents") != 0)
