"""The quality gate: four row-level validation rules and a duplicate check.

Only the first occurrence of an event can pass. Deduplication happens before invalid rows are
filtered out, so a valid row is dropped if an invalid row with the same key arrived first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from shoptrail.functions.money import percent
from shoptrail.operators.frames import any_of, union_all
from shoptrail.operators.ranking import first_per_group
from shoptrail.operators.repeats import flag_duplicates
from shoptrail.quality.rules import DEFAULT_RULES, FLAGS, ROW_FLAGS, QualityRules
from shoptrail.schemas import EVENT_KEY, RAW_EVENTS, Table
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import TableStore

REJECTED_EVENTS = Table(
    "rejected_events", {**RAW_EVENTS.columns, **dict.fromkeys(FLAGS, "boolean")}
)


class QualityGate:
    """Validates and deduplicates raw events, using `row_seq` as the arrival order.

    `per` lists columns, such as `source_file`, that define independently validated batches.
    If `scratch` is given, the deduplicated rows are materialized once for reuse, and
    `distinct_events` holds their approximate count.
    """

    def __init__(
        self,
        events: DataFrame,
        rules: QualityRules = DEFAULT_RULES,
        per: Sequence[str] = (),
        scratch: Scratch | None = None,
    ):
        self._events = events
        self._rules = rules
        self._per = tuple(per)
        flagged_df = events.withColumn("_valid", rules.is_valid())
        deduped_df = first_per_group(flagged_df, [*EVENT_KEY, *per], ["row_seq"])
        df_and_count = (
            scratch.keep_and_count(deduped_df) if scratch else (deduped_df, None)
        )
        self._first_copies, self.distinct_events = df_and_count

    def passed(self) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return self._first_copies.where("_valid").drop("_valid")

    def flagged(self) -> DataFrame:
        """Return all rows, with one boolean column for each name in `FLAGS`."""
        flagged_df = flag_duplicates(self._events, [*EVENT_KEY, *self._per], "row_seq")
        flags = {**self._rules.row_flags(), "duplicate_events": col("is_repeat")}
        return flagged_df.withColumns(flags).select(*self._events.columns, *FLAGS)

    def rejected(self) -> DataFrame:
        """Return the rows that violate any rule, with their flags."""
        return self.flagged().where(any_of(map(col, FLAGS)))

    def report(self) -> DataFrame:
        """Return per-batch counts of processed, dropped and passed rows, and violations per rule.

        A row can violate several rules, so violations may sum to more than the dropped row count.
        """
        flags = (flag.alias(name) for name, flag in self._rules.row_flags().items())
        flagged_df = self._events.select(*self._per, lit(True).alias("total"), *flags)
        deduped_df = self._first_copies.selectExpr(
            *self._per, "true AS firsts", "_valid AS passed"
        )
        counts = (
            union_all([flagged_df, deduped_df], pad=True)
            .groupBy(*self._per)
            .agg(
                *(
                    count_if(n).alias(n)
                    for n in ("total", "firsts", "passed", *ROW_FLAGS)
                )
            )
        )
        total, passed = col("total"), col("passed")
        return counts.select(
            *self._per,
            total.alias("total_rows_processed"),
            (total - passed).alias("rows_dropped"),
            passed.alias("rows_passed"),
            zeroifnull(percent(passed, total))
            .cast("decimal(5,2)")
            .alias("pass_rate_pct"),
            *ROW_FLAGS,
            (total - col("firsts")).alias("duplicate_events"),
        )

    def quarantine(self, store: TableStore) -> DataFrame:
        """Write the rejected rows with their values and flags, and return the stored table."""
        return store.replace(REJECTED_EVENTS, self.rejected())
