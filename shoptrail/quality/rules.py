"""Row-level validation rules for events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit

from shoptrail.functions.clock import timestamp_ntz_lit
from shoptrail.functions.money import nan_to_null
from shoptrail.operators.frames import any_of
from shoptrail.schemas import EVENT_TYPES

# One flag per rule. `duplicate_events` depends on other rows, so the quality gate computes it.
ROW_FLAGS = (
    "null_critical_fields",
    "invalid_event_type",
    "bad_price",
    "out_of_range_timestamp",
)
FLAGS = (*ROW_FLAGS, "duplicate_events")


@dataclass(frozen=True)
class QualityRules:
    """The accepted event types, maximum price and time range. Bounds are inclusive."""

    event_types: tuple[str, ...] = EVENT_TYPES
    max_price: float = 50_000.0
    earliest: datetime = datetime(2019, 9, 1)
    latest: datetime = datetime(2019, 12, 31)

    def in_time_range(self) -> Column:
        return col("event_time").between(
            timestamp_ntz_lit(self.earliest), timestamp_ntz_lit(self.latest)
        )

    def row_flags(self) -> dict[str, Column]:
        """Map each name in `ROW_FLAGS` to its violation condition. Flags are never null.

        A null price or timestamp sets only `null_critical_fields`; a null event type also sets
        `invalid_event_type`.
        """
        price = nan_to_null(col("price"))
        required_cols = (
            "event_time",
            "event_type",
            "product_id",
            "user_id",
            "user_session",
            price,
        )
        flags = (
            any_of(map(isnull, required_cols)),
            coalesce(~col("event_type").isin(*self.event_types), lit(True)),
            coalesce((price <= 0) | (price > self.max_price), lit(False)),
            coalesce(~self.in_time_range(), lit(False)),
        )
        return dict(zip(ROW_FLAGS, flags, strict=True))

    def is_valid(self) -> Column:
        """Return a condition that is true when none of the `row_flags` are set."""
        return ~any_of(self.row_flags().values())


DEFAULT_RULES = QualityRules()
