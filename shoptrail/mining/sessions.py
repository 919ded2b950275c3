"""Sessions as ordered sequences of events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.operators.ordered import OrderedGroups
from shoptrail.schemas import SESSION_KEY

STEP_ORDER = ("event_time", "event_id")


def order_by_session(facts: DataFrame) -> OrderedGroups:
    """Order each session's events by time, then by id.

    Oversized sessions, such as those from crawlers, are split across tasks to limit skew.
    """
    return OrderedGroups.split(facts, SESSION_KEY, STEP_ORDER)
