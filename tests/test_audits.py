"""Boundary tests for the audits' time thresholds."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from shoptrail.quality import audits
from tests.support import (
    START_TIME,
    at,
    event,
    make_fact_table,
    raw_events,
    collect_sorted_rows,
)


# The second start time is just before a DST gap in the test session's time zone.
@pytest.mark.parametrize("start", [at(seconds=30), datetime(2019, 10, 6, 1, 59, 30)])
def test_burst_can_cross_minute_boundary_but_must_be_under_60_seconds(spark, start):
    end_times = {
        1: start + timedelta(seconds=59.999999),
        2: start + timedelta(seconds=60),
    }
    events = [
        event(user_id=user_id, event_time=event_time)
        for user_id, end in end_times.items()
        for event_time in [start] * 10 + [end] * 10 + [START_TIME - timedelta(days=1)]
    ]
    assert collect_sorted_rows(
        audits.crawler_accounts(make_fact_table(spark, events))
    ) == [(1, 20, end_times[1], 21, 0)]


def test_late_arrivals_truncate_delays_to_seconds_and_ignore_invalid_timestamps(spark):
    delays = [0, 0.9, 1, 3_600.9, 3_601, 86_401]
    event_times = [
        datetime(2020, 10, 1),
        None,
        *(at(seconds=-delay) for delay in delays),
    ]
    events_df = raw_events(
        spark, [event(event_time=event_time) for event_time in event_times]
    )
    assert collect_sorted_rows(audits.audit_late_arrivals(events_df)) == [
        ("a.csv", 6, 4, 2, 1, 86_401)
    ]
