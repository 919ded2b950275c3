from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import partial

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from shoptrail.functions import clock, csv_fields, money
from shoptrail.operators.frames import create_local_df

LARGE_NUMBERS = st.integers(-(10**15), 10**15)


def evaluate(spark, column_fn, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@given(st.lists(st.floats(-1e7, 1e7), min_size=30))
@example([0.005, 0.004999, 1.005, 2.675, -0.005, -0.0, 8.345, 1e-9])
def test_prices_round_half_up_from_shortest_repr(spark, prices):
    expected = [
        Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price in prices
    ]
    assert evaluate(spark, money.amount, prices, "double") == expected
    assert evaluate(spark, money.stored_price, prices, "double") == expected


@pytest.mark.parametrize(
    "convert, fits",
    [(money.amount, money.has_amount), (money.stored_price, money.has_stored_price)],
)
def test_price_range_checks_match_conversions(spark, convert, fits):
    limits = [sign * limit for sign in (1, -1) for limit in (99_999_999.995, 1e16)]
    adjacent_floats = [
        math.nextafter(limit, direction)
        for limit in limits
        for direction in (-math.inf, math.inf)
    ]
    prices = [*limits, *adjacent_floats, math.nan, math.inf, -math.inf, 0.0]
    converted = evaluate(spark, convert, prices, "double")
    assert evaluate(spark, fits, prices, "double") == [
        price is not None for price in converted
    ]


@given(st.lists(st.tuples(LARGE_NUMBERS, LARGE_NUMBERS), min_size=30))
@example([(10_700, 4_000), (-10_700, 4_000), (1, 0), (0, -3), (5 * 10**12 - 1, 10**15)])
def test_ratio_rounds_exact_quotient_half_up(spark, pairs):
    def expected_ratio(numerator, denominator):
        hundredths = math.floor(
            abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2)
        )
        return (
            Decimal(hundredths if numerator * denominator >= 0 else -hundredths) / 100
        )

    ratios = evaluate(
        spark, lambda pair: money.ratio(pair[0], pair[1]), pairs, "array<bigint>"
    )
    assert ratios == [
        expected_ratio(numerator, denominator) if denominator else None
        for numerator, denominator in pairs
    ]


def test_timestamp_in_dst_gap_preserves_wall_clock_time(spark):
    dst_gap_times = [datetime(2019, 10, 6, 2, 30)]
    assert evaluate(spark, clock.hour_start, dst_gap_times, "timestamp_ntz") == [
        datetime(2019, 10, 6, 2)
    ]
    assert evaluate(spark, clock.date_key, dst_gap_times, "timestamp_ntz") == [
        2019100602
    ]
    assert evaluate(spark, clock.day_name, dst_gap_times, "timestamp_ntz") == ["Sunday"]


def test_buckets_have_equal_width_across_unix_epoch(spark):
    times = [
        datetime(1970, 1, 1) + timedelta(seconds=s)
        for s in (-60.5, -60, -0.5, 0, 59.9, 60)
    ]
    minute = timedelta(minutes=1)
    buckets = evaluate(
        spark, partial(clock.bucket_number, width=minute), times, "timestamp_ntz"
    )
    assert buckets == [-2, -1, -1, 0, 0, 1]


@pytest.mark.parametrize("grain, expected", [("day", 3), ("week", 1), ("month", 1)])
def test_periods_between_counts_across_year_boundary(spark, grain, expected):
    sunday = lit(date(2019, 12, 29))
    periods_since_sunday = partial(clock.periods_between, sunday, grain=grain)
    periods = evaluate(spark, periods_since_sunday, [date(2020, 1, 1)], "date")
    assert periods == [expected]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        clock.period_start(col("day"), "fortnight")


@given(st.lists(st.lists(st.text('a, "\\é😀#'), min_size=1, max_size=5), min_size=20))
@example([["", ""], ['"'], [","], ['x""y,' * 5_000, " padded "]])
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records)

    def parse_line(line):
        return transform(csv_fields.split_fields(line), csv_fields.unquote)

    assert (
        evaluate(spark, parse_line, buffer.getvalue().splitlines(), "string")
        == records * 2
    )


@pytest.mark.parametrize(
    "kind, readings",
    [
        (
            "bigint",
            {
                "-7": -7,
                "007": 7,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
                "1.0": None,
            },
        ),
        (
            "double",
            {
                "-1.50": -1.5,
                "3": 3.0,
                "1d": None,
                "Infinity": None,
                "1,5": None,
                "-": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2019-10-06 02:30:00 UTC": datetime(2019, 10, 6, 2, 30),
                "2019-10-01 09:05:00.5": datetime(2019, 10, 1, 9, 5, 0, 500_000),
                "2019-10-01 09:05:00.1234567": None,
                "2019-02-29 00:00:00": None,
                "2019-10-01 24:00:00": None,
                "2019-10-01 23:59:60": None,
                "2019-10-01T09:05:00": None,
                "2019-10-01": None,
            },
        ),
    ],
)
def test_parse_field_enforces_csv_dialect_formats(spark, kind, readings):
    values = evaluate(
        spark, lambda text: csv_fields.parse_field(text, kind), readings, "string"
    )
    assert values == list(readings.values())
