from __future__ import annotations

from itertools import groupby

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.operators import ordered
from shoptrail.operators.frames import create_local_df
from shoptrail.operators.ordered import OrderedGroups
from tests.support import assert_same_rows, at, session_settings

ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "a", "b"]),
        st.integers(0, 3),
        st.none() | st.integers(-9, 9),
    ),
    min_size=200,
    max_size=400,
)


def make_timeline_df(spark, rows):
    """Build Spark and Python groups from (key, microsecond, value) rows; id breaks time ties."""
    records = [
        (key, at(microseconds=time), row_id, value)
        for row_id, (key, time, value) in enumerate(rows)
    ]
    df = create_local_df(
        spark, records, "key string, time timestamp_ntz, id bigint, value bigint"
    )
    sorted_records = sorted(records, key=lambda row: (str(row[0]), row[1], row[2]))
    groups = [
        list(group) for _, group in groupby(sorted_records, key=lambda row: row[0])
    ]
    return OrderedGroups.split(df, ["key"], ["time", "id"]), groups


def brute_force_window_functions(group):
    values = [row[3] for row in group]
    non_null_values = [value for value in values if value is not None]
    for index, row in enumerate(group):
        prefix = [value for value in values[: index + 1] if value is not None]
        running = (
            (sum(prefix), min(prefix), max(prefix)) if prefix else (None, None, None)
        )
        lag_lead = ([None, *values][index], [*values, None][index + 1])
        yield (
            *row,
            index + 1,
            *running,
            *lag_lead,
            sum(non_null_values) if non_null_values else None,
        )


def apply_running_aggregates(groups):
    return groups.with_columns(
        place=ordered.running_count(),
        total=ordered.running_sum("value"),
        low=ordered.running_min("value"),
        high=ordered.running_max("value"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
        whole=ordered.group_sum("value"),
    ).rows.collect()


@given(ROWS_STRATEGY)
@example([])
@example([("a", 0, 1), ("a", 0, None), ("b", 0, 2)])
def test_window_functions_match_brute_force(spark, rows):
    groups, expected = make_timeline_df(spark, rows)
    assert_same_rows(
        apply_running_aggregates(groups),
        [row for group in expected for row in brute_force_window_functions(group)],
    )


@given(ROWS_STRATEGY)
def test_window_functions_span_slices_emptied_by_filter(spark, rows):
    groups, expected = make_timeline_df(spark, rows)
    boundary_times = (at(microseconds=0), at(microseconds=3))
    expected_filtered = [
        [row for row in group if row[1] in boundary_times] for group in expected
    ]
    filtered = groups.where(
        col("id").isin([row[2] for group in expected_filtered for row in group])
    )
    assert_same_rows(
        apply_running_aggregates(filtered),
        [
            row
            for group in expected_filtered
            for row in brute_force_window_functions(group)
        ],
    )


def test_hot_key_with_identical_timestamps_is_split_across_slices(spark):
    df = spark.range(90_000).selectExpr(
        "if(id < 30000, -1, id DIV 5) AS key",
        "TIMESTAMP_NTZ '2019-10-01 09:00:00.000001' AS time",
        "id",
    )
    groups = OrderedGroups.split(df, ["key"], ["time", "id"])
    slice_sizes = groups.sliced.groupBy(*groups.slice_keys).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 6_000
    assert slice_sizes.where("key >= 0 AND count <> 5").isEmpty()


def test_row_numbers_are_consecutive_regardless_of_key_spacing_or_partitioning(spark):
    df = (
        spark.range(5_000)
        .repartition(7)
        .selectExpr("id", "id * id * id * id * id - 99 AS seq")
    )
    assert (
        ordered.add_row_number(df, "place", ["seq"]).where("place = id + 1").count()
        == 5_000
    )


def test_row_numbers_are_correct_with_many_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        groups = OrderedGroups.split(spark.range(1_000_000), [], ["id"])
    assert (
        groups.sliced.select(*groups.slice_keys).distinct().count()
        > 0.9 * ordered.MAX_SLICES
    )
    numbered_df = groups.with_columns(place=ordered.running_count()).rows
    assert numbered_df.where("place = id + 1").count() == 1_000_000
