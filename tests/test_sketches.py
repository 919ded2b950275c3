"""Compare approximate aggregations with exact results, within each sketch's error tolerance."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from shoptrail.analytics import queries, sketches
from shoptrail.functions.clock import timestamp_ntz_lit
from shoptrail.storage.table_store import TableStore
from tests.support import START_TIME, run_sql, collect_sorted_values


@pytest.fixture(params=["rough", "large_sample"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_category_funnel_estimates(data):
    _, exact_rows = run_sql(
        """
        SELECT category_id, count(*),
            count(DISTINCT user_id) FILTER (event_type = 'view'),
            count(DISTINCT user_id) FILTER (event_type = 'cart'),
            count(DISTINCT user_id) FILTER (event_type = 'purchase')
        FROM wh_fact_events JOIN wh_dim_product USING (product_id)
        GROUP BY category_id
        """,
        data.path,
    )
    estimates = queries.approx_category_funnel(data.spark, data.path).collect()
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert all(map(is_close, estimate[2:], exact[2:]))


def test_active_user_estimates(data):
    _, exact_rows = run_sql(
        """
        SELECT grain, date_trunc(grain, event_time)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM wh_fact_events)
        GROUP BY ALL
        """,
        data.path,
    )
    estimates = queries.approx_active_users(data.spark, data.path).collect()
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert is_close(estimate.active_users, exact[3])


def test_daily_sketch_stays_small_and_accurate_with_a_million_users(spark, tmp_path):
    facts = (
        spark.range(1_000_000)
        .toDF("user_id")
        .withColumn("event_time", timestamp_ntz_lit(START_TIME))
    )
    daily_sketches = sketches.store_daily_sketches(TableStore(spark, tmp_path), facts)
    assert len(daily_sketches.first().users) < 17_000
    estimates = collect_sorted_values(
        sketches.active_users(daily_sketches), "active_users"
    )
    assert [is_close(estimate, 1_000_000) for estimate in estimates] == [True] * 3


def test_price_quantiles_are_observed_prices_within_rank_tolerance(data):
    _, exact_rows = run_sql(
        """
        SELECT main_category, event_type, list(price ORDER BY price)
        FROM wh_fact_events
            JOIN wh_dim_product USING (product_id)
            JOIN wh_dim_category USING (category_id)
        GROUP BY ALL
        """,
        data.path,
    )
    estimates = queries.approx_price_quantiles(data.spark, data.path).collect()
    for estimate, (*group_key, prices) in zip(
        sorted(estimates), sorted(exact_rows), strict=True
    ):
        count = len(prices)
        tolerance = 0.005 * count + 1
        assert estimate[:3] == (*group_key, count)
        for quantile, price in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_match_exact_values_meeting_frequency_threshold(data):
    _, exact_rows = run_sql(
        """
        SELECT name, value, count(*) AS events, sum(events) OVER (PARTITION BY name) AS total
        FROM (
            UNPIVOT (SELECT COLUMNS(['product_id', 'user_id', 'brand'])::VARCHAR FROM raw_events)
            ON product_id, user_id, brand
        )
        GROUP BY name, value
        QUALIFY events * 500 >= total
        """,
        data.path,
    )
    assert sorted(
        queries.approx_heavy_hitters(data.spark, data.path).collect()
    ) == sorted(exact_rows)
