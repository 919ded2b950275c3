"""Report tests on small synthetic datasets with hand-calculated expected values.

Timestamps are relative to Tuesday, 1 October 2019, at 09:00.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shoptrail import schemas
from shoptrail.catalog import discover_queries
from shoptrail.plans.run_log import Run
from shoptrail.quality.volumes import compute_volume_alerts
from tests import rough_shop
from tests.support import at, event, make_fact_table, raw_events, collect_sorted_rows

OCT_1 = date(2019, 10, 1)
NOV_1 = date(2019, 11, 1)

DIMENSIONS = {
    schemas.DIM_CATEGORY: [
        (10, "garden.mower", "garden", "mower"),
        (20, "garden", "garden", None),
    ],
    schemas.DIM_PRODUCT: [
        (1, 10, "acme", None),
        (2, 10, None, None),
        (3, 20, "zeta", None),
    ],
    schemas.DIM_DATE: [
        (2019100109, at(), 2019, 10, 1, 9, 1, False),
        (2019100110, at(hours=1), 2019, 10, 1, 10, 1, False),
        (2019100809, at(days=7), 2019, 10, 8, 9, 1, False),
    ],
}


def view(user=100, product=1, price=10.0, time=at(), **overrides):
    return event(
        user_id=user, product_id=product, price=price, event_time=time, **overrides
    )


def cart(*args, **overrides):
    return view(*args, **overrides, event_type="cart")


def purchase(*args, **overrides):
    return view(*args, **overrides, event_type="purchase")


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, expected_types, facts=(), raw=(), runs=(), lines=()):
        tables = DIMENSIONS | {
            schemas.FACT_EVENTS: make_fact_table(spark, facts).collect(),
            schemas.RAW_EVENTS: raw_events(spark, raw).collect(),
            schemas.LOAD_LOG: [
                Run(run_id, file, at(), status=status) for run_id, file, status in runs
            ],
            schemas.CSV_LINES: [
                (i, "inbox/a.csv", text) for i, text in enumerate(lines)
            ],
        }
        report_df = discover_queries()[name](spark, rough_shop.write(tmp_path, tables))
        assert [
            data_type for _, data_type in report_df.dtypes
        ] == expected_types.split()
        return collect_sorted_rows(report_df)

    return run_query


def test_cohort_retention(result):
    sunday = at(days=5, hours=14)
    monday = at(days=5, hours=15)
    facts = [
        view(1),
        view(1),
        view(1, time=sunday),
        view(2),
        view(2, time=monday),
        view(3),
    ]
    one_third_pct = Decimal("33.33")
    assert result(
        "cohort_retention", "string date int bigint bigint decimal(5,2)", facts
    ) == [
        ("day", OCT_1, 0, 3, 3, 100),
        ("day", OCT_1, 5, 1, 3, one_third_pct),
        ("day", OCT_1, 6, 1, 3, one_third_pct),
        ("month", OCT_1, 0, 3, 3, 100),
        ("week", date(2019, 9, 30), 0, 3, 3, 100),
        ("week", date(2019, 9, 30), 1, 1, 3, one_third_pct),
    ]


def test_rolling_active_users(result):
    user_days = [(1, 0), (1, 0), (2, 6), (2, 7), (3, 29), (3, 30)]
    facts = [view(user, time=at(days=day)) for user, day in user_days]
    assert result(
        "rolling_active_users", "date bigint bigint bigint bigint", facts
    ) == [
        (OCT_1, 1, 1, 1, 1),
        (date(2019, 10, 7), 1, 2, 2, 1),
        (date(2019, 10, 8), 1, 1, 2, 0),
        (date(2019, 10, 30), 1, 1, 3, 1),
        (date(2019, 10, 31), 1, 1, 2, 0),
    ]


def test_customer_rfm(result):
    facts = [
        purchase(1),
        purchase(1),
        purchase(2),
        purchase(2, user_session="S1"),
        purchase(3, time=at(hours=15)),
    ]
    facts.append(view(4, time=at(days=3)))
    assert result(
        "customer_rfm", "bigint int bigint decimal(20,2) int int int", facts
    ) == [
        (1, 3, 1, 20, 1, 1, 2),
        (2, 3, 2, 20, 1, 4, 2),
        (3, 2, 1, 10, 4, 1, 1),
    ]


def test_ordered_funnel(result):
    later = at(microseconds=1)
    same_timestamp = [purchase(1), cart(1), view(1)]
    cart_before_view = [cart(2), view(2, time=later), purchase(2, time=later)]
    purchase_before_cart = [view(3), purchase(3), cart(3, time=later)]
    other_events = [cart(4), view(5, 3), cart(5, 3, user_session="s2"), view(6, 99)]
    facts = same_timestamp + cart_before_view + purchase_before_cart + other_events
    assert result("ordered_funnel", "bigint " * 4, facts) == [
        (10, 3, 2, 1),
        (20, 1, 0, 0),
    ]


def test_time_to_purchase(result):
    purchase_time = at(seconds=5.9)
    facts = [
        view(user_session="old"),
        purchase(time=purchase_time),
        view(time=purchase_time),
        view(time=purchase_time),
    ]
    facts += [view(time=at(seconds=6)), purchase(product=2)]
    assert result("time_to_purchase", "bigint " * 7, facts) == [
        (2, 100, 1, 3, 4, 5, 0),
        (6, 100, 2, 0, None, None, None),
    ]


def test_product_price_history(result):
    noon = at(hours=3)
    facts = [
        view(price=12, time=noon),
        view(time=noon),
        view(),
        purchase(),
        cart(time=at(days=1)),
    ]
    expected_types = "bigint bigint decimal(10,2) timestamp_ntz timestamp_ntz bigint"
    assert result("product_price_history", expected_types, facts) == [
        (1, 1, 10, at(), noon, 2),
        (1, 2, 12, noon, noon, 1),
        (1, 3, 10, noon, None, 2),
    ]


def test_product_abc_classes(result):
    sales = [(2, 40), (1, 20), (1, 20), (3, 15), (4, 5)]
    facts = [view(1, 5), *(purchase(1, product, price) for product, price in sales)]
    expected_types = "bigint decimal(20,2) bigint decimal(30,2) string"
    assert result("product_abc_classes", expected_types, facts) == [
        (1, 40, 1, 40, "A"),
        (2, 40, 2, 80, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
    ]


SESSIONS = [
    view(1),
    cart(1),
    *[purchase(1, price=0.01, time=at(days=1, seconds=0.9))] * 2,
]
SESSIONS += [view(2), purchase(3, price=0.03)]


def test_session_summary(result):
    expected_types = (
        "bigint string timestamp_ntz timestamp_ntz " + "bigint " * 5 + "decimal(20,2)"
    )
    assert result("session_summary", expected_types, SESSIONS) == [
        (1, "s1", at(), at(days=1, seconds=0.9), 86_400, 4, 1, 1, 2, Decimal("0.02")),
        (2, "s1", at(), at(), 0, 1, 1, 0, 0, 0),
        (3, "s1", at(), at(), 0, 1, 0, 0, 1, Decimal("0.03")),
    ]


def test_daily_session_funnel(result):
    expected_types = "date " + "bigint " * 4 + "decimal(20,2) " * 2
    assert result("daily_session_funnel", expected_types, SESSIONS) == [
        (OCT_1, 3, 2, 1, 2, Decimal("66.67"), Decimal("0.03"))
    ]


def test_category_revenue_subtotals(result):
    facts = [
        purchase(1, 1),
        purchase(1, 1),
        purchase(2, 2),
        purchase(1, 3),
        purchase(9, 99),
        view(9),
    ]
    expected_types = "string string string bigint bigint decimal(20,2)"
    assert result("category_revenue_subtotals", expected_types, facts) == [
        ("main", "garden", None, 4, 2, 40),
        ("sub", "garden", None, 1, 1, 10),
        ("sub", "garden", "mower", 3, 2, 30),
        ("total", None, None, 4, 2, 40),
    ]


def test_top_products_per_category(result):
    facts = [
        purchase(1, 2, 10),
        purchase(1, 1, 4),
        purchase(1, 1, 6),
        purchase(1, 3, 0),
        purchase(1, 99),
        view(1, 2),
    ]
    expected_types = "bigint int bigint string decimal(20,2) decimal(20,2)"
    assert result("top_products_per_category", expected_types, facts) == [
        (10, 1, 1, "acme", 10, 50),
        (10, 2, 2, None, 10, 50),
        (20, 1, 3, "zeta", 0, None),
    ]


def test_weekday_hour_activity(result):
    facts = [*[view(1)] * 32, purchase(2, time=at(days=7)), cart(time=at(hours=1))]
    facts.append(view(time=at(days=1)))
    expected_types = "smallint smallint " + "bigint " * 4 + "decimal(20,2) " * 2
    assert result("weekday_hour_activity", expected_types, facts) == [
        (1, 9, 2, 32, 0, 1, 10, Decimal("3.13")),
        (1, 10, 1, 0, 1, 0, 0, None),
    ]


def test_chart_datasets(result):
    categorized = [purchase(price=1.005, category_code=code) for code in "jihgfedcba"]
    uncategorized = purchase(price=5.0, time=None, category_code=None, brand=None)
    raw = [
        *categorized,
        uncategorized,
        purchase(price=None),
        view(),
        event(event_type=None),
    ]
    assert result("chart_datasets", "string int string decimal(28,2)", raw=raw) == [
        ("brand_revenue", 1, "acme", Decimal("10.10")),
        *(
            ("category_revenue", i, code, Decimal("1.01"))
            for i, code in enumerate("abcdefghi", 1)
        ),
        ("daily_revenue", 1, "2019-10-01", Decimal("10.10")),
        ("daily_revenue", 2, None, 5),
        ("event_types", 1, "purchase", 11),
        ("event_types", 2, "view", 1),
        ("event_types", 3, None, 1),
    ]


def test_load_summary(result):
    runs = [
        (1, "a", "success"),
        (2, "a", "success"),
        (3, "a", "failed"),
        (4, "A", "success"),
    ]
    facts = [view(run_id=run_id) for run_id in (1, 1, 2, 3, 9)]
    assert result("load_summary", "string boolean bigint", facts, runs=runs) == [
        ("A", False, 0),
        ("COMBINED", True, 3),
        ("a", False, 3),
    ]


def test_stream_category_revenue(result):
    raw = [
        purchase(price=0.005),
        purchase(product=None),
        purchase(product=99, price=-3.0),
        purchase(time=at(hours=1)),
    ]
    raw += [
        purchase(price=None),
        purchase(time=None),
        view(),
        purchase(product=3, time=at(minutes=59)),
    ]
    expected_types = "timestamp_ntz string bigint decimal(28,2)"
    assert result("stream_category_revenue", expected_types, raw=raw) == [
        (at(), "garden", 2, Decimal("10.01")),
        (at(), "unknown", 2, 7),
        (at(hours=1), "garden", 1, 10),
    ]


def test_strict_lenient_reconciliation(result):
    raw = [
        purchase(1, price=50_000.0),
        purchase(1, price=2.0),
        purchase(1, price=-4.0),
        purchase(2, price=None),
    ]
    raw += [
        purchase(2, price=8.0),
        purchase(None, price=16.0),
        purchase(time=None),
        view(),
    ]
    expected_types = "date bigint bigint " + "decimal(28,2) " * 4
    assert result("strict_lenient_reconciliation", expected_types, raw=raw) == [
        (None, 1, 0, 10, 0, 0, 10),
        (OCT_1, 5, 1, 50_022, 50_000, 10, 12),
    ]


def test_infer_csv_schema(result):
    lines = [
        '7,big,"a,b",day,NA',
        "-1,9223372036854775808,2019-10-01 09:00:00 UTC,2019-02-30 00:00:00,null",
        "",
        "2,1",
        "x,x,x,x,x,",
    ]
    assert result(
        "infer_csv_schema", "string int string string bigint", lines=lines
    ) == [
        ("a.csv", 1, "7", "bigint", 0),
        ("a.csv", 2, "big", "double", 0),
        ("a.csv", 3, "a,b", "timestamp", 1),
        ("a.csv", 4, "day", "string", 1),
        ("a.csv", 5, "NA", "string", 2),
    ]


def test_check_unique_keys(result):
    raw = [view(), view(product=7, time=None), view(product=8, price=None)]
    actual = result(
        "check_unique_keys", "string string " + "bigint " * 4, [view()], raw
    )
    assert actual == [
        ("dim_category", "category_id", 3, 0, 1, 1),
        ("dim_date", "date_key", 5, 1, 1, 1),
        ("dim_date", "event_hour", 5, 1, 1, 1),
        ("dim_product", "product_id", 5, 0, 1, 1),
        ("fact_events", "event_id", 3, 0, 1, 1),
        ("load_log", "run_id", 0, 0, 0, 0),
    ]


def test_check_foreign_keys(result):
    raw = [view(product=7, category_id=category) for category in (None, 6, 5)]
    raw += [
        view(product=None, time=at(hours=2)),
        view(time=None),
        view(product=8, price=1e9),
    ]
    assert result("check_foreign_keys", "string string bigint bigint", raw=raw) == [
        ("dim_product", "category_id", 5, 1),
        ("fact_events", "date_key", 2019100111, 1),
        ("fact_events", "product_id", 7, 3),
    ]


def test_file_overlaps(result):
    second_file_events = [purchase(price=1.0), purchase(), view(None), cart()]
    raw = [
        purchase(),
        purchase(),
        view(None),
        *(row | {"source_file": "b.csv"} for row in second_file_events),
    ]
    expected_types = "string string bigint bigint"
    assert result("file_overlaps", expected_types, raw=raw) == [
        ("b.csv", "a.csv", 3, 2)
    ]


def test_dimension_drift(result):
    raw = [
        view(category_code=None),
        view(product=2),
        view(product=9),
        view(product=3, price=0.0),
    ]
    assert result("dimension_drift", "string bigint string string string", raw=raw) == [
        ("dim_category", 10, "category_code", "garden.mower", None),
        ("dim_product", 2, "brand", None, "acme"),
    ]


def test_revenue_change_drivers(result):
    november, january = at(days=31), at(days=92)
    facts = [
        purchase(1, 1, 10),
        purchase(1, 1, 10.01),
        purchase(1, 2, 5),
        purchase(1, 1, 12, november),
    ]
    facts += [purchase(1, 3, 7, january), purchase(1, 99, 1, at(days=-9))]
    assert result(
        "revenue_change_drivers", "date bigint " + "decimal(20,2) " * 6, facts
    ) == [
        (NOV_1, 10, Decimal("25.01"), 12, 0, 5, Decimal("-10.01"), 2),
        (date(2019, 12, 1), 10, 12, 0, 0, 12, 0, 0),
        (date(2020, 1, 1), 20, 0, 7, 7, 0, 0, 0),
    ]


def test_inactive_user_erasure(result):
    facts = [
        view(1, time=at(microseconds=-1)),
        view(2),
        view(3, 2),
        view(3, 2, time=at(hours=720)),
    ]
    expected_types = "date bigint string " + "bigint decimal(20,2) " * 2
    assert result("inactive_user_erasure", expected_types, facts) == [
        (OCT_1, 1, "view", 1, 10, 1, 10),
        (OCT_1, 2, "view", 1, 10, 0, 0),
        (date(2019, 10, 31), 2, "view", 1, 10, 0, 0),
    ]


def test_volume_alerts(spark):
    views = [
        view(time=at(days=day))
        for day, count in enumerate([4, 4, 5, 6, 8, 0])
        for _ in range(count)
    ]
    alerts_df = compute_volume_alerts(
        raw_events(spark, views), at(days=3), at(days=5), days=3, limit=2
    )
    assert alerts_df.count() == 3 * 49
    assert collect_sorted_rows(alerts_df.where("expected > 0")) == [
        (at(days=3), "view", 6, 4, 1, "normal"),
        (at(days=4), "view", 8, 5, 1, "spike"),
        (at(days=5), "view", 0, 6, 1, "drop"),
    ]
