"""Check the strict and lenient star schemas against hand-computed results for 16 synthetic events."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoptrail.analytics import activity, funnels, revenue, sales
from shoptrail.plans import rebuild
from shoptrail.quality.gate import QualityGate
from shoptrail.quality.rules import FLAGS, QualityRules
from shoptrail.schemas import FACT_EVENTS
from shoptrail.sources.tables import DataFolder
from shoptrail.star import cleaning, lenient
from shoptrail.storage.scratch import materialize
from tests.support import collect_sorted_rows, collect_sorted_values

EVENTS_CSV = """\
event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-10-01 09:05:00 UTC,view,1,10,electronics.smartphone,acme,120.00,100,s1
2019-10-01 09:06:00 UTC,cart,1,10,electronics.smartphone,acme,100.00,100,s1
2019-10-01 09:10:00 UTC,purchase,1,10,electronics.smartphone,acme,100.00,100,s1
2019-10-01 09:10:00 UTC,purchase,1,10,electronics.smartphone,acme,100.00,100,s1
2019-10-05 20:30:00 UTC,view,2,20,appliances.kitchen.kettle,,30.50,200,s2
2019-10-06 21:00:00 UTC,purchase,3,30,,zeta,200.25,200,s3
2019-11-04 09:15:00 UTC,view,4,40,toys,acme,0.005,100,s4
2019-10-02 10:00:00 UTC,view,2,20,appliances.kitchen.kettle,,0.00,300,s5
2019-10-02 10:00:00 UTC,view,2,20,appliances.kitchen.kettle,,30.50,300,s6
2019-10-02 11:00:00 UTC,remove_from_cart,1,10,electronics.smartphone,acme,100.00,300,s5
2019-10-02 12:00:00 UTC,,1,10,electronics.smartphone,acme,100.00,300,s5
2019-10-02 13:00:00 UTC,view,1,10,electronics.smartphone,acme,,300,s5
2019-10-02 14:00:00 UTC,view,1,10,electronics.smartphone,acme,100.00,300,
2019-12-31 00:00:00 UTC,view,5,10,electronics.smartphone,zeta,50000.00,400,s7
2019-12-31 00:00:01 UTC,view,5,10,electronics.smartphone,zeta,50000.01,400,s7
2019-08-31 23:59:59 UTC,view,1,10,electronics.smartphone,acme,100.00,400,s8
"""


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Read the events from a CSV file so that `row_seq` is the line number, excluding the header."""
    folder = tmp_path_factory.mktemp("example")
    (folder / "inbox").mkdir()
    (folder / "inbox" / "example.csv").write_text(EVENTS_CSV)
    return materialize(DataFolder(spark, folder).raw_events)


def test_each_quality_rule_flags_expected_rows(events):
    flagged = QualityGate(events).flagged()
    assert {
        flag: collect_sorted_values(flagged.where(flag), "row_seq") for flag in FLAGS
    } == {
        "null_critical_fields": [11, 12, 13],
        "invalid_event_type": [10, 11],
        "bad_price": [8, 15],
        "out_of_range_timestamp": [15, 16],
        "duplicate_events": [4, 9],
    }


def test_quality_gate_splits_input_and_is_idempotent(events):
    gate = QualityGate(events)
    assert collect_sorted_values(gate.passed(), "row_seq") == [1, 2, 3, 5, 6, 7, 14]
    assert collect_sorted_values(gate.rejected(), "row_seq") == [
        4,
        8,
        9,
        10,
        11,
        12,
        13,
        15,
        16,
    ]
    assert collect_sorted_rows(
        QualityGate(gate.passed()).passed()
    ) == collect_sorted_rows(gate.passed())
    assert collect_sorted_rows(gate.report()) == [
        (16, 9, 7, Decimal("43.75"), 3, 2, 2, 2, 2)
    ]


def test_quality_gate_applies_custom_rules(events):
    time_range = datetime(2019, 8, 1), datetime(2019, 11, 1)
    rules = QualityRules(("view", "remove_from_cart"), 100, *time_range)
    assert collect_sorted_values(QualityGate(events, rules).passed(), "row_seq") == [
        5,
        10,
        16,
    ]


def test_strict_star_schema_tables_and_reports(events, warehouse):
    rebuild.build_strict(warehouse, events)
    facts = warehouse.facts
    products = warehouse.products
    dates = warehouse.dates
    assert collect_sorted_rows(facts, "event_id", "product_id") == list(
        enumerate([1, 1, 1, 2, 3, 4, 5], 1)
    )
    assert collect_sorted_rows(warehouse.categories.drop("category_code")) == [
        (10, "electronics", "smartphone"),
        (20, "appliances", "kitchen.kettle"),
        (30, "unknown", None),
        (40, "toys", None),
    ]
    assert collect_sorted_rows(products) == [
        (1, 10, "acme", Decimal("120.00")),
        (2, 20, None, Decimal("30.50")),
        (3, 30, "zeta", Decimal("200.25")),
        (4, 40, "acme", Decimal("0.01")),
        (5, 10, "zeta", Decimal("50000.00")),
    ]
    assert collect_sorted_rows(dates, "date_key", "day_of_week", "is_weekend") == [
        (2019100109, 1, False),
        (2019100520, 5, True),
        (2019100621, 6, True),
        (2019110409, 0, False),
        (2019123100, 1, False),
    ]
    funnel = funnels.category_funnel(facts, products).collect()
    assert funnel == [(10, 2, 1, 1), (20, 1, 0, 0), (40, 1, 0, 0), (30, 0, 0, 1)]
    brand_revenue = sales.brand_month_revenue(facts, products, dates).collect()
    assert brand_revenue == [
        ("zeta", 10, Decimal("200.25")),
        ("acme", 10, Decimal("100.00")),
    ]
    assert activity.hourly_purchases(facts, dates).collect() == [(9, 1), (21, 1)]


def test_lenient_star_schema_quarantines_invalid_facts(events, warehouse):
    assert lenient.fact_events(events, lenient.dim_product(events)).count() == 13
    assert rebuild.refresh_lenient(warehouse, events).rows_loaded == 11
    assert collect_sorted_values(
        warehouse.read(rebuild.QUARANTINE_TABLES[FACT_EVENTS]), "event_id"
    ) == [10, 11]
    assert collect_sorted_rows(warehouse.categories.drop("category_code")) == [
        (10, "electronics", "smartphone"),
        (20, "appliances", "kitchen"),
        (40, "toys", ""),
    ]
    prices = dict(collect_sorted_rows(warehouse.products, "product_id", "base_price"))
    assert list(prices) == [1, 2, 4, 5] and prices[5] == Decimal("50000.01")
    dates_by_key = {
        row.date_key: (row.event_hour, row.day_of_week)
        for row in warehouse.dates.collect()
    }
    assert dates_by_key[2019100109] == (datetime(2019, 10, 1, 9, 5), 2)
    assert dates_by_key[2019100621] == (datetime(2019, 10, 6, 21), 0)


def test_reports_on_lightly_cleaned_events(events):
    cleaned = cleaning.clean_amounts(events)
    deduplicated = cleaning.drop_exact_duplicates(events)
    oct_1 = date(2019, 10, 1)
    oct_6 = date(2019, 10, 6)
    assert (cleaned.count(), deduplicated.count()) == (15, 15)
    counts = dict(activity.event_type_counts(cleaned).collect())
    assert counts == {
        "view": 9,
        "purchase": 3,
        "cart": 1,
        "remove_from_cart": 1,
        None: 1,
    }
    daily_sales = collect_sorted_rows(revenue.daily_sales(deduplicated))
    assert daily_sales == [(oct_1, 1, 100), (oct_6, 1, Decimal("200.25"))]
    assert revenue.daily_revenue(cleaned).collect() == [
        (oct_1, 200),
        (oct_6, Decimal("200.25")),
    ]
    smartphone_revenue = ("electronics.smartphone", 200)
    assert revenue.top_categories(cleaned).collect() == [
        (None, Decimal("200.25")),
        smartphone_revenue,
    ]
    assert revenue.top_named_categories(cleaned).collect() == [smartphone_revenue]
    assert funnels.conversion_rate(cleaned).collect() == [(9, 3, Decimal("33.33"))]


def test_conversion_without_purchases_is_null(events):
    views = cleaning.clean_events(events).where("event_type = 'view'")
    assert funnels.conversion_rate(views).collect() == [(9, None, None)]
