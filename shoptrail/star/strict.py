"""Strict star schema, built only from events that pass the quality gate.

Every builder takes `per`, the key columns that identify a batch. This allows many files to be
modelled independently in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    split,
    struct,
)

from shoptrail.functions.clock import date_key, hour_start
from shoptrail.functions.money import stored_price
from shoptrail.operators.lookups import look_up
from shoptrail.operators.ordered import OrderedGroups, running_count
from shoptrail.quality.gate import QualityGate
from shoptrail.quality.rules import DEFAULT_RULES, QualityRules
from shoptrail.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_EVENTS,
    UNKNOWN,
    Table,
)
from shoptrail.star.dates import date_columns
from shoptrail.storage.scratch import Scratch


class StrictStar:
    """Validates raw events and builds a star schema from the valid ones, staging data in `scratch`.

    Tables are built on demand, so multiple threads can build them concurrently.
    """

    def __init__(
        self,
        events: DataFrame,
        scratch: Scratch,
        rules: QualityRules = DEFAULT_RULES,
        per: Sequence[str] = (),
        last_event_id: int = 0,
    ):
        self._gate = QualityGate(events, rules, per, scratch)
        self._passed = self._gate.passed()
        self._scratch = scratch
        self._per = per
        self._last_event_id = last_event_id
        self._kept_offers: DataFrame | None = None
        self._offers_lock = Lock()

    def quality(self) -> DataFrame:
        """Return the data quality report."""
        return self._gate.report()

    def rows(self, table: Table) -> DataFrame:
        """Build the rows for one of the four star schema tables."""
        builders = {
            DIM_CATEGORY: lambda: dim_category(self._passed, self._per),
            DIM_PRODUCT: lambda: _filter_categorized(self._offers()),
            DIM_DATE: lambda: dim_date(self._passed, self._per),
            FACT_EVENTS: self._facts,
        }
        return builders[table]()

    def orphaned_products(self) -> DataFrame:
        """Return the products excluded for having a null category, with their `events` count."""
        orphans = self._offers().where(isnull("category_id"))
        return orphans.select(*self._per, "product_id", "events")

    def _offers(self) -> DataFrame:
        with self._offers_lock:
            if self._kept_offers is None:
                self._kept_offers = self._scratch.keep(
                    _get_highest_priced_rows(self._passed, self._per)
                )
            return self._kept_offers

    def _facts(self) -> DataFrame:
        """Build facts for non-orphaned products, with consecutive ids by batch, then by arrival."""
        per = self._per
        event_count = self._gate.distinct_events
        ordered_events = OrderedGroups.split(
            self._passed, [], [*per, "row_seq"], event_count
        )
        orphans = self._scratch.keep(self.orphaned_products())
        numbered_events = ordered_events.transform(
            lambda df: look_up(
                df, orphans, [*per, "product_id"], "row_seq", "left_anti"
            )
        ).with_columns(place=running_count())
        return numbered_events.rows.select(
            *per,
            (col("place") + self._last_event_id).alias("event_id"),
            date_key(col("event_time")).alias("date_key"),
            "event_time",
            "event_type",
            "product_id",
            "user_id",
            "user_session",
            stored_price(col("price")).alias("price"),
        )


def dim_category(valid_events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each category with its first event's code, even if null, split at the first dot."""
    segments = split("category_code", r"\.", 2)
    return (
        valid_events.where(isnotnull("category_id"))
        .groupBy(*per, "category_id", "category_code")
        .agg(F.min("row_seq").alias("row_seq"))
        .groupBy(*per, "category_id")
        .agg(min_by("category_code", "row_seq").alias("category_code"))
        .withColumn("main_category", coalesce(get(segments, 0), lit(UNKNOWN)))
        .withColumn("sub_category", get(segments, 1))
    )


def dim_product(valid_events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Build each product row from its highest-priced event, dropping rows with a null category."""
    return _filter_categorized(_get_highest_priced_rows(valid_events, per))


def dim_date(valid_events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return one row per hour that has events, with weeks starting on Monday."""
    hours = valid_events.select(
        *per, hour_start(col("event_time")).alias("event_hour")
    ).distinct()
    return hours.select(*per, *date_columns(sunday_first=False))


def _get_highest_priced_rows(valid_events: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return each product's highest-priced row and event count. Break ties by latest arrival."""
    product_prices = valid_events.groupBy(
        "product_id", *per, "price", "category_id", "brand"
    ).agg(F.max("row_seq").alias("row_seq"), count("*").alias("events"))
    highest_priced = F.max(struct("price", "row_seq", "category_id", "brand"))
    return (
        product_prices.groupBy("product_id", *per)
        .agg(highest_priced.alias("offer"), F.sum("events").alias("events"))
        .select(
            *per,
            "product_id",
            "offer.category_id",
            "offer.brand",
            stored_price(col("offer.price")).alias("base_price"),
            "events",
        )
    )


def _filter_categorized(products: DataFrame) -> DataFrame:
    return products.where(isnotnull("category_id")).drop("events")
