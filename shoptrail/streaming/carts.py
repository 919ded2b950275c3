"""Track cart events that have not converted to a purchase."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.clock import bucket_number
from shoptrail.functions.events import is_event_type
from shoptrail.operators.concurrent import run_concurrently
from shoptrail.operators.ranking import first_per_group
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import Change
from shoptrail.streaming.journals import Journal, IntervalSet
from shoptrail.streaming.store import StreamStore

_USER_PRODUCT_COLUMNS = {"user_id": "bigint", "product_id": "bigint"}

OPEN_CARTS = Journal.of(
    "open_carts",
    {
        **_USER_PRODUCT_COLUMNS,
        "cart_time": "timestamp_ntz",
        "user_session": "string",
        "price": "double",
        "row_seq": "bigint",
    },
    "cart_time",
    retracts=True,
)
_PURCHASE_SPANS = Journal.of(
    "purchase_spans",
    {
        **_USER_PRODUCT_COLUMNS,
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
    },
    "first_purchase",
    "last_purchase",
)


def track_open_carts(
    feed: DataFrame, store: StreamStore, patience: timedelta = timedelta(hours=24)
) -> DataStreamWriter:
    """Maintain `OPEN_CARTS`, the carts whose user has not purchased the product within `patience`.

    `patience` is the conversion window, and open carts older than it are abandoned. Carts and
    purchases are matched regardless of arrival order.

    Purchases are aggregated to their first and last timestamps per time bucket of that length.
    Each such span converts every cart from `patience` before the first purchase up to the last, so
    a cart is joined against two buckets instead of every purchase.
    """
    time = col("event_time")

    def stage_batch(batch: DataFrame, scratch: Scratch) -> Change:
        events = scratch.keep(batch)
        new_carts = events.where(is_event_type("cart")).withColumnRenamed(
            "event_time", "cart_time"
        )
        new_spans = (
            events.where(is_event_type("purchase"))
            .groupBy(*_USER_PRODUCT_COLUMNS, bucket_number(time, patience))
            .agg(
                F.min(time).alias("first_purchase"), F.max(time).alias("last_purchase")
            )
            .select(*_PURCHASE_SPANS.values.columns)
        )
        # Look up earlier carts for each purchase, and duplicates and later purchases for each cart.
        join_keys = events.select(*_USER_PRODUCT_COLUMNS)
        cart_time = col("cart_time")
        lookback = IntervalSet.of(
            events, when(is_event_type("cart"), time).otherwise(time - patience), time
        )
        lookahead = IntervalSet.of(new_carts, cart_time, cart_time + patience)
        existing_carts = scratch.keep(store.read_near(OPEN_CARTS, lookback, join_keys))
        carts = existing_carts.union(OPEN_CARTS.values.conform(new_carts))
        spans = store.read_near(_PURCHASE_SPANS, lookahead, join_keys).union(new_spans)
        open_carts = _filter_unconverted_carts(
            first_per_group(carts, [*_USER_PRODUCT_COLUMNS, "cart_time"], ["row_seq"]),
            spans,
            patience,
        )
        writes = [
            partial(
                store.stage_entries, OPEN_CARTS, open_carts, replacing=existing_carts
            ),
            partial(store.stage_entries, _PURCHASE_SPANS, new_spans),
        ]
        return sum(run_concurrently(store.spark, writes), Change())

    carts_and_purchases = (
        feed.where(is_event_type("cart") | is_event_type("purchase"))
        .dropna(subset=[*_USER_PRODUCT_COLUMNS, "event_time"])
        .select(
            *_USER_PRODUCT_COLUMNS,
            "event_time",
            "event_type",
            "user_session",
            "price",
            "row_seq",
        )
    )
    return store.writer(carts_and_purchases, stage_batch)


def _filter_unconverted_carts(
    carts: DataFrame, spans: DataFrame, patience: timedelta
) -> DataFrame:
    bucket = bucket_number(col("first_purchase"), patience)
    bucketed_spans = spans.withColumn(
        "bucket", explode(array(bucket - 1, bucket))
    ).alias("span")
    join_conditions = [
        *(col(f"cart.{name}") == col(f"span.{name}") for name in _USER_PRODUCT_COLUMNS),
        bucket_number(col("cart_time"), patience) == col("bucket"),
        col("cart_time").between(
            col("first_purchase") - patience, col("last_purchase")
        ),
    ]
    return carts.alias("cart").join(bucketed_spans, join_conditions, "left_anti")
