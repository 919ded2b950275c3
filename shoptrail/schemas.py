"""Schemas and constraints for the warehouse tables and their source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Valid event types, in funnel order.
EVENT_TYPES = ("view", "cart", "purchase")

# Run statuses recorded in the load log.
RUNNING, SUCCESS, FAILED = RUN_STATUSES = ("running", "success", "failed")

# Placeholder for a missing brand, category code or main category.
UNKNOWN = "unknown"

# Deduplication key: rows that match on these columns are the same event.
EVENT_KEY = ("user_id", "product_id", "event_time", "event_type")

# The token alone does not identify a session, because users on a shared device have the same one.
SESSION_KEY = ("user_id", "user_session")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, column types and constraints.

    Parquet does not enforce constraints, so `shoptrail.quality.constraints` validates them before
    rows are published. `parents` maps each foreign key column to the referenced table, whose
    primary key has the same name.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)

    @property
    def key(self) -> str:
        """The primary key, which is the first unique column."""
        return self.unique[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
        """Select and cast this table's columns in schema order, followed by the `keep` columns."""
        casts = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts, *keep)


# The nine columns required in every event file.
EVENT_COLUMNS = {
    "event_time": "timestamp_ntz",
    "event_type": "string",
    "product_id": "bigint",
    "category_id": "bigint",
    "category_code": "string",
    "brand": "string",
    "price": "double",
    "user_id": "bigint",
    "user_session": "string",
}

RAW_EVENTS = Table(
    "raw_events", {"row_seq": "bigint", "source_file": "string", **EVENT_COLUMNS}
)

CSV_LINES = Table(
    "csv_lines", {"line_seq": "bigint", "file_path": "string", "line_text": "string"}
)

DIM_CATEGORY = Table(
    "dim_category",
    {
        "category_id": "bigint",
        "category_code": "string",
        "main_category": "string",
        "sub_category": "string",
    },
    unique=("category_id",),
    not_null=("category_id", "main_category"),
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_id": "bigint",
        "category_id": "bigint",
        "brand": "string",
        "base_price": "decimal(10,2)",
    },
    unique=("product_id",),
    not_null=("product_id", "category_id"),
    parents={"category_id": DIM_CATEGORY},
)

_DATE_COLUMNS = {
    "date_key": "bigint",
    "event_hour": "timestamp_ntz",
    "year": "smallint",
    "month": "smallint",
    "day": "smallint",
    "hour": "smallint",
    "day_of_week": "smallint",
    "is_weekend": "boolean",
}

DIM_DATE = Table(
    "dim_date",
    _DATE_COLUMNS,
    unique=("date_key", "event_hour"),
    not_null=tuple(_DATE_COLUMNS),
)

_FACT_COLUMNS = {
    "event_id": "bigint",
    "date_key": "bigint",
    "event_time": "timestamp_ntz",
    "event_type": "string",
    "product_id": "bigint",
    "user_id": "bigint",
    "user_session": "string",
    "price": "decimal(10,2)",
    "run_id": "bigint",
}

FACT_EVENTS = Table(
    "fact_events",
    _FACT_COLUMNS,
    unique=("event_id",),
    not_null=tuple(_FACT_COLUMNS),
    allowed_values={"event_type": EVENT_TYPES},
    non_negative=("price",),
    parents={"product_id": DIM_PRODUCT, "date_key": DIM_DATE},
)

LOAD_LOG = Table(
    "load_log",
    {
        "run_id": "bigint",
        "source_file": "string",
        "run_started_at": "timestamp_ntz",
        "run_ended_at": "timestamp_ntz",
        "rows_extracted": "bigint",
        "rows_dropped": "bigint",
        "rows_loaded": "bigint",
        "status": "string",
        "error_message": "string",
    },
    unique=("run_id",),
    not_null=("run_id", "source_file", "run_started_at"),
    allowed_values={"status": RUN_STATUSES},
)

DIMENSIONS = (DIM_CATEGORY, DIM_PRODUCT, DIM_DATE)
STAR_TABLES = (*DIMENSIONS, FACT_EVENTS)
WAREHOUSE_TABLES = (*STAR_TABLES, LOAD_LOG)

# DataFrames keyed by table definition, such as the four tables of the star schema.
TableFrames = Mapping[Table, DataFrame]
