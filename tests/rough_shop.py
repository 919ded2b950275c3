"""A small e-commerce dataset of mostly edge cases: ties, nulls, boundary values and hot keys.

All of it is synthetic test data, including the session tokens and the malformed CSV lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.csv_fields import NULL_MARKERS
from shoptrail.mining.graphs import PLACEHOLDER_TOKEN
from shoptrail.schemas import EVENT_COLUMNS, Table

# Consecutive IDs this large collide when cast to double.
CATEGORY_BASE = 2**60
CATEGORY_CODES = [
    "a.b.c",
    "a.b",
    "a",
    "a.",
    ".b",
    "",
    "A.b",
    "unknown",
    "ü.x..y",
    "m.n",
    "m.o",
    None,
]
BRANDS = [
    *("acme", "Acme", "acme ", 'say "hi", ok', "unknown"),
    # NFC and NFD forms of one letter, and two characters that sort differently in UTF-8 and UTF-16.
    *("é", "é", "￥", "\U0001f600"),
    *("b", "c", "d", None),
]
EDGE_CASE_PRICES = [
    *(None, float("nan"), float("inf"), 0.0, -1.5, -0.004, 0.004, 0.005, 1.005, 2.675),
    *(50_000.0, 50_000.001, 99_999_999.994, 99_999_999.995, 1e17),
]
EDGE_CASE_EVENT_TYPES = [None, "View", "purchase ", "wishlist", ""]
BASE_TIMESTAMPS = [
    datetime(2019, 9, 1),
    datetime(2019, 9, 30, 23, 30),
    # Falls in the DST gap for Sydney, the test session's time zone.
    datetime(2019, 10, 6, 2, 15),
    datetime(2019, 10, 13, 23, 59, 30),
    datetime(2019, 10, 16, 23, 45),
    datetime(2019, 10, 27, 12),
    datetime(2019, 11, 5, 6),
    datetime(2019, 12, 30),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1970, 1, 1),
    datetime(2019, 8, 31, 23, 59, 59, 999_999),
    datetime(2020, 10, 6),
]
OFFSET_SECONDS = [
    0,
    0,
    0.5,
    1,
    59.999999,
    60,
    1800,
    1800.000001,
    3600,
    5400,
    86400,
    86400.000001,
]
SOURCE_FILES = ["new.csv", "resent.csv", "failed.csv", "Case.csv", "junk.csv"]


def tables(seed: int = 7) -> dict[Table, list[tuple]]:
    rng = Random(seed)
    facts = _facts(rng)
    hours = sorted(
        {fact[2].replace(minute=0, second=0, microsecond=0) for fact in facts}
    )
    return {
        schemas.RAW_EVENTS: _generate_raw_events(rng),
        schemas.CSV_LINES: _generate_csv_lines(rng),
        schemas.FACT_EVENTS: facts,
        schemas.DIM_PRODUCT: [
            (
                product_id,
                CATEGORY_BASE + product_id % 14,
                rng.choice(BRANDS),
                _random_stored_price(rng),
            )
            for product_id in range(-1, 24)
        ]
        + [(900, CATEGORY_BASE, None, None)],
        schemas.DIM_CATEGORY: [
            (CATEGORY_BASE + i, code, *_split_category_code(code))
            for i, code in enumerate(CATEGORY_CODES)
        ],
        schemas.DIM_DATE: [
            (
                _date_key(hour),
                hour,
                *hour.timetuple()[:4],
                hour.weekday(),
                hour.weekday() > 4,
            )
            for hour in hours[:-2]
        ],
        schemas.LOAD_LOG: [
            (
                run_id,
                file_name,
                datetime(2020, 1, run_id),
                None,
                None,
                None,
                None,
                status,
                None,
            )
            for run_id, file_name, status in [
                (1, "resent.csv", "success"),
                (2, "resent.csv", "running"),
                (3, "old.csv", "success"),
                (5, "failed.csv", "failed"),
                (6, "case.csv", "success"),
                (7, "COMBINED", "success"),
                (8, "resent.csv", None),
                (9, "new.csv", "Success"),
            ]
        ],
    }


def write(data_dir: Path, rows_by_table: Mapping[Table, Sequence[tuple]]) -> Path:
    """Write each table to a Parquet file in `data_dir`, with its rows shuffled."""
    for table, rows in rows_by_table.items():
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        Random(0).shuffle(records)
        prefix = "wh_" if table in schemas.WAREHOUSE_TABLES else ""
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(table.ddl))
        )
        pq.write_table(arrow_table, data_dir / f"{prefix}{table.name}.parquet")
    return data_dir


def _split_category_code(code: str | None) -> tuple[str, str | None]:
    main, dot, sub = ("unknown" if code is None else code).partition(".")
    return main, sub if dot else None


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _date_key(timestamp: datetime) -> int:
    return int(f"{timestamp:%Y%m%d%H}")


def _random_stored_price(rng: Random) -> Decimal:
    return Decimal(rng.choice(["0.00", "9.99", "9.99", "9.99", "20.00", "107.35"]))


def _random_event(rng: Random) -> tuple:
    def maybe_replace(value: object, edge_cases: Sequence) -> object:
        return value if rng.random() < 0.88 else rng.choice(edge_cases)

    product_id = rng.choice([0, 1, rng.randrange(30)])
    user_id = rng.randrange(25)
    linked_user_id = user_id - 1 if user_id % 6 else user_id
    category = maybe_replace(product_id % 16, [None, None, 3, 15])
    return (
        maybe_replace(_random_timestamp(rng), EDGE_CASE_TIMESTAMPS),
        maybe_replace(rng.choice(schemas.EVENT_TYPES), EDGE_CASE_EVENT_TYPES),
        maybe_replace(product_id, [None, -1, 2**63 - 1]),
        None if category is None else CATEGORY_BASE + category,
        (
            None
            if category in (None, 11, 15)
            else maybe_replace(CATEGORY_CODES[category % 12], CATEGORY_CODES)
        ),
        rng.choice(BRANDS),
        maybe_replace(
            maybe_replace(rng.choice([9.99, 20.0, 107.35]), EDGE_CASE_PRICES),
            EDGE_CASE_PRICES,
        ),
        maybe_replace(user_id, [None, user_id]),
        maybe_replace(
            f"s{user_id}",
            [None, PLACEHOLDER_TOKEN, f"s{linked_user_id}", f"S{user_id}"],
        ),
    )


def _events(rng: Random, count: int) -> list[tuple]:
    """Generate events where about a third share one hot key and some are exact duplicates."""
    events = [_random_event(rng)]
    while len(events) < count:
        new_event = _random_event(rng)
        hot_key_event = (BASE_TIMESTAMPS[2], "purchase", 0, *new_event[3:7], 0, "s0")
        events.append(
            rng.choices([new_event, hot_key_event, rng.choice(events)], [6, 3, 1])[0]
        )
    return events


def _generate_raw_events(rng: Random) -> list[tuple]:
    file_names = [name for name in SOURCE_FILES[:-1] for _ in range(300)]
    rows = [
        (name, *event)
        for name, event in zip(file_names, _events(rng, len(file_names)), strict=True)
    ]
    rows += [(SOURCE_FILES[-1], *[None] * 9)] * 2 + [
        (SOURCE_FILES[0], *_random_event(rng))
    ]
    return [(i**3 - 1_000, *row) for i, row in enumerate(rows)]


def _facts(rng: Random) -> list[tuple]:
    facts = []
    for event_id in range(5, 3_000, 3):
        user_id = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        event_time = _random_timestamp(rng)
        product_id = rng.choice([0, rng.randrange(6), rng.randrange(26)])
        event_type = rng.choices([*schemas.EVENT_TYPES, "View"], [5, 3, 4, 0.2])[0]
        session = rng.choice(["s", "S"]) if user_id else "crawl"
        price = _random_stored_price(rng)
        run_id = rng.choice([1, 2, 3, 4, 8, 10])
        values = (event_time, event_type, product_id, user_id, session, price)
        facts.append((event_id, _date_key(event_time), *values, run_id))
    return facts


def _format_csv_field(rng: Random, value: object) -> str:
    if value is None or (isinstance(value, float) and not abs(value) < 1e15):
        text = rng.choice(NULL_MARKERS)
    else:
        text = str(value) + (
            rng.choice(["", " UTC"]) if isinstance(value, datetime) else ""
        )
    needs_quotes = "," in text or '"' in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_file(rng: Random, header: Sequence[str], count: int) -> list[str]:
    lines = [",".join(_format_csv_field(rng, name) for name in header)]
    for event in _events(rng, count):
        values = dict(zip(EVENT_COLUMNS, event, strict=True))
        cells = (values.get(name, rng.choice([1, 2**64])) for name in header)
        fields = [_format_csv_field(rng, cell) for cell in cells]
        row_variants = [fields, fields[:-3], [*fields, ""], fields * 2, []]
        lines.append(",".join(rng.choices(row_variants, [20, 1, 1, 1, 1])[0]))
    return lines


def _generate_csv_lines(rng: Random) -> list[tuple]:
    columns = list(EVENT_COLUMNS)
    header = ",".join(columns)
    files = {
        "inbox/new.csv": _generate_csv_file(rng, columns, 120),
        "inbox/Case.csv": _generate_csv_file(rng, ["extra", *reversed(columns)], 120),
        "inbox/resent.csv": _generate_csv_file(rng, columns, 20),
        "inbox/narrow.csv": _generate_csv_file(rng, ["Brand", *columns[:4]], 10),
        "inbox/bare.csv": [header],
        "inbox/blank.csv": ["", "1"],
        "inbox/surplus.csv": [header, "", "oops" + "," * 9],
        "inbox/february.csv": [header, "2019-02-30 00:00:00,view"],
        "inbox/overflow.csv": [header, f",view,{2**63}"],
        "inbox/fraction.csv": [header, ",view,1.0"],
        "inbox/nulls.csv": [header, "NA"],
        "inbox/upper.CSV": [header],
        "inbox/old/new.csv": [header, "x"],
        "loose.csv": [header],
    }
    lines = [(path, line) for path, file_lines in files.items() for line in file_lines]
    return [(7 * i - 50, *line) for i, line in enumerate(lines)]
