"""Tests for reading CSV files from disk. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import gzip
import itertools
import re
from collections import defaultdict

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.schemas import CSV_LINES, EVENT_COLUMNS
from shoptrail.sources.csv_events import extract_events
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.sources.csv_inspection import find_malformed_lines, read_inferred
from shoptrail.sources.tables import DataFolder
from shoptrail.storage.scratch import Scratch
from tests import rough_shop
from tests.support import (
    START_TIME,
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    collect_sorted_values,
)

HEADER = ",".join(EVENT_COLUMNS)


def line(product=1, price="9.50"):
    return f"2019-10-01 09:00:00 UTC,view,{product},10,garden.mower,acme,{price},100,s1"


def extract(spark, *paths):
    return extract_events(CsvFiles.from_paths(spark, paths), Scratch(spark))


@pytest.mark.parametrize("max_tasks", ["3", "1000"])
def test_preserves_line_order_across_input_splits(spark, tmp_path, max_tasks):
    for name, count in (("long.csv", 1_500), ("short.csv", 3), ("middling.csv", 200)):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *map(line, range(1, count + 1))])
        )
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.maxPartitionNum": max_tasks,
    }
    with session_settings(spark, split_settings):
        extraction = extract(spark, tmp_path)
    split_ids_df = extraction.events.where("source_file = 'long.csv'").selectExpr(
        "row_seq >> 33"
    )
    assert split_ids_df.distinct().count() > 5
    assert extraction.numbered().where("row_no = product_id").count() == 1_703
    ordered_rows = collect_sorted_rows(
        extraction.as_one_batch(), "row_seq", "source_file", "product_id"
    )
    assert [row[1:] for row in ordered_rows] == sorted(row[1:] for row in ordered_rows)


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        f"\ufeff{HEADER}\r\n{line()}\r\n", encoding="utf-8"
    )
    names = ["note", *reversed(EVENT_COLUMNS)]
    fields = ['"a, ""b"""', *reversed(line().split(","))]
    (tmp_path / "turned [1] 5%+é.csv").write_text(
        f"{','.join(names)}\n{','.join(fields)}"
    )
    expected_event = (START_TIME, "view", 1, 10, "garden.mower", "acme", 9.5, 100, "s1")
    assert collect_sorted_rows(extract(spark, tmp_path).numbered()) == [
        ("plain.csv", 1, *expected_event),
        ("turned [1] 5%+é.csv", 1, *expected_event),
    ]


def test_skips_lines_with_extra_fields_and_pads_missing_fields(spark, tmp_path):
    short_line = line(2).rsplit(",", 1)[0]
    trailing_comma = line(3, price="oops") + ","
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, line(1, "NaN"), "", short_line, trailing_comma])
    )
    extraction = extract(spark, tmp_path)
    assert extraction.checks == [("a.csv", "accepted", "", 2, 1)]
    parsed_rows = collect_sorted_rows(
        extraction.events, "product_id", "price", "user_session"
    )
    assert parsed_rows == [(1, None, "s1"), (2, 9.5, None)]
    assert collect_sorted_rows(
        find_malformed_lines(CsvFiles.from_paths(spark, [tmp_path]))
    ) == [
        ("a.csv", 4, 9, 8, "padded", short_line),
        ("a.csv", 5, 9, 10, "skipped", trailing_comma),
    ]


def test_rejects_invalid_files_and_extracts_valid_file(spark, tmp_path):
    (tmp_path / "old").mkdir()
    contents = {
        "good.csv": f"{HEADER}\n{line()}",
        "price.csv": f"{HEADER}\n{line()}\n{line(price='abc')}",
        "brandless.csv": f"{HEADER.replace('brand', 'Brand')}\n{line()}",
        "header.csv": HEADER,
        "void.csv": "",
        "partial.csv.tmp": "ignored",
        "old/good.csv": "ignored",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "latin.csv").write_text(f"{HEADER}\n{line()}é", encoding="latin-1")
    extraction = extract(spark, tmp_path)
    assert collect_sorted_values(extraction.events, "source_file") == ["good.csv"]
    assert extraction.rejected == {
        "price.csv": "bad_value",
        "latin.csv": "bad_value",
        "brandless.csv": "missing_columns: brand",
        "header.csv": "no_data",
        "void.csv": f"missing_columns: {','.join(sorted(EVENT_COLUMNS))}",
    }


def test_excluded_files_are_never_opened(spark, tmp_path):
    (tmp_path / "new.csv").write_text(f"{HEADER}\n{line()}")
    (tmp_path / "loaded.csv.gz").write_text("not gzip, so reading it would fail")
    files = CsvFiles.from_paths(spark, [tmp_path, tmp_path / "loaded.csv.gz"])
    assert files.names == ["loaded.csv.gz", "new.csv"]
    assert files.only(["new.csv"]).lines.count() == 2


def test_reads_gzip_file_from_explicit_path(spark, tmp_path):
    path = tmp_path / "a.csv.gz"
    path.write_bytes(gzip.compress(f"{HEADER}\n{line(1)}\n{line(2)}".encode()))
    assert collect_sorted_rows(
        extract(spark, path).numbered(), "row_no", "product_id"
    ) == [(1, 1), (2, 2)]


def test_rejects_missing_paths_empty_folders_and_duplicate_basenames(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        extract(spark, tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        extract(spark, tmp_path)
    (tmp_path / "a.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="base name"):
        extract(spark, tmp_path, tmp_path / "a.csv")


def test_well_formed_files_can_be_queried_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id;price;brand\n5000000000;1.5;"a ""b"""\n')
    inferred_df = read_inferred(spark, str(tmp_path), delimiter=";")
    assert inferred_df.dtypes == [
        ("id", "bigint"),
        ("price", "double"),
        ("brand", "string"),
    ]
    assert collect_sorted_rows(inferred_df) == [(5_000_000_000, 1.5, 'a "b"')]


def test_inferred_timestamps_preserve_wall_clock_time(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "at\n2019-10-01 09:00:00 UTC\n2019-10-06 02:30:00.5\n"
    )
    inferred_df = read_inferred(spark, str(tmp_path))
    assert inferred_df.dtypes == [("at", "timestamp_ntz")]
    assert list(map(str, collect_sorted_values(inferred_df, "at"))) == [
        str(START_TIME),
        "2019-10-06 02:30:00.500000",
    ]


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    names = [".a.csv", "_b.csv", "c.csv"]
    for product, name in enumerate(names):
        (tmp_path / name).write_text(f"{HEADER}\n{line(product)}")
    actual = collect_sorted_rows(
        extract(spark, tmp_path).events, "product_id", "source_file"
    )
    assert actual == list(enumerate(names))
    assert extract(spark, tmp_path / "_b.csv").checks == [
        ("_b.csv", "accepted", "", 1, 0)
    ]


def test_landed_files_include_empty_files_and_hidden_folders(spark, tmp_path):
    (tmp_path / "inbox" / "_old").mkdir(parents=True)
    (tmp_path / "inbox" / "void.csv").touch()
    (tmp_path / "inbox" / "_old" / "c.csv").write_text(f"{HEADER}\n{line()}")
    listing_df = DataFolder(spark, tmp_path).landed_files()
    assert collect_sorted_rows(listing_df) == [
        ("inbox/_old/c.csv", 2),
        ("inbox/void.csv", 0),
    ]


def test_repeated_header_is_rejected_as_bad_value(spark, tmp_path):
    (tmp_path / "twice.csv").write_text(f"{HEADER}\n{line()}\n{HEADER}\n{line()}")
    (tmp_path / "late.csv").write_text(f"\n{HEADER}\nalone")
    checks = [(check.verdict, *check[3:]) for check in extract(spark, tmp_path).checks]
    assert checks == [("missing_columns", 1, 1), ("bad_value", 3, 0)]


@pytest.fixture(scope="module")
def both_forms(tmp_path_factory):
    """Write the same inbox to two data folders: one as a table of lines, one as CSV files."""
    tables = rough_shop.tables()
    hidden_file_lines = itertools.product(
        ["inbox/_a.csv", "inbox/old/.b.csv"], [HEADER, line()]
    )
    tables[CSV_LINES] += [
        (seq, *row) for seq, row in enumerate(hidden_file_lines, 10**9)
    ]
    table_dir = rough_shop.write(tmp_path_factory.mktemp("table"), tables)

    files = defaultdict(str)
    for _, path, text in sorted(tables.pop(CSV_LINES)):
        files[path] += f"{text}\n"
    files_dir = rough_shop.write(tmp_path_factory.mktemp("real files"), tables)
    for path, text in files.items():
        (files_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (files_dir / path).write_text(text)
    return table_dir, files_dir


@pytest.mark.parametrize(
    "name",
    [name for name in discover_queries() if "csv" in name or name == "pending_sources"],
)
def test_csv_files_and_lines_table_produce_same_rows(spark, both_forms, name):
    from_table_df, from_files_df = (
        discover_queries()[name](spark, folder) for folder in both_forms
    )
    if name == "pending_sources":
        from_table_df = from_table_df.where("file_path LIKE 'inbox/%'")
    assert_same_rows(from_files_df.collect(), from_table_df.collect())


@pytest.mark.parametrize(
    "name, copies",
    [
        ("csv_folder_profile", 0),
        ("category_value_csv", 0),
        ("csv_to_warehouse_load", 2),
    ],
)
def test_csv_row_materialization_count(spark, both_forms, monkeypatch, name, copies):
    original_keep, materialized_dfs = Scratch.keep, []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized_dfs.append(df) or original_keep(scratch, df),
    )
    discover_queries()[name](spark, both_forms[1])
    assert (
        sum(bool(re.search("line_text|user_id", str(df))) for df in materialized_dfs)
        == copies
    )
