"""Tests for rebuilding from CSV files without a declared schema, using synthetic events."""

from __future__ import annotations

import duckdb
import pytest

from shoptrail.plans.csv_rebuild import rebuild_from_csv, rebuild_report
from shoptrail.plans.working_tables import DAILY_ROLLUP, export_parquet
from shoptrail.schemas import RAW_EVENTS
from shoptrail.storage.warehouse import Warehouse
from tests.support import START_TIME, collect_sorted_rows
from tests.test_csv_files import HEADER, line


def test_rebuild_stages_extra_columns_and_rerun_overwrites_export(spark, tmp_path):
    inbox, warehouse_dir, export_dir = (
        tmp_path / name for name in ("inbox", "warehouse", "daily")
    )
    inbox.mkdir()
    files = {
        "a.csv": f"{HEADER},size,seen.at,Price\n{line().replace('acme', '007')},2,{START_TIME} UTC,x",
        "b.csv": f"size,{HEADER}\n2.5,{line(2, price='3')}\nNA,{line(3, price='')}",
        "c.csv": f"{HEADER},size,other\n{line(price='dear')},large,1",
    }
    for name, text in files.items():
        (inbox / name).write_text(text)
    result = rebuild_from_csv(spark, [inbox], warehouse_dir, export_dir)
    assert (result.rows_loaded, result.rejected) == (2, {"c.csv": "bad_value"})

    warehouse = Warehouse(spark, warehouse_dir)
    [staging_df] = (
        warehouse.read(table)
        for table in warehouse.tables
        if table.name == "staging_events"
    )
    extra_columns = {"Price_": "string", "seen.at": "timestamp_ntz", "size": "double"}
    assert dict(staging_df.dtypes) == RAW_EVENTS.columns | extra_columns
    assert collect_sorted_rows(staging_df, "row_seq", "brand", "`seen.at`", "size") == [
        (1, "007", START_TIME, 2.0),
        (2, "acme", None, 2.5),
        (3, "acme", None, None),
    ]
    report_df = rebuild_report(warehouse, export_dir)
    assert collect_sorted_rows(report_df) == [
        (START_TIME.date(), "view", 3, 2, 12.5, 2, 12.5, 1)
    ]

    rebuild_from_csv(spark, [inbox / "b.csv"], warehouse_dir, export_dir)
    assert duckdb.sql(f"FROM '{export_dir}/**/*.parquet'").fetchall() == [
        (START_TIME.date(), "view", 1, 3)
    ]


def test_export_does_not_overwrite_unrelated_files(warehouse, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_parquet(warehouse, DAILY_ROLLUP, tmp_path / "mine")
