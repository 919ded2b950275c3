from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import signum

from shoptrail.schemas import WAREHOUSE_TABLES, Table
from shoptrail.session import writing
from shoptrail.storage.filesystem import ManagedFolder
from shoptrail.storage.scratch import Scratch, get_checkpoint_dir
from shoptrail.storage.table_store import Change, ConcurrentWriteError, Part, TableStore
from tests.support import collect_sorted_rows, collect_sorted_values

NUMBERS = Table("numbers", {"id": "bigint"})
LABELS = Table("labels", {"id": "int", "label": "string"})


def test_staged_tables_become_visible_atomically_on_publish(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    reordered = spark.range(1).selectExpr("7 AS label", "'spare' AS extra", "id")
    change = store.stage(NUMBERS, spark.range(3)) + store.stage(LABELS, reordered)
    assert TableStore(spark, tmp_path).read(NUMBERS).isEmpty()

    store.publish(change)
    reader = TableStore(spark, tmp_path)
    assert collect_sorted_values(reader.read(NUMBERS), "id") == [0, 1, 2]
    assert collect_sorted_rows(reader.read(LABELS)) == [(0, "7")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    old = store.replace(NUMBERS, spark.range(2))
    new = store.replace(NUMBERS, old.selectExpr("id + 10 AS id"))
    assert (collect_sorted_values(old, "id"), collect_sorted_values(new, "id")) == (
        [0, 1],
        [10, 11],
    )


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.replace(NUMBERS, spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(NUMBERS, spark.range(5))
    assert TableStore(spark, tmp_path).read(NUMBERS).count() == 1


def test_read_prunes_unselected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace(NUMBERS, spark.range(-3, 3), by={"sign": signum("id").cast("int")})
    negative = TableStore(spark, tmp_path).read(NUMBERS, [(-1,)])
    assert collect_sorted_values(negative, "id") == [-3, -2, -1]
    assert all("/sign=-1/" in file for file in negative.inputFiles())


def test_discard_removes_only_unpublished_data(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace(NUMBERS, spark.range(2))
    store.stage(NUMBERS, spark.range(9))
    store.discard_unpublished()
    assert len(list((tmp_path / "numbers").iterdir())) == 1
    assert store.read(NUMBERS).count() == 2


def test_delete_rejects_paths_outside_managed_folder(spark, tmp_path):
    folder = ManagedFolder(spark, tmp_path)
    for outside_path in (tmp_path, f"{folder}/..", f"{folder}-neighbour"):
        with pytest.raises(ValueError, match="not within"):
            folder.delete_within(outside_path)


def test_copied_store_reads_its_own_files(spark, tmp_path):
    TableStore(spark, tmp_path / "first").replace(NUMBERS, spark.range(2))
    shutil.copytree(tmp_path / "first", tmp_path / "the copy [2]")
    copied = TableStore(spark, tmp_path / "the copy [2]").read(NUMBERS)
    assert copied.count() == 2
    assert not any("/first/" in file for file in copied.inputFiles())


def test_creating_warehouse_tables_is_idempotent(warehouse):
    warehouse.create_tables()
    warehouse.create_tables()
    reader = warehouse.reopen()
    assert reader.version == 1
    assert set(reader.schemas) == {table.name for table in WAREHOUSE_TABLES}
    for table in WAREHOUSE_TABLES:
        assert reader.read(table).dtypes == list(table.columns.items())


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(urlparse(scratch.keep(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    session = Mock(
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_most_manifests_stay_small_regardless_of_part_count(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    parts = tuple(
        Part("numbers", f"{store.root}/numbers/{n}", (n,)) for n in range(3000)
    )
    store.publish(Change(add=parts[:2000]))
    for offset in range(0, 260, 20):
        store.publish(Change(add=parts[2000 + offset :][:20], drop=parts[offset:][:5]))
        reader = TableStore(spark, tmp_path)
        assert (reader.version, reader.parts(NUMBERS)) == (
            store.version,
            store.parts(NUMBERS),
        )
        store = reader
    sizes = [
        file.stat().st_size for file in sorted(tmp_path.glob("_manifests/[0-9]*.json"))
    ]
    assert sum(size > sizes[0] / 5 for size in sizes) == 2


def test_write_context_temporarily_sets_only_unset_configs(spark):
    session = spark.newSession()
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with writing(session):
        with writing(session):
            assert session.conf.get("spark.sql.adaptive.enabled") == "false"
        assert session.conf.get(cleanup_key) == "true"
    assert session.conf.get(cleanup_key, None) is None
