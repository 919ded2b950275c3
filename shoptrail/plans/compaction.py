"""Table store maintenance: compact small folders and list unreferenced ones.

Run these while no load or streaming job is writing to the store.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import partial

from shoptrail.operators.concurrent import run_concurrently
from shoptrail.schemas import DIMENSIONS, FACT_EVENTS, LOAD_LOG, Table
from shoptrail.storage.filesystem import Location
from shoptrail.storage.table_store import Change, PartitionLabel, Part, TableStore
from shoptrail.storage.warehouse import MULTI_RUN_LABEL
from shoptrail.streaming.journals import FIRST, apply_retractions

SMALL_FOLDER_ROWS = 100_000

# Each load appends a small part to these tables, and no job depends on their partitioning.
_FULL_MERGE_TABLES = {table.name for table in (*DIMENSIONS, LOAD_LOG)}


def compact(store: TableStore, small_rows: int = SMALL_FOLDER_ROWS) -> int:
    """Merge folders with fewer than `small_rows` rows and return the reduction in folder count.

    Monthly fact partitions and streaming periods are preserved. Readers see the same rows
    throughout, and the result is published atomically once the whole job completes.
    """
    merge_tasks = []
    for table in store.tables:
        parts_by_label = defaultdict(list)
        for part, row_count in store.count_by_part(table, store.parts(table)).items():
            if row_count < small_rows:
                parts_by_label[_merged_label(part)].append(part)
        for label, parts in parts_by_label.items():
            if len(parts) > 1:
                merge_tasks.append(partial(_merge_parts, store, table, label, parts))
    if not merge_tasks:
        return 0
    try:
        change = sum(run_concurrently(store.spark, merge_tasks), Change())
        store.publish(change)
    finally:
        store.discard_unpublished()
    return len(change.drop) - len(change.add)


def find_unused_folders(store: TableStore, tables: Collection[Table] = ()) -> list[str]:
    """Return the unreferenced folders of `tables`, defaulting to all tables in the store.

    They are not deleted here, because a running query or a clone may still read them.
    """

    def iter_unused_folders(
        folder: Location, active_paths: Collection[str]
    ) -> Iterator[str]:
        if str(folder) in active_paths or not folder.exists():
            return
        paths_by_subfolder = defaultdict(list)
        for path in active_paths:
            paths_by_subfolder[path.removeprefix(f"{folder}/").split("/")[0]].append(
                path
            )
        for name in folder.folder_names():
            if name in paths_by_subfolder:
                yield from iter_unused_folders(folder / name, paths_by_subfolder[name])
            else:
                yield f"{folder}/{name}"

    return [
        folder
        for table in tables or store.tables
        for folder in iter_unused_folders(
            store.root / table.name, [p.path for p in store.parts(table)]
        )
    ]


def _merged_label(part: Part) -> PartitionLabel:
    if part.table == FACT_EVENTS.name and part.label:
        return MULTI_RUN_LABEL, *part.label[1:]
    return () if part.table in _FULL_MERGE_TABLES else part.label


def _merge_parts(
    store: TableStore, table: Table, label: PartitionLabel, parts: Sequence[Part]
) -> Change:
    df = store.read_parts(table, parts)
    span_bounds = [bound for part in parts for bound in part.span]
    if span_bounds:
        [merged_part] = store.stage(
            table, apply_retractions(df).hint("rebalance"), sort=[FIRST]
        ).add
        merged_part = merged_part._replace(span=(min(span_bounds), max(span_bounds)))
    else:
        [merged_part] = store.stage(table, df.hint("rebalance")).add
    return Change(add=(merged_part._replace(label=label),), drop=tuple(parts))
