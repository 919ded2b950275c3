"""The command line: `python -m shoptrail COMMAND ...`, or this file under `spark-submit`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.analytics import months
from shoptrail.catalog import discover_queries
from shoptrail.plans import compaction, rebuild, retention, upkeep
from shoptrail.plans.csv_rebuild import rebuild_from_csv
from shoptrail.plans.incremental import FileLoad, load_csv_files
from shoptrail.quality.rules import DEFAULT_RULES, FLAGS, QualityRules
from shoptrail.schemas import FAILED, SUCCESS
from shoptrail.session import get_session
from shoptrail.sources.csv_events import extract_events
from shoptrail.sources.csv_files import CsvFiles
from shoptrail.sources.tables import DataFolder
from shoptrail.storage.scratch import Scratch
from shoptrail.storage.table_store import TableStore
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import carts, feed, ingest, rollups, visits
from shoptrail.streaming.store import StreamStore
from shoptrail.views import run_statement

Command = Callable[[SparkSession, Namespace], int | None]

_STREAM_JOBS = (
    "star",
    "dedup",
    "quality",
    "rollup",
    "category-revenue",
    "trending",
    "visits",
    "carts",
)


def load(spark: SparkSession, args: Namespace) -> int:
    """Validate event CSV files and add the new ones to a warehouse."""
    loads = load_csv_files(spark, args.paths, args.warehouse, args.force, _rules(args))
    print(*map(_summary, loads), sep="\n")
    return int(any(outcome.status == FAILED for outcome in loads))


def refresh(spark: SparkSession, args: Namespace) -> int:
    """Replace a warehouse's whole star with one built from event CSV files."""
    warehouse = Warehouse(spark, args.warehouse)
    with Scratch(spark) as scratch:
        extraction = extract_events(CsvFiles.from_paths(spark, args.paths), scratch)
        if extraction.rejected:
            print(
                f"nothing was replaced, because files were rejected: {extraction.rejected}"
            )
            return 1
        events = scratch.keep(extraction.as_one_batch())
        if args.lenient:
            outcome = rebuild.refresh_lenient(warehouse, events)
        else:
            outcome = rebuild.build_strict(warehouse, events, _rules(args))
    print(f"the star now holds {outcome.rows_loaded} facts")
    return 0


def restage(spark: SparkSession, args: Namespace) -> int:
    """Stage CSV files with inferred types, export their daily rollup and rebuild a lenient star."""
    outcome = rebuild_from_csv(spark, args.paths, args.warehouse, args.export)
    for name, reason in outcome.rejected.items():
        print(f"{name}: set aside ({reason})")
    print(f"the star now holds {outcome.rows_loaded} facts")
    return int(bool(outcome.rejected))


def month(spark: SparkSession, args: Namespace) -> None:
    """Report one month's daily and running sales, reading no other month's facts."""
    star = Warehouse.existing(spark, args.warehouse)
    facts = star.facts_of_month(args.month.year, args.month.month)
    _write_or_show(months.month_to_date(facts, star.products, star.categories), args)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove the facts of long-inactive users, and list the folders that are left to delete."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    stale = retention.erase_inactive_users(warehouse, timedelta(days=args.idle_days))
    print(
        "readers see no inactive user; delete these folders to finish:",
        *stale,
        sep="\n",
    )


def recover(spark: SparkSession, args: Namespace) -> None:
    """Close the runs that a crash left running, and remove their facts."""
    for run in upkeep.recover_unfinished_runs(
        Warehouse.existing(spark, args.warehouse)
    ):
        print(f"closed run {run.run_id} of {run.source_file}")


def dedup(spark: SparkSession, args: Namespace) -> None:
    """Remove the facts that reached a warehouse in more than one file."""
    removed = upkeep.deduplicate_facts(Warehouse.existing(spark, args.warehouse))
    print(f"removed {removed.count()} facts")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small folders of a warehouse or a streaming job, and list those no longer used."""
    store = TableStore.existing(spark, args.store)
    print(
        f"{compaction.compact(store, args.small_rows)} folders fewer are in use; these are not:"
    )
    print(*compaction.find_unused_folders(store), sep="\n")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder, which it never changes."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse tables and event views of a data folder."""
    _write_or_show(
        run_statement(DataFolder(spark, args.data_dir), args.statement, args.csv), args
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from a feed folder. A stopped job resumes where it left off."""
    job = _build_stream_job(feed.read_feed(spark, args.feed, args.batch_bytes), args)
    if args.once:
        feed.process_available_data(job)
    else:
        job.start().awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a file could not be loaded."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32}{function.__doc__}")
        return 0
    if (
        args.command == "stream"
        and args.job == "category-revenue"
        and not args.warehouse
    ):
        parser.error("category-revenue needs --warehouse")
    if args.command == "stream" and args.job in ("star", "dedup") and args.batch_bytes:
        parser.error(
            f"{args.job} needs whole deliveries, which --batch-bytes may split"
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    return args.run(get_session(args.master), args) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shoptrail", description="A clickstream warehouse on PySpark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(run: Command, *positionals: str) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(name)
        return command

    loading = add(load, "warehouse")
    refreshing = add(refresh, "warehouse")
    for command in (loading, refreshing, add(restage, "warehouse", "export")):
        command.add_argument("paths", nargs="+", help="CSV files, or folders of them")
    loading.add_argument(
        "--force", action="store_true", help="reload files that are loaded"
    )
    refreshing.add_argument(
        "--lenient", action="store_true", help="skip the quality gate"
    )
    add(recover, "warehouse")
    add(dedup, "warehouse")
    add(compact, "store").add_argument(
        "--small-rows",
        type=int,
        default=compaction.SMALL_FOLDER_ROWS,
        help="[%(default)s]",
    )
    add(erase, "warehouse").add_argument(
        "--idle-days", type=int, default=30, help="[%(default)s]"
    )
    closing = add(month, "warehouse")
    closing.add_argument("month", type=_first_of_month, help="YYYY-MM")
    asking = add(sql, "data_dir", "statement")
    asking.add_argument(
        "--csv", help="files to query in place as `csv`, with inferred types"
    )

    querying = add(query)
    querying.add_argument("name", choices=discover_queries(), metavar="name")
    querying.add_argument("data_dir")
    for command in (querying, asking, closing):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        command.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )

    streaming = add(stream)
    streaming.add_argument("job", choices=_STREAM_JOBS)
    streaming.add_argument("feed", help="the folder that deliveries are moved into")
    streaming.add_argument(
        "target", help="the folder for the job's tables and checkpoint"
    )
    streaming.add_argument(
        "--warehouse", help="where category-revenue finds its dimensions"
    )
    streaming.add_argument(
        "--once", action="store_true", help="stop after what has landed so far"
    )
    streaming.add_argument(
        "--period-days", type=int, default=7, help="event time for each folder"
    )
    streaming.add_argument(
        "--batch-bytes", type=int, help="work off a backlog in such batches"
    )

    for command in (loading, refreshing, streaming):
        _add_rule_options(command)
    return parser


def _add_rule_options(command: ArgumentParser) -> None:
    add = partial(
        command.add_argument_group("quality rules").add_argument, help="[%(default)s]"
    )
    add("--earliest", type=datetime.fromisoformat, default=DEFAULT_RULES.earliest)
    add("--latest", type=datetime.fromisoformat, default=DEFAULT_RULES.latest)
    add("--max-price", type=float, default=DEFAULT_RULES.max_price)


def _first_of_month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m")


def _rules(args: Namespace) -> QualityRules:
    return QualityRules(
        max_price=args.max_price, earliest=args.earliest, latest=args.latest
    )


def _build_stream_job(events: DataFrame, args: Namespace) -> DataStreamWriter:
    spark = events.sparkSession
    if args.job == "star":
        return ingest.load_star(events, Warehouse(spark, args.target), _rules(args))
    store = StreamStore(spark, args.target, args.period_days)
    if args.job == "quality":
        return ingest.monitor_quality(events, store, _rules(args))
    if args.job == "category-revenue":
        warehouse = Warehouse.existing(spark, args.warehouse)
        return rollups.category_revenue(
            events, store, warehouse.products, warehouse.categories
        )
    plain_jobs = {
        "dedup": ingest.drop_repeats,
        "rollup": rollups.daily_rollup,
        "trending": rollups.trending_products,
        "visits": visits.track_visits,
        "carts": carts.track_open_carts,
    }
    return plain_jobs[args.job](events, store)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def _summary(outcome: FileLoad) -> str:
    headline = f"{outcome.source_file}: {outcome.status}"
    if outcome.status != SUCCESS:
        return f"{headline} ({outcome.error})" if outcome.error else headline
    counts = (
        f"{outcome.rows_extracted} rows read, {outcome.rows_dropped} dropped, "
        f"{outcome.rows_orphaned} without a category, {outcome.rows_loaded} loaded"
    )
    hits = (
        f"\n    {flag}: {outcome.quality[flag]}"
        for flag in FLAGS
        if outcome.quality[flag]
    )
    return f"{headline}, {counts}{''.join(hits)}"


if __name__ == "__main__":
    raise SystemExit(main())
