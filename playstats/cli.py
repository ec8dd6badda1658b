"""Command-line interface. Run ``python -m playstats --help`` to list the commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from playstats.ingest.loaders import load_delivery, load_delivery_in_bulk
from playstats.ingest.staging import stage_lines
from playstats.maintenance.erasure import erase_users
from playstats.maintenance.merging import merge_duplicate_recordings
from playstats.maintenance.references import repair_references
from playstats.maintenance.undo import undo_load
from playstats.model import TABLES
from playstats.plans.whole_run import ingest_and_report
from playstats.quality import constraints
from playstats.registry import named_queries
from playstats.reports.export import export_reports
from playstats.reports.standard import count_users
from playstats.scratch import temporary_folder
from playstats.session import start_session
from playstats.sources.event_files import read_lines
from playstats.sources.store import Store
from playstats.streaming.loading import load_arriving_files

_ARGUMENTS = {
    "input": {"help": "a JSON-lines file, or a folder or glob of them"},
    "store": {"help": "the folder of the store"},
    "output": {"help": "the folder for the CSV reports"},
    "checkpoint": {"help": "the folder in which the stream saves its progress"},
    "name": {"help": "a query that the list command shows"},
    "dataset": {"help": "a folder with one <table>.parquet per table"},
    "statement": {"help": "Spark SQL over the seven tables"},
    "day": {"type": date.fromisoformat, "help": "a day such as 2019-03-01"},
    "requests": {"help": "a Parquet table with the user_name values to erase"},
    "retired": {
        "help": "a folder outside the store for the superseded files; destroy it afterwards"
    },
    "--bulk": {
        "action": "store_true",
        "help": "let each table take what it can use of a line; no tags",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "created_at of new rows, in UTC (default: now)",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "the most files to load at once",
    },
    "--month": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "any day of a month; may be repeated",
    },
    "--save": {
        "help": "write the whole result as Parquet to this new folder instead of showing its start"
    },
}


def create(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create any missing tables in a store."""
    Store(spark, args.store).create()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load event files into a store."""
    loader = load_delivery_in_bulk if args.bulk else load_delivery
    load_report = loader(spark, args.input, args.store, args.load_time)
    print(f"{load_report.records} records processed")
    if load_report.discarded_ids:
        print(f"{load_report.discarded_ids} malformed identifiers discarded")


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the event files added to a folder since the last checkpoint."""
    paths = (args.input, args.store, args.checkpoint)
    load_arriving_files(
        spark, *paths, args.files_per_batch, args.every
    ).awaitTermination()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the five standard reports of a store as CSV."""
    _show_results(export_reports(spark, args.store, args.output))


def users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the users who listened on one day, reading only that month."""
    print(
        count_users(Store(spark, args.store).listens_on([args.day])).first().user_count
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load event files and export the reports."""
    _show_results(
        ingest_and_report(spark, args.input, args.store, args.output, args.load_time)
    )


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the constraints of a store, and exit with 1 on any violation."""
    store = Store(spark, args.store)
    tables = {table: store.read(table) for table in TABLES}
    checks = {
        "repeated keys": constraints.find_duplicate_keys(tables),
        "missing parents": constraints.find_orphan_keys(tables),
        "missing values": constraints.count_null_violations(tables),
    }
    violations = {name: df for name, df in checks.items() if not df.isEmpty()}
    _show_results(violations)
    return 1 if violations else 0


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files across a store, or only in selected months of the listens table."""
    store = Store(spark, args.store)
    if args.month:
        store.compact_listens(args.month)
    else:
        store.compact()


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the listens of users who requested erasure."""
    _show_results(
        {
            "rewritten months": erase_users(
                spark, args.store, spark.read.parquet(args.requests), args.retired
            )
        }
    )


def undo(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the rows loaded into a store on a given day."""
    _show_results(
        {
            "rows of the load": undo_load(spark, args.store, args.day)
            .groupBy("table_name", "outcome")
            .count()
        }
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge track keys that refer to the same recording."""
    _show_results({"surviving tracks": merge_duplicate_recordings(spark, args.store)})


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore missing parents from event files, and set aside the rows that stay orphans."""
    with temporary_folder(spark) as folder:
        staged_df = stage_lines(read_lines(spark, args.input), folder, "delivery")
        print(
            repair_references(
                spark, args.store, staged_df, args.load_time or datetime.now(UTC)
            )
        )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on a store."""
    Store(spark, args.store).register_views()
    _write_or_show(spark.sql(args.statement), args.save)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a dataset folder."""
    _write_or_show(named_queries()[args.name](spark, args.dataset), args.save)


_COMMANDS: dict[Callable, tuple[str, ...]] = {
    create: ("store",),
    ingest: ("input", "store", "--bulk", "--load-time"),
    follow: ("input", "store", "checkpoint", "--every", "--files-per-batch"),
    report: ("store", "output"),
    users: ("store", "day"),
    run: ("input", "store", "output", "--load-time"),
    check: ("store",),
    compact: ("store", "--month"),
    erase: ("store", "requests", "retired"),
    undo: ("store", "day"),
    merge: ("store",),
    repair: ("input", "store", "--load-time"),
    sql: ("store", "statement", "--save"),
    query: ("name", "dataset", "--save"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(
        "playstats", description="Load, check and analyse music-listening history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    args = parser.parse_args(argv)

    if args.command is None:
        for name, query_fn in named_queries().items():
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    if args.command is query and args.name not in named_queries():
        parser.error(f"there is no query {args.name}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playstats").setLevel(logging.INFO)
    return args.command(start_session(), args) or 0


def _show_results(results: dict[str, DataFrame]) -> None:
    for name, df in results.items():
        print(name)
        df.show(truncate=60)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)
