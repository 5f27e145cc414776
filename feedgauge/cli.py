"""Market-data coverage reports, and the loads and checks around them."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from feedgauge.deliveries.inferred_loads import InferredTable
from feedgauge.deliveries.loads import MasterSnapshotLoader, QuoteShards
from feedgauge.deliveries.master import update_store_master
from feedgauge.deliveries.selection import TIMESTAMPED_NAME_PATTERN
from feedgauge.functions.dates import Period
from feedgauge.registry import get_registered_queries
from feedgauge.reports import history
from feedgauge.reports.incremental import MonthlyCoverageTable
from feedgauge.reports.jobs import run_daily_report, run_monthly_report
from feedgauge.runlogs.jobs import write_records, write_summaries
from feedgauge.schemas import ASSET_CLASSES
from feedgauge.session import get_session
from feedgauge.sources.databases import Slices, create_sql_source
from feedgauge.sources.landing import FolderLanding
from feedgauge.sources.regions import default_regions
from feedgauge.sources.stores import (
    DatabaseStore,
    FolderStore,
    Store,
    read_table,
    read_tables,
)
from feedgauge.sources.text_files import read_log_folder
from feedgauge.storage.tables import replace_table
from feedgauge.streaming.deliveries import FolderIngest
from feedgauge.streaming.inputs import watch_folder
from feedgauge.streaming.quotes import DailyCoverage, FeedSessions, ListingRegistry
from feedgauge.streaming.runs import RunStatus
from feedgauge.warehouse.extracts import extract_table
from feedgauge.warehouse.repairs import repair_shards


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.run(args)


def daily(args: argparse.Namespace) -> None:
    """Write the exchange-by-weekday grids of the last 15 days."""
    spark = get_session()
    regions = default_regions(spark) if args.default_regions else None
    store = _store(spark, args)
    run_daily_report(
        store, args.as_of, args.output, args.classes, regions, args.current_year_only
    )


def monthly(args: argparse.Namespace) -> None:
    """Write the exchange-by-month grids of the last 365 days."""
    run_monthly_report(
        _store(get_session(), args), args.as_of, args.output, args.classes
    )


def backfill(args: argparse.Namespace) -> None:
    """Rebuild the daily counts of past report dates, skipping those already stored."""
    quotes, instruments = read_tables(
        get_session(), args.store, "quotes", "instruments"
    )
    period = Period(args.since, args.as_of)
    history.backfill(quotes, instruments, period, f"{args.output}/past_counts")


def extract(args: argparse.Namespace) -> None:
    """Copy a table to a CSV extract."""
    store = _store(get_session(), args)
    extract_table(store, args.table, args.name or args.table, args.output, args.reuse)


def load_master(args: argparse.Namespace) -> None:
    """Load each supplier's newest instrument master."""
    spark = get_session()
    landing = FolderLanding(spark, args.landing)
    MasterSnapshotLoader(spark, args.store).load_newest(
        landing, args.as_of, args.by_name
    )


def update_master(args: argparse.Namespace) -> None:
    """Merge all master deliveries into the instrument master that the reports read."""
    spark = get_session()
    update_store_master(
        FolderStore(spark, args.store), FolderLanding(spark, args.landing)
    )


def load_table(args: argparse.Namespace) -> None:
    """Load a supplier's newest delivery of any layout into a typed, dated table."""
    spark = get_session()
    table = InferredTable(spark, args.store, args.table)
    outcome = table.load(
        FolderLanding(spark, args.landing), args.prefix, args.pattern, args.as_of
    )
    if outcome in ("absent", "unreadable"):
        raise SystemExit(f"Nothing was loaded: the newest delivery is {outcome}")


def repair(args: argparse.Namespace) -> None:
    """Move misfiled quotes into the shards of their class and year."""
    store = FolderStore(get_session(), args.store)
    replace_table(
        repair_shards(store, store.lookup_table("instruments")), args.output, "moves"
    )


def track_months(args: argparse.Namespace) -> None:
    """Merge the store's new quote files into a monthly coverage table."""
    spark = get_session()
    MonthlyCoverageTable(spark, args.output).follow(FolderStore(spark, args.store))


def load_quotes(args: argparse.Namespace) -> None:
    """Load all new quote files into their shards."""
    spark = get_session()
    QuoteShards(spark, args.store).load(FolderLanding(spark, args.landing), args.as_of)


def logs(args: argparse.Namespace) -> None:
    """Summarise a folder of run logs and store their records."""
    files, lines = read_log_folder(get_session(), args.folder)
    write_summaries(files, lines, args.output)
    write_records(lines, args.output)


def watch(args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    spark = get_session()
    if args.job == "deliveries":
        job = FolderIngest(
            spark, args.output, args.inbox, _require_option(args, "suppliers")
        )
        stream = job.arrivals()
    elif args.job == "runs":
        job = RunStatus(spark, args.output)
        stream = watch_folder(spark, args.inbox, "run_logs")
    elif args.job == "coverage":
        instruments = read_table(spark, _require_option(args, "store"), "instruments")
        job = DailyCoverage(spark, args.output, instruments)
        stream = watch_folder(spark, args.inbox, "quotes")
    else:
        job = {"listings": ListingRegistry, "sessions": FeedSessions}[args.job](
            spark, args.output
        )
        stream = watch_folder(spark, args.inbox, "quotes")
    job.start(stream, args.every).awaitTermination()


def query(args: argparse.Namespace) -> None:
    """Run a ready-made query; show its first rows, or store all of them."""
    function = get_registered_queries()[args.name]
    dated = (
        {"as_of": args.as_of}
        if "as_of" in inspect.signature(function).parameters
        else {}
    )
    result = function(get_session(), args.store, **dated)
    if args.output:
        replace_table(result, args.output, args.name)
    else:
        result.show(truncate=60)


def queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in get_registered_queries().items():
        print(f"{name:32} {inspect.getdoc(function).splitlines()[0]}")


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.store:
        return FolderStore(spark, args.store, args.allow_missing_shards)
    if args.allow_missing_shards:
        raise SystemExit(
            'For a database, list the "continents" that it has in its settings'
        )
    settings = json.loads(Path(args.database).read_text(encoding="utf-8"))
    slices = {table: Slices(**cut) for table, cut in settings.pop("slices", {}).items()}
    return DatabaseStore(
        create_sql_source(spark, settings.pop("connection", None), slices), **settings
    )


def _require_option(args: argparse.Namespace, option: str):
    if not getattr(args, option):
        raise SystemExit(f"The {args.job} job needs --{option}")
    return getattr(args, option)


def _build_parser() -> argparse.ArgumentParser:
    dated, output, folder, either, classes, landing = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    dated.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )
    output.add_argument("--output", required=True, help="folder to write into")
    folder.add_argument("--store", required=True, help="folder of the Parquet store")
    source = either.add_mutually_exclusive_group(required=True)
    source.add_argument("--store", help="folder of the Parquet store")
    source.add_argument(
        "--database", metavar="JSON_FILE", help="settings of a SQL source"
    )
    either.add_argument("--allow-missing-shards", action="store_true")
    classes.add_argument(
        "--classes", nargs="+", choices=ASSET_CLASSES, default=ASSET_CLASSES
    )
    landing.add_argument("landing", nargs="+", help="a folder per supplier")

    parser = argparse.ArgumentParser(prog="feedgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        summary = run.__doc__
        command = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.set_defaults(run=run)
        return command

    command = add(daily, either, dated, output, classes)
    command.add_argument(
        "--default-regions", action="store_true", help="ignore report_regions"
    )
    command.add_argument(
        "--current-year-only", action="store_true", help="skip last year's shards"
    )

    add(monthly, either, dated, output, classes)

    command = add(backfill, folder, dated, output)
    command.add_argument(
        "--since", type=date.fromisoformat, required=True, metavar="DATE"
    )

    command = add(extract, either, output)
    command.add_argument("table")
    command.add_argument("--name", help="file name, by default the table's")
    command.add_argument("--reuse", action="store_true", help="keep a finished extract")

    command = add(load_master, landing, folder, dated)
    command.add_argument(
        "--by-name", action="store_true", help="newest by name, not by time"
    )

    add(update_master, landing, folder)

    command = add(load_table, landing, folder, dated)
    command.add_argument(
        "--table", required=True, help="name of the table to create or add to"
    )
    command.add_argument(
        "--prefix", required=True, help="how the dated folders' names start"
    )
    command.add_argument(
        "--pattern",
        default=TIMESTAMPED_NAME_PATTERN,
        help="regular expression for files",
    )

    add(load_quotes, landing, folder, dated)

    add(repair, folder, output)

    add(track_months, folder, output)

    add(logs, output).add_argument("folder")

    command = add(watch, output)
    command.add_argument(
        "job", choices=["coverage", "listings", "sessions", "runs", "deliveries"]
    )
    command.add_argument("inbox", help="folder in which files arrive")
    command.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    command.add_argument(
        "--store", help="for coverage: the store with the instrument master"
    )
    command.add_argument(
        "--suppliers", nargs="+", help="for deliveries: folders in the inbox"
    )

    command = add(query, folder, dated)
    command.add_argument("name", choices=get_registered_queries(), metavar="name")
    command.add_argument("--output", help="folder to store the result in")

    add(queries)
    return parser
