"""Build and query a shop's warehouse. The exit status is 0 on success, 1 on failure and 3 if the data has faults."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import customer_history
from tillhouse.plans.checks import check_warehouse
from tillhouse.plans.daily import STAGES, DailyRun
from tillhouse.plans.incremental import apply_order_changes
from tillhouse.plans.loading import (
    export_typed_tables,
    exported_totals,
    load_typed_tables,
)
from tillhouse.plans.marts import (
    diff_builds,
    rebuild_dependents,
    rebuild_marts,
    restore_catalog,
    summarize_marts,
)
from tillhouse.plans.silver import refresh_silver
from tillhouse.queries import find_queries
from tillhouse.reports.star_sales import sales_by_attributes
from tillhouse.runtime import build_session, materialize
from tillhouse.sources import landing
from tillhouse.sources.database import Database
from tillhouse.sources.shop import Loaded, export_from_csv, open_shop
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.alerts import LateDeliveryAlerts
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.items import DailyRevenue, SilverItems
from tillhouse.streaming.jobs import FILE_FORMATS
from tillhouse.streaming.order_feed import FeedMonitor, OrderActivity, OrderStatus
from tillhouse.tables import (
    CUSTOMER_EXTRACTS_SCHEMA,
    CUSTOMERS,
    ORDER_CHANGES_SCHEMA,
    SOURCE_LINES_SCHEMA,
)

logger = logging.getLogger(__name__)

SUCCESS = 0
FAILURE = 1
CHECKS_FAILED = 3

PASSWORD_ENV_VAR = "TILLHOUSE_DB_PASSWORD"
MAX_DISPLAY_ROWS = 120

STREAMS = {
    "silver-items": SilverItems,
    "customer-history": CustomerHistory,
    "order-status": OrderStatus,
    "order-activity": OrderActivity,
    "late-delivery-alerts": LateDeliveryAlerts,
}
STREAMS_WITH_SHOP = {"daily-revenue": DailyRevenue, "feed-monitor": FeedMonitor}

# A command returns its exit status, or None for success.
Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return (
            args.command(SparkSession.getActiveSession() or build_session(), args)
            or SUCCESS
        )
    except Exception:
        logger.exception("%s failed", args.command.__name__)
        return FAILURE


def daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run, resume or partly repeat the whole job from CSV files to a checked star schema."""
    run = DailyRun(
        warehouse=_get_warehouse(spark, args),
        source_dir=args.source,
        run_ts=args.run_time,
        calendar=args.calendar and tuple(args.calendar),
        multi_line=args.multi_line,
        retry_delay=timedelta(seconds=args.retry_seconds),
    )
    verdicts = run.run(args.from_stage)
    if args.summary:
        _show(run.summary())
    return _report_checks(verdicts)


def land(spark: SparkSession, args: argparse.Namespace) -> int:
    """Copy a folder of source files into bronze. Fails, after landing the rest, if one is missing or empty."""
    return _report_landing(
        landing.land_files(spark, args.source, args.bronze, args.delivery)
    )


def land_lines(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land every delivery in a Parquet table of lines. Fails, after landing the rest, if a file is unusable."""
    lines = spark.read.schema(SOURCE_LINES_SCHEMA).parquet(args.table)
    return _report_landing(landing.land_lines(lines, args.bronze))


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the bronze CSV folders into silver Parquet folders."""
    _show(
        refresh_silver(
            spark,
            args.bronze,
            args.silver,
            args.run_time,
            args.delivery,
            args.multi_line,
        )
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the typed tables' rows with those of the warehouse's silver folders."""
    _show(load_typed_tables(_get_warehouse(spark, args)))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the customer history from a Parquet table of earlier extracts."""
    extracts = spark.read.schema(CUSTOMER_EXTRACTS_SCHEMA).parquet(args.table)
    warehouse = _get_warehouse(spark, args)
    customer_history.backfill(warehouse.history, extracts)
    warehouse.publish_history()


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the loaded customers into the history."""
    warehouse = _get_warehouse(spark, args)
    warehouse.history.apply(Loaded(warehouse).silver(CUSTOMERS), args.run_time)
    warehouse.publish_history()


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the views and replace the dimensions and facts."""
    warehouse = _get_warehouse(spark, args)
    rebuild_marts(warehouse, args.calendar and tuple(args.calendar))
    if args.summary:
        _show(summarize_marts(warehouse))


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one model and the tables that depend on it, leaving all others as they are."""
    logger.info(
        "Replaced: %s",
        ", ".join(rebuild_dependents(_get_warehouse(spark, args), args.model))
        or "no table",
    )


def diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the keys that differ between two builds, by default the latest and the one before it."""
    builds = _get_warehouse(spark, args).builds
    new = builds.numbered(args.new) if args.new else builds.current()
    if args.old_warehouse:
        old_builds = Warehouse(spark, args.old_warehouse).builds
        old = old_builds.numbered(args.old) if args.old else old_builds.current()
    else:
        old = builds.numbered(args.old or new.number - 1)
    _write_or_show(diff_builds(spark, old, new), args.output)


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Evaluate all declared checks on the latest build, and list those that fail."""
    warehouse = _get_warehouse(spark, args)
    restore_catalog(warehouse)
    return _report_checks(materialize(check_warehouse(warehouse), "verdicts"))


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Empty and reload the typed tables in an SQL database."""
    database = Database(
        spark, args.url, args.user, os.environ.get(PASSWORD_ENV_VAR), args.connections
    )
    export_typed_tables(_get_warehouse(spark, args), database)
    _show(exported_totals(database))


def merge_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a Parquet table of order changes to the warehouse's live orders and live sales fact."""
    apply_order_changes(
        _get_warehouse(spark, args),
        spark.read.schema(ORDER_CHANGES_SCHEMA).parquet(args.table),
    )


def to_parquet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the source CSV files as raw Parquet tables, for the queries that read raw rows."""
    export_from_csv(spark, args.source, args.output, args.multi_line)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, model or other query, and show its first rows or store all of them."""
    _write_or_show(find_queries()[args.name](spark, args.data), args.output)


def sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Total the sales fact by any attributes of its dimensions."""
    _write_or_show(
        sales_by_attributes(spark, args.data, args.by, args.months), args.output
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the files arriving in its inboxes, resuming from its saved progress."""
    if args.job in STREAMS:
        job = STREAMS[args.job](spark, args.root)
    elif args.data:
        job = STREAMS_WITH_SHOP[args.job](spark, args.root, open_shop(spark, args.data))
    else:
        raise ValueError(
            f"{args.job} looks rows up in a shop's tables, so it needs --data."
        )
    running = job.start(
        *args.inbox,
        file_format=args.format,
        every=args.every,
        files_per_batch=args.files_per_batch,
    )
    running.awaitTermination()
    _show(job.result())
    quarantined = job.quarantined()
    if quarantined is None or quarantined.isEmpty():
        return SUCCESS
    logger.error("The job has quarantined these rows:")
    _show(quarantined)
    return CHECKS_FAILED


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a versioned table, or a warehouse's latest build, no longer uses. Nothing is removed."""
    store = (
        VersionedTable(spark, args.table)
        if args.table
        else Warehouse(spark, args.warehouse).builds
    )
    for folder in store.obsolete_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each command is named after its function and described by its docstring."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared_options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name,
            parents=shared_options,
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        return own

    source = _shared_option(
        "--source", required=True, help="folder with the eight source CSV files"
    )
    bronze = _shared_option(
        "--bronze", required=True, help="root of the bronze folders"
    )
    table = _shared_option("--table", required=True, help="folder of the table")
    data = _shared_option(
        "--data",
        required=True,
        help="a warehouse root, its folder 'live', or a folder of raw tables",
    )
    output = _shared_option("--output", help="new Parquet folder for the result")
    run_time = _shared_option(
        "--run-time", required=True, type=_run_time, help="such as 2022-01-01T00:00:00"
    )
    multi_line = _shared_option(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )
    summary = _shared_option(
        "--summary",
        action="store_true",
        help="scan the built tables and show their counts",
    )
    calendar = _shared_option(
        "--calendar",
        type=date.fromisoformat,
        nargs=2,
        help="first day and day after the last; later builds keep it",
    )
    warehouse = _shared_option(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--prefix",
        default="",
        help="put before the catalog namespaces 'staging' and 'analytics'",
    )

    own = add(daily, source, warehouse, run_time, calendar, multi_line, summary)
    own.add_argument(
        "--retry-seconds",
        type=int,
        default=300,
        help="wait before retrying a failed stage",
    )
    own.add_argument(
        "--from-stage", choices=STAGES, help="run this stage and all later ones again"
    )

    own = add(land, source, bronze)
    own.add_argument(
        "--delivery", required=True, help="name of this delivery in the bronze folders"
    )

    add(land_lines, table, bronze)

    own = add(clean, bronze, run_time, multi_line)
    own.add_argument("--silver", required=True, help="root of the silver folders")
    own.add_argument("--delivery", help="read only this delivery")

    add(load, warehouse)
    add(backfill, warehouse, table)
    add(snapshot, warehouse, run_time)
    add(build, warehouse, calendar, summary)
    add(check, warehouse)

    own = add(rebuild, warehouse)
    own.add_argument(
        "--model", required=True, help="a view, dimension or fact, such as stg_orders"
    )

    own = add(diff, warehouse, output)
    own.add_argument("--old", type=int, help="number of the old build")
    own.add_argument("--new", type=int, help="number of the new build")
    own.add_argument(
        "--old-warehouse", help="root of another warehouse, which holds the old build"
    )

    own = add(export, warehouse)
    own.add_argument("--url", required=True, help="JDBC address of the database")
    own.add_argument(
        "--user", help=f"database user, whose password is read from {PASSWORD_ENV_VAR}"
    )
    own.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="the most tasks writing at once",
    )

    add(merge_changes, warehouse, table)

    own = add(to_parquet, source, multi_line)
    own.add_argument("--output", required=True, help="new folder for the raw tables")

    own = add(query, data, output)
    own.add_argument(
        "--name",
        required=True,
        choices=list(find_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    own = add(sales, data, output)
    own.add_argument(
        "--by",
        required=True,
        nargs="+",
        help="attributes such as year_number or customer_state",
    )
    own.add_argument(
        "--months", nargs="+", help="only these purchase months, such as 202111"
    )

    own = add(stream)
    own.add_argument("--job", required=True, choices=[*STREAMS, *STREAMS_WITH_SHOP])
    own.add_argument(
        "--inbox", required=True, nargs="+", help="one folder per input of the job"
    )
    own.add_argument(
        "--format",
        default="parquet",
        choices=list(FILE_FORMATS),
        help="of the arriving files",
    )
    own.add_argument(
        "--root", required=True, help="folder for the job's result and saved progress"
    )
    own.add_argument(
        "--data",
        help="a warehouse root or a folder of raw Parquet tables to look rows up in",
    )
    own.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    own.add_argument("--files-per-batch", type=int, help="the most files in one batch")

    own = add(obsolete).add_mutually_exclusive_group(required=True)
    own.add_argument("--table", help="folder of a versioned table")
    own.add_argument("--warehouse", help="root folder of a warehouse")
    return parser


def _shared_option(flag: str, **settings: object) -> argparse.ArgumentParser:
    """An option that several commands share."""
    holder = argparse.ArgumentParser(add_help=False)
    holder.add_argument(flag, **settings)
    return holder


def _run_time(text: str) -> datetime:
    """Read a run's time to the second. One with a zone is converted to UTC."""
    time = datetime.fromisoformat(text).replace(microsecond=0)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        _show(result)


def _report_checks(verdicts: DataFrame) -> int:
    failed = verdicts.filter(~F.col("passed"))
    _show(failed)
    return SUCCESS if failed.isEmpty() else CHECKS_FAILED


def _report_landing(statuses: DataFrame) -> int:
    _show(statuses)
    return (
        SUCCESS
        if statuses.filter(F.col("status") != landing.LANDED).isEmpty()
        else FAILURE
    )
