"""Run the food delivery lakehouse jobs."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tiffin.execution import create_literal_df
from tiffin.plans import dashboard, loads, preparation, silver, uploads, withdrawal
from tiffin.plans.linking import DEFAULT_SEED
from tiffin.queries import available
from tiffin.reports import quality, releases
from tiffin.reports.audit import reconcile_fact_with_bronze, layer_row_counts
from tiffin.reports.uploads import header_profile
from tiffin.schemas import FEEDS, ORDERS, RESTAURANTS, REVIEWS
from tiffin.sources import exports
from tiffin.session import build_session
from tiffin.sources.landing import LandingZone
from tiffin.sources.uploads import read_folder
from tiffin.sources.warehouse import Warehouse, WriteCounts
from tiffin.streaming import file_arrival, monitors

_ARGUMENTS = {
    "--sources": {"required": True, "help": "folder of downloaded CSV files"},
    "--landing": {"required": True, "help": "folder of the landing zone"},
    "--uploads": {"required": True, "help": "folder of hand-made files"},
    "--warehouse": {"required": True, "help": "folder of the tables"},
    "--output": {"required": True, "help": "warehouse folder for this stream alone"},
    "--tables": {"required": True, "help": "folder of recorded Parquet tables"},
    "--namespace": {"help": "also keep the tables as views in this catalog namespace"},
    "--files": {
        "nargs": "+",
        "required": True,
        "help": "paths as in the column source_file",
    },
    "--dashboard": {"action": "store_true", "help": "refresh the dashboard afterwards"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day after the last order; default today",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the random draws",
    },
    "--every": {
        "help": "interval such as '1 minute'; by default take what has arrived and end"
    },
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
    "--as-of-run": {"type": int, "help": "read the table as this run left it"},
    "--keep-from-run": {
        "type": int,
        "required": True,
        "help": "earliest run to keep readable",
    },
    "--rows": {"type": int, "default": 30, "help": "rows to print"},
    "name": {},
}
_TARGET_OPTIONS = ("--warehouse", "--namespace", "--dashboard")
_SOURCE_OPTIONS = ("--sources", "--as-of", "--seed")


def inspect_sources(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the columns of every downloaded CSV file."""
    files_df = read_folder(spark, args.sources, "*.csv")
    return header_profile(files_df).orderBy("file_path", "column_no")


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Identify and link the downloaded sources, then write landing files and a manifest."""
    return preparation.prepare_folder(
        spark, args.sources, args.landing, _get_as_of_date(args), args.seed
    )


def full_load(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Rebuild bronze, silver and gold from all landing files."""
    return loads.full_load(_get_landing_zone(spark, args), _get_warehouse(spark, args))


def prepare_and_load(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Prepare the downloaded sources, then run a full load."""
    files_df = read_folder(spark, args.sources, "*.csv")
    zone = _get_landing_zone(spark, args)
    return loads.prepare_and_load(
        files_df, zone, _get_warehouse(spark, args), _get_as_of_date(args), args.seed
    )


def increment(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Load new files incrementally and resume any interrupted run."""
    return loads.increment(_get_landing_zone(spark, args), _get_warehouse(spark, args))


def catch_up(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Load new files and reprocess all orders using the IQR fences from the last full load."""
    return loads.catch_up(_get_landing_zone(spark, args), _get_warehouse(spark, args))


def repair_flags(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Recompute outlier flags for existing orders using the current IQR fences."""
    return loads.repair_flags(_get_warehouse(spark, args))


def withdraw(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Roll back order files; affected orders revert to a remaining version or are deleted."""
    path_rows = ({"file_path": path} for path in args.files)
    files_df = create_literal_df(spark, path_rows, {"file_path": "string"})
    return withdrawal.withdraw_files(_get_warehouse(spark, args), files_df)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Stream order files, loading any new reviews and restaurants with each micro-batch."""
    file_arrival.load_orders(
        _get_landing_zone(spark, args),
        _get_warehouse(spark, args),
        args.every,
        args.files_per_batch,
        other_feeds=(REVIEWS, RESTAURANTS),
        refresh_dashboard=args.dashboard,
    ).awaitTermination()


def monitor_quality(spark: SparkSession, args: Namespace) -> None:
    """Count missing keys, invalid timestamps and missing values in incoming orders, per day."""
    orders_df = _get_landing_zone(spark, args).read_stream(ORDERS)
    output = Warehouse(spark, args.output)
    monitors.monitor_quality(orders_df, output, args.every).awaitTermination()


def alert_on_outliers(spark: SparkSession, args: Namespace) -> None:
    """Record incoming order rows that fall outside the warehouse's current IQR fences."""
    fences = silver.current_fences(Warehouse(spark, args.warehouse).current())
    orders_df = _get_landing_zone(spark, args).read_stream(ORDERS)
    output = Warehouse(spark, args.output)
    monitors.alert_on_outliers(orders_df, fences, output, args.every).awaitTermination()


def load_uploads(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Load manually uploaded order CSV files by column name, quarantining invalid records."""
    files_df = read_folder(spark, args.uploads, "*.csv")
    return uploads.load_order_uploads(files_df, _get_warehouse(spark, args))


def load_catalogues(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Load manually uploaded restaurant JSON files, quarantining malformed files."""
    files_df = read_folder(spark, args.uploads, "*.json")
    return uploads.load_catalogues(files_df, _get_warehouse(spark, args))


def refresh_dashboard(spark: SparkSession, args: Namespace) -> WriteCounts:
    """Materialize all dashboard datasets from the current gold tables."""
    return dashboard.refresh(_get_warehouse(spark, args), args.seed)


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print rows of a stored table."""
    warehouse = Warehouse(spark, args.warehouse)
    release = (
        warehouse.current()
        if args.as_of_run is None
        else warehouse.as_of(args.as_of_run)
    )
    return release.table(args.name)


def file_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """List order files that are new, overwritten since ingestion, or missing."""
    ledger_df = Warehouse(spark, args.warehouse).table(ORDERS.ledger)
    status_df = quality.file_status(
        LandingZone(spark, args.landing).listing(ORDERS), ledger_df
    )
    return status_df.filter("status != 'done'").orderBy("status", "file_path")


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print write counts and outlier rates for the most recent runs."""
    return releases.write_log(Warehouse(spark, args.warehouse), last=args.rows)


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the fact table with a rebuild from bronze, listing mismatched dates first."""
    audit_df = reconcile_fact_with_bronze(Warehouse(spark, args.warehouse).current())
    return audit_df.orderBy(
        "differing_orders", "stale_flag_orders", "date_key", ascending=False
    )


def count_layers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the stored rows in each bronze, silver and gold table."""
    return layer_row_counts(Warehouse(spark, args.warehouse).current())


def register_views(spark: SparkSession, args: Namespace) -> None:
    """Register all tables as views in the given catalog namespace."""
    Warehouse(spark, args.warehouse, args.name).register_views()


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List folders from superseded or failed writes, which can be deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep_from_run):
        print(folder)


def unused_exports(spark: SparkSession, args: Namespace) -> None:
    """List superseded or failed exports in the landing zone, which can be deleted."""
    for feed in FEEDS:
        for folder in exports.leftovers(
            spark, _get_landing_zone(spark, args).bundle_folder(feed)
        ):
            print(folder)


def queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_fn in available().items():
        print(f"{name:<30}", query_fn.__doc__.splitlines()[0])


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on recorded Parquet tables."""
    registry = available()
    if args.name not in registry:
        raise SystemExit(
            f"No query is named {args.name}. There are: {', '.join(sorted(registry))}"
        )
    return registry[args.name](spark, args.tables)


_COMMANDS = {
    inspect_sources: ("--sources", "--rows"),
    prepare: (*_SOURCE_OPTIONS, "--landing"),
    full_load: ("--landing", *_TARGET_OPTIONS),
    prepare_and_load: (*_SOURCE_OPTIONS, "--landing", *_TARGET_OPTIONS),
    increment: ("--landing", *_TARGET_OPTIONS),
    catch_up: ("--landing", *_TARGET_OPTIONS),
    repair_flags: _TARGET_OPTIONS,
    withdraw: ("--files", *_TARGET_OPTIONS),
    watch: ("--landing", *_TARGET_OPTIONS, "--every", "--files-per-batch"),
    monitor_quality: ("--landing", "--output", "--every"),
    alert_on_outliers: ("--landing", "--warehouse", "--output", "--every"),
    load_uploads: ("--uploads", *_TARGET_OPTIONS),
    load_catalogues: ("--uploads", *_TARGET_OPTIONS),
    refresh_dashboard: ("--warehouse", "--namespace", "--seed"),
    show: ("name", "--warehouse", "--as-of-run", "--rows"),
    file_status: ("--landing", "--warehouse", "--rows"),
    history: ("--warehouse", "--rows"),
    audit: ("--warehouse", "--rows"),
    count_layers: ("--warehouse",),
    register_views: ("name", "--warehouse"),
    unused_folders: ("--warehouse", "--keep-from-run"),
    unused_exports: ("--landing",),
    queries: (),
    query: ("name", "--tables", "--rows"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result rows or write counts."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    spark = build_session()

    result = args.command(spark, args)
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        if args.dashboard:
            result |= dashboard.refresh_if_stale(_get_warehouse(spark, args))
        _print_write_counts(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    parser.set_defaults(dashboard=False, rows=_ARGUMENTS["--rows"]["default"])
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _print_write_counts(write_counts: WriteCounts) -> None:
    if not write_counts:
        print("Nothing to process.")
    for table, counts in sorted(write_counts.items()):
        print(
            f"{table:<30}",
            ", ".join(f"{count} {metric}" for metric, count in counts.items()),
        )


def _get_landing_zone(spark: SparkSession, args: Namespace) -> LandingZone:
    return LandingZone(spark, args.landing)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _get_as_of_date(args: Namespace) -> date:
    return args.as_of or datetime.now(timezone.utc).date()
