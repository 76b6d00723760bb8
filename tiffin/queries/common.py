"""The run schedule for the recorded data, and inputs and helpers shared across queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.execution import run_concurrently
from tiffin.folders import create_scratch_folder, temporary_folder
from tiffin.plans import gold, silver
from tiffin.schemas import FEEDS, ORDERS, RESTAURANTS, REVIEWS, Feed
from tiffin.sources.landing import LandingZone
from tiffin.sources.recorded import read_feed, read_table, split_by_files
from tiffin.sources.replay import split_by_run, land_in_turn
from tiffin.sources.warehouse import Release, Warehouse

# Rows are ingested in three runs: one at the start of each cutoff date, and one at the end.
FIRST_RUN_CUTOFF = date(2024, 2, 27)
SECOND_RUN_CUTOFF = date(2024, 3, 5)
RUN_CUTOFFS = (FIRST_RUN_CUTOFF, SECOND_RUN_CUTOFF)
RUN_COUNT = len(RUN_CUTOFFS) + 1

# The last order date, and the date on which the sources are prepared.
LAST_ORDER_DAY = date(2024, 3, 10)
AS_OF = date(2024, 3, 11)


def read_landed_feeds(spark: SparkSession, sf_dir: str) -> dict[Feed, DataFrame]:
    """Read all recorded rows for each feed."""
    return {feed: read_feed(spark, sf_dir, feed) for feed in FEEDS}


def read_order_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all recorded order rows, including duplicates."""
    return read_feed(spark, sf_dir, ORDERS)


def read_order_batches(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Read the order rows as three batches, one per run."""
    return split_by_run(read_order_rows(spark, sf_dir), RUN_CUTOFFS)


def split_ingested_and_new_rows(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split order rows into those from files in the recorded ledger and those from new files."""
    return split_by_files(
        read_order_rows(spark, sf_dir), read_table(spark, sf_dir, "processed_files")
    )


def read_current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest row for each order, standardized."""
    return silver.current_orders(read_order_rows(spark, sf_dir))


def read_current_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest row for each review, cleaned."""
    return silver.current_reviews(read_feed(spark, sf_dir, REVIEWS))


def read_current_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest row for each restaurant."""
    return silver.current_restaurants(read_feed(spark, sf_dir, RESTAURANTS))


def read_orders_with_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the current orders with the ``liked`` column from their reviews."""
    return gold.with_verdicts(
        read_current_orders(spark, sf_dir), read_current_reviews(spark, sf_dir)
    )


def create_scratch_warehouse(
    spark: SparkSession, namespace: str | None = None
) -> Warehouse:
    """Create an empty warehouse in a scratch folder."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"), namespace)


@contextmanager
def temporary_zone(spark: SparkSession) -> Iterator[LandingZone]:
    """Yield an empty landing zone and delete it on exit, as its text files are too large to keep."""
    with temporary_folder(spark, "landing") as folder:
        yield LandingZone(spark, folder)


def round_trip_table(name: str, rows: DataFrame) -> DataFrame:
    """Publish one table in a new warehouse and read it back."""
    with create_scratch_warehouse(rows.sparkSession).next_release(
        new_run=True
    ) as draft:
        draft.overwrite(name, rows)
    return draft.table(name)


def stage_order_runs(
    zone: LandingZone, warehouse: Warehouse, sf_dir: str
) -> Iterator[int]:
    """Load reviews and restaurants, and return an iterator that lands one run's orders per step."""
    spark = warehouse.spark
    non_order_batches = {
        feed: read_feed(spark, sf_dir, feed) for feed in (REVIEWS, RESTAURANTS)
    }
    with warehouse.next_release() as draft:
        order_runs, _ = run_concurrently(
            spark,
            partial(land_in_turn, zone, ORDERS, read_order_batches(spark, sf_dir)),
            partial(silver.load, draft, non_order_batches),
        )
    return order_runs


def load_to_gold(warehouse: Warehouse, batches: dict[Feed, DataFrame]) -> Release:
    """Load silver and refresh gold in a single run, using recorded rows in place of bronze."""
    with warehouse.next_release(new_run=True) as draft:
        silver.load(draft, batches)
        gold.refresh(draft)
    return warehouse.current()
