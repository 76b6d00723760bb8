"""Preparation: turn three unrelated downloads into linked landing files and a manifest."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, date_add, lit

from tiffin.execution import run_concurrently, pinned
from tiffin.functions.times import midnight, parse_day
from tiffin.plans import linking, manifest
from tiffin.schemas import FEEDS, ORDERS, ORIGIN, RESTAURANTS, REVIEWS, Feed
from tiffin.sources import downloads, uploads
from tiffin.sources.landing import LandingZone

BUNDLE = "prepared"


class _ParsedSource(NamedTuple):
    """A source's well-formed records, with the accepted and rejected record counts."""

    records: DataFrame
    accepted: int
    rejected: int


def prepare_folder(
    spark: SparkSession,
    source_folder: str,
    landing_folder: str,
    as_of: date,
    seed: int = linking.DEFAULT_SEED,
) -> DataFrame:
    """Run :func:`prepare` on a folder of downloaded CSV files."""
    files = uploads.read_folder(spark, source_folder, "*.csv")
    return prepare(files, LandingZone(spark, landing_folder), as_of, seed)


def prepare(
    files: DataFrame, zone: LandingZone, as_of: date, seed: int = linking.DEFAULT_SEED
) -> DataFrame:
    """Identify and link the sources, then write them to the landing zone, replacing any earlier run.

    Columns outside a source's known schema are preserved in ``extra_columns``.

    Nothing is written if a source is missing. Writes and returns a manifest listing, per dataset,
    the matched file count, accepted and rejected record counts, and statistics of the landed files.
    """
    file_counts, *sources = run_concurrently(
        zone.spark,
        partial(downloads.count_source_files, files),
        *(
            partial(_parse_source, files, downloads.SOURCES_BY_FEED[feed])
            for feed in FEEDS
        ),
    )
    parsed: dict[Feed, _ParsedSource] = dict(zip(FEEDS, sources))
    deliveries = parsed[ORDERS].records
    restaurant_count = min(parsed[RESTAURANTS].accepted, linking.RESTAURANT_SAMPLE_SIZE)

    run_concurrently(
        zone.spark,
        partial(_land_restaurants, zone, parsed[RESTAURANTS].records, as_of, seed),
        partial(_land_orders, zone, deliveries, restaurant_count, as_of, seed),
        partial(_land_reviews, zone, parsed[REVIEWS].records, deliveries, as_of, seed),
    )
    entries = (
        _manifest_entry(zone, feed, file_counts[source], parsed[feed])
        for feed, source in downloads.SOURCES_BY_FEED.items()
    )
    return manifest.write(entries, f"{zone.root}/manifest")


def prepare_orders(
    files: DataFrame,
    zone: LandingZone,
    as_of: date,
    restaurant_count: int = 0,
    seed: int = linking.DEFAULT_SEED,
) -> None:
    """Run only the orders step of :func:`prepare`, linking to ``restaurant_count`` restaurants."""
    deliveries = _parse_source(files, downloads.DELIVERY_SOURCE).records
    _land_orders(zone, deliveries, restaurant_count, as_of, seed)


def _parse_source(files: DataFrame, source: downloads.Source) -> _ParsedSource:
    records = pinned(downloads.parse_source_records(files, source))
    is_valid = col("is_whole")
    accepted, rejected = records.agg(count_if(is_valid), count_if(~is_valid)).first()
    valid_records = (
        records.filter(is_valid)
        .drop("is_whole")
        .withColumnsRenamed(uploads.LINEAGE_RENAMES)
    )
    return _ParsedSource(valid_records, accepted, rejected)


def _land_restaurants(
    zone: LandingZone, listings: DataFrame, as_of: date, seed: int
) -> None:
    restaurants = linking.sample_restaurants(listings, seed=seed, identity=list(ORIGIN))
    zone.deliver(
        RESTAURANTS, restaurants.withColumn("landed_at", midnight(as_of)), BUNDLE
    )


def _land_orders(
    zone: LandingZone,
    deliveries: DataFrame,
    restaurant_count: int,
    as_of: date,
    seed: int,
) -> None:
    """Land orders at the end of their order date, so deduplication keeps the later day's record."""
    timestamped = linking.synthesize_order_times(deliveries, as_of, seed)
    orders = linking.assign_restaurants(
        timestamped, restaurant_count, seed
    ).withColumns(
        {
            "order_ts": col("order_ts").cast("string"),
            "landed_at": date_add("order_date", 1).cast("timestamp_ntz"),
        }
    )
    zone.deliver(ORDERS, orders, BUNDLE, by_day=True)


def _land_reviews(
    zone: LandingZone, reviews: DataFrame, deliveries: DataFrame, as_of: date, seed: int
) -> None:
    linked = linking.link_reviews(reviews, deliveries, seed)
    zone.deliver(REVIEWS, linked.withColumn("landed_at", midnight(as_of)), BUNDLE)


def _manifest_entry(
    zone: LandingZone, feed: Feed, file_count: int, parsed: _ParsedSource
) -> DataFrame:
    """Build a manifest entry, reading the landed files back to report what they actually contain."""
    source_counts = {
        "source_files": file_count,
        "source_rows": parsed.accepted,
        "rejected_rows": parsed.rejected,
    }
    day_count = count_distinct(parse_day(col("order_ts"))) if feed == ORDERS else lit(0)
    metrics = [
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in source_counts.items()
        ),
        F.count("*").alias("landed_rows"),
        day_count.cast("int").alias("landed_days"),
    ]
    return manifest.build_entry(feed, zone.read_bundle(feed, BUNDLE), metrics)
