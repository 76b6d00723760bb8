"""Provenance manifest describing each landing zone dataset and how it was adapted."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tiffin.plans.linking import WINDOW_DAYS
from tiffin.schemas import ORDERS, REVIEWS, Feed
from tiffin.sources import exports
from tiffin.sources.downloads import SOURCES_BY_FEED

_ADAPTATIONS = {
    ORDERS: (
        f"Dates were synthesised over {WINDOW_DAYS} days, at hours that fit the time of day, and "
        "restaurants were assigned at random."
    ),
    REVIEWS: "Reviews were linked one to one to orders by a random shuffle.",
}


def write_landed_manifest(
    landed_by_feed: Mapping[Feed, DataFrame], output_dir: str
) -> DataFrame:
    """Write and return a manifest of each feed's row count, file count and latest landing time."""
    aggregates = [
        count("*").alias("row_count"),
        count_distinct("source_file").alias("file_count"),
        F.max("landed_at").alias("last_landed_at"),
    ]
    return write(
        (build_entry(feed, df, aggregates) for feed, df in landed_by_feed.items()),
        output_dir,
    )


def build_entry(feed: Feed, df: DataFrame, aggregates: Iterable[Column]) -> DataFrame:
    """Build one manifest row with the dataset's name, source, adaptation and given aggregates."""
    source = SOURCES_BY_FEED[feed]
    return df.agg(
        lit(source.dataset).alias("dataset"),
        lit(f"CSV downloads with the columns {', '.join(source.signature)}").alias(
            "source"
        ),
        *aggregates,
        lit(_ADAPTATIONS.get(feed)).cast("string").alias("adaptation"),
    )


def write(entries: Iterable[DataFrame], output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the entries as JSON, and read them back."""
    manifest = reduce(DataFrame.unionByName, entries)
    exports.write_json(manifest, output_dir)
    return exports.read_json(manifest.sparkSession, output_dir, dict(manifest.dtypes))
