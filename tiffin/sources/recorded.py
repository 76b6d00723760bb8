"""Recorded tables: Parquet extracts of landing files, source downloads and uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.operators.joins import Lookup
from tiffin.schemas import (
    DELIVERY_FIELDS,
    FEEDS,
    LINEAGE,
    ORIGIN,
    RESTAURANT_FIELDS,
    SOURCE_FILE,
    Feed,
    Fields,
    to_ddl,
)

TABLE_SCHEMAS: dict[str, Fields] = {
    **{f"landing_{feed.name}": feed.fields | LINEAGE for feed in FEEDS},
    **{f"history_{feed.name}": feed.fields | LINEAGE for feed in FEEDS},
    "landing_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "size_bytes": "bigint",
    },
    "processed_files": {"file_path": "string", "processed_at": "timestamp_ntz"},
    "raw_restaurants": {
        ("cuisines" if name == "cuisine" else name): data_type
        for name, data_type in RESTAURANT_FIELDS.items()
    },
    "raw_deliveries": DELIVERY_FIELDS | ORIGIN,
    "raw_reviews": {"review": "string", "liked": "string"} | ORIGIN,
    "source_uploads": {"file_path": "string", "content": "binary"},
    "order_uploads": {
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "restaurant_uploads": {"file_path": "string", "content": "string"},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's recorded rows, including their lineage columns."""
    return read_table(spark, folder, f"landing_{feed.name}")


def split_by_files(rows: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``source_file`` matches a ``file_path`` in ``files`` and the rest.

    If there are too many paths to broadcast, try broadcasting the unmatched paths instead.
    """
    paths = files.select(col("file_path").alias("source_file")).distinct()
    lookup, join_types = Lookup.measured(paths, "source_file"), (
        "left_semi",
        "left_anti",
    )
    if not lookup.is_small:
        unmatched_paths = (
            rows.select("source_file")
            .distinct()
            .join(paths, "source_file", "left_anti")
        )
        if (
            unmatched_lookup := Lookup.measured(unmatched_paths, "source_file")
        ).is_small:
            lookup, join_types = unmatched_lookup, reversed(join_types)
    matched_df, unmatched_df = (lookup.join(rows, how, ORIGIN) for how in join_types)
    return matched_df.select(rows.columns), unmatched_df.select(rows.columns)


class RecordedZone:
    """A landing zone whose files have already been read into tables.

    A feed's file listing comes from ``listings`` if present, otherwise from its ``source_file`` values.
    """

    def __init__(
        self, rows: dict[Feed, DataFrame], listings: dict[Feed, DataFrame] | None = None
    ):
        self._rows = rows
        self._listings = listings or {}

    def listing(self, feed: Feed) -> DataFrame:
        default_listing = (
            self._rows[feed].select(col("source_file").alias("file_path")).distinct()
        )
        return self._listings.get(feed, default_listing)

    def read(self, feed: Feed, files: DataFrame) -> DataFrame:
        matched_df, _ = split_by_files(self._rows[feed], files)
        return matched_df.withColumn(SOURCE_FILE, col("source_file"))
