"""Queries that link the independent source datasets and write landing files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tiffin.folders import create_scratch_folder
from tiffin.plans import linking, manifest, preparation
from tiffin.queries.common import AS_OF, read_landed_feeds, read_order_rows
from tiffin.queries.layers_sql import LAYER_CTES
from tiffin.schemas import ORDER_FIELDS, ORIGIN, RESTAURANT_FIELDS, RESTAURANTS
from tiffin.sources import exports
from tiffin.sources.landing import LandingZone
from tiffin.sources.recorded import read_feed, read_table

log = logging.getLogger(__name__)

_SHUFFLE_SEED = 1


def prepare_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify and link the source files, write landing files, and return the manifest metrics."""
    source_files = read_table(spark, sf_dir, "source_uploads")
    zone = LandingZone(spark, create_scratch_folder(spark, "landing"))
    return preparation.prepare(source_files, zone, AS_OF).drop("source", "adaptation")


def sample_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random sample of 1,000 source restaurants, conformed to the landing schema."""
    return linking.sample_restaurants(read_table(spark, sf_dir, "raw_restaurants"))


def number_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each source restaurant a consecutive surrogate key and one primary cuisine."""
    return linking.number_restaurants(read_table(spark, sf_dir, "raw_restaurants"))


def assign_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each delivery a random restaurant from the prepared sample.

    Logs the number of distinct restaurants assigned.
    """
    restaurant_count = read_table(spark, sf_dir, "raw_restaurants").count()
    deliveries = read_table(spark, sf_dir, "raw_deliveries").select(*ORIGIN, "order_id")
    linked_deliveries = linking.assign_restaurants(
        deliveries, min(restaurant_count, linking.RESTAURANT_SAMPLE_SIZE)
    )
    log.info(
        "Deliveries are linked to %d restaurants",
        linking.count_linked_restaurants(linked_deliveries),
    )
    return linked_deliveries


def synthesize_order_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a timestamp in the last 21 days for each delivery, matching its ``time_of_day``."""
    deliveries = read_table(spark, sf_dir, "raw_deliveries")
    return linking.synthesize_order_times(
        deliveries.select(*ORIGIN, "order_id", "time_of_day"), AS_OF
    )


def link_reviews_to_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign surrogate keys to reviews and link them one-to-one to randomly ordered deliveries."""
    reviews = read_table(spark, sf_dir, "raw_reviews").withColumnRenamed(
        "review", "review_text"
    )
    deliveries = read_table(spark, sf_dir, "raw_deliveries")
    linked_reviews = linking.link_reviews(reviews, deliveries, _SHUFFLE_SEED)
    return linked_reviews.select(
        "review_id", "order_id", "review_text", "liked", "is_linked"
    )


def write_daily_order_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write orders as CSV partitioned by order date, read them back, and return daily totals."""
    output_dir = f"{create_scratch_folder(spark, 'export')}/orders"
    exports.write_daily_csv(
        read_order_rows(spark, sf_dir).select(*ORDER_FIELDS), output_dir
    )
    exported_orders = exports.read_csv(
        spark, output_dir, ORDER_FIELDS | {"order_date": "date"}
    )
    return exported_orders.groupBy("order_date").agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("distinct_orders"),
        F.sum("distance_km").alias("total_distance_km"),
    )


WRITE_DAILY_ORDER_FILES_SQL = f"""{LAYER_CTES}
SELECT order_date, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
    sum(distance_km) AS total_distance_km
FROM order_rows GROUP BY order_date"""


def write_restaurants_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write restaurant rows as JSON and read them back without data loss."""
    output_dir = f"{create_scratch_folder(spark, 'export')}/restaurants"
    exports.write_json(
        read_feed(spark, sf_dir, RESTAURANTS).select(*RESTAURANT_FIELDS), output_dir
    )
    return exports.read_json(spark, output_dir, RESTAURANT_FIELDS)


WRITE_RESTAURANTS_JSON_SQL = (
    f"SELECT {', '.join(RESTAURANT_FIELDS)} FROM landing_restaurants"
)


def source_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the provenance manifest of the recorded landing zone as JSON, and return it."""
    output_dir = f"{create_scratch_folder(spark, 'export')}/manifest"
    return manifest.write_landed_manifest(
        read_landed_feeds(spark, sf_dir), output_dir
    ).drop("source")
