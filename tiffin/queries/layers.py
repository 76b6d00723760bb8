"""Queries that rebuild individual bronze, silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.outliers import approximate_fences, flag_outliers
from tiffin.operators.versions import latest
from tiffin.plans import bronze, gold, silver
from tiffin.queries.common import (
    create_scratch_warehouse,
    read_order_rows,
    read_current_orders,
    read_orders_with_verdicts,
    read_current_restaurants,
    read_current_reviews,
    round_trip_table,
    temporary_zone,
)
from tiffin.queries.layers_sql import (
    DAILY_SUMMARY_SELECT,
    LAYER_CTES,
    last_row_sql,
    normalised_sql,
)
from tiffin.schemas import (
    LINEAGE,
    MEASURES,
    NORMALISED_MEASURES,
    ORDER_FIELDS,
    ORDERS,
    ORIGIN,
    OUTLIER_FLAGS,
    RESTAURANTS,
    REVIEWS,
    Feed,
)
from tiffin.sources import replay
from tiffin.sources.recorded import read_feed
from tiffin.sources.warehouse import repartition_by_day

_DIMENSION_COLUMNS = [
    "restaurant_id",
    "name",
    "city",
    "cuisine",
    "cost_for_two",
    "aggregate_rating",
    "votes",
    "has_online_delivery",
    "price_range",
]
_FACT_COLUMNS = [
    "order_id",
    "restaurant_id",
    "date_key",
    "distance_km",
    "delivery_time_min",
    "prep_time_min",
    "courier_experience_yrs",
    "weather",
    "traffic_level",
    "vehicle_type",
    "time_of_day",
    "city",
    "cuisine",
    "liked",
]
_PER_REVIEW_COLUMNS = [
    "order_id",
    "review_id",
    "restaurant_id",
    "date_key",
    "delivery_time_min",
    "city",
    "cuisine",
    "liked",
    "review_count",
]


def bronze_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write orders to the landing zone as CSV and rebuild bronze from those files."""
    return _rebuild_bronze(spark, sf_dir, ORDERS)


BRONZE_ORDERS_SQL = """
SELECT * EXCLUDE (landed_at) REPLACE (
    nullif(weather, '') AS weather, nullif(traffic_level, '') AS traffic_level,
    nullif(time_of_day, '') AS time_of_day, nullif(vehicle_type, '') AS vehicle_type,
    nullif(order_ts, '') AS order_ts)
FROM landing_orders"""


def bronze_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write reviews to the landing zone as CSV and rebuild bronze, preserving their free text."""
    return _rebuild_bronze(spark, sf_dir, REVIEWS)


BRONZE_REVIEWS_SQL = """
SELECT * EXCLUDE (landed_at)
    REPLACE (nullif(review_text, '') AS review_text, nullif(liked, '') AS liked)
FROM landing_reviews"""


def dedup_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each order without modifying its values."""
    return latest(read_order_rows(spark, sf_dir), "order_id")


DEDUP_ORDERS_SQL = f"FROM landing_orders {last_row_sql('order_id')}"


def silver_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver orders: deduplicate, parse dates, flag outliers, fill nulls and normalise.

    Rows with a null ID are quarantined. The write logs the number of outlier orders and the number
    with a missing or unparseable timestamp.
    """
    silver_df = _rebuild_silver(spark, sf_dir, ORDERS)
    return silver_df.select(
        *ORDER_FIELDS, "order_date", *NORMALISED_MEASURES, *OUTLIER_FLAGS.values()
    )


SILVER_ORDERS_WITHOUT_FLAGS_SQL = f"""{LAYER_CTES}
SELECT order_id, distance_km, weather, traffic_level, time_of_day, vehicle_type, prep_time_min,
    courier_experience_yrs, delivery_time_min, restaurant_id, placed_at AS order_ts, order_date,
    {", ".join(map(normalised_sql, MEASURES))}
FROM current_orders"""


def silver_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver reviews: deduplicate, clean the text and parse ``liked`` to 1, 0 or null."""
    silver_df = _rebuild_silver(spark, sf_dir, REVIEWS)
    return silver_df.select(
        "review_id", "order_id", "review_text", "review_text_clean", "liked"
    )


SILVER_REVIEWS_SQL = f"""{LAYER_CTES}
SELECT review_id, order_id, review_text, lower(trim(review_text, ' ')) AS review_text_clean, liked
FROM current_reviews"""


def silver_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver restaurants with the latest record per restaurant and its lineage columns."""
    return _rebuild_silver(spark, sf_dir, RESTAURANTS).select(
        *RESTAURANTS.fields, *LINEAGE
    )


SILVER_RESTAURANTS_SQL = f"{LAYER_CTES} FROM current_restaurants"


def gold_dim_restaurant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild silver restaurants and publish them as the restaurant dimension."""
    with create_scratch_warehouse(spark).next_release(new_run=True) as draft:
        silver.rebuild(draft, {RESTAURANTS: read_feed(spark, sf_dir, RESTAURANTS)})
        gold.refresh(draft)
    return draft.table(gold.DIM_RESTAURANT).select(_DIMENSION_COLUMNS)


GOLD_DIM_RESTAURANT_SQL = f"""{LAYER_CTES}
SELECT {", ".join(_DIMENSION_COLUMNS)} FROM current_restaurants"""


def gold_dim_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the date dimension from the distinct dates of current orders."""
    return round_trip_table(
        gold.DIM_DATE, gold.dim_date(read_current_orders(spark, sf_dir))
    )


GOLD_DIM_DATE_SQL = f"""{LAYER_CTES}
SELECT DISTINCT order_date, date_key, dayname(order_date) AS day_name,
    month(order_date)::INT AS month, isodow(order_date) >= 6 AS is_weekend
FROM current_orders WHERE order_date IS NOT NULL"""


def gold_fact_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the order fact table with restaurant attributes, ``liked`` and outlier flags."""
    flagged_orders = flag_outliers(
        read_current_orders(spark, sf_dir),
        approximate_fences(read_order_rows(spark, sf_dir)),
    )
    fact_orders = gold.fact_orders(
        flagged_orders,
        read_current_reviews(spark, sf_dir),
        read_current_restaurants(spark, sf_dir),
    )
    with create_scratch_warehouse(spark).next_release(new_run=True) as draft:
        draft.overwrite_days(
            gold.FACT_ORDERS, repartition_by_day(fact_orders, "date_key"), "date_key"
        )
    return draft.table(gold.FACT_ORDERS).select(*_FACT_COLUMNS, *OUTLIER_FLAGS.values())


GOLD_FACT_ORDERS_WITHOUT_FLAGS_SQL = (
    f"{LAYER_CTES} SELECT {', '.join(_FACT_COLUMNS)} FROM fact"
)


def fact_orders_per_review(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fact table at review grain to show which orders fan out in a direct join."""
    input_dfs = (
        read_current_orders(spark, sf_dir),
        read_current_reviews(spark, sf_dir),
        read_current_restaurants(spark, sf_dir),
    )
    return gold.fact_orders_per_review(*input_dfs).select(_PER_REVIEW_COLUMNS)


FACT_ORDERS_PER_REVIEW_SQL = f"""{LAYER_CTES}
SELECT order_id, review_id, restaurant_id, date_key, delivery_time_min, city, cuisine,
    current_reviews.liked, count(review_id) OVER (PARTITION BY order_id) AS review_count
FROM fact LEFT JOIN current_reviews USING (order_id)"""


def gold_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the daily summary: order count, average time and distance, and percentage liked."""
    return round_trip_table(
        gold.DAILY_SUMMARY, gold.daily_summary(read_orders_with_verdicts(spark, sf_dir))
    )


GOLD_DAILY_SUMMARY_SQL = f"{LAYER_CTES} {DAILY_SUMMARY_SELECT}"


def _rebuild_bronze(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    with temporary_zone(spark) as zone, create_scratch_warehouse(spark).next_release(
        new_run=True
    ) as draft:
        replay.land(zone, feed, read_feed(spark, sf_dir, feed))
        bronze.rebuild(draft, zone, [feed])
    return draft.table(feed.bronze).select(*feed.fields, *ORIGIN)


def _rebuild_silver(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    with create_scratch_warehouse(spark).next_release(new_run=True) as draft:
        silver.rebuild(draft, {feed: read_feed(spark, sf_dir, feed)})
    return draft.table(feed.silver)
