"""Queries for individual dashboard panels and the full dashboard refresh."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.outliers import exact_fences, flag_outliers
from tiffin.plans import dashboard
from tiffin.plans.linking import DEFAULT_SEED
from tiffin.queries.common import (
    read_landed_feeds,
    load_to_gold,
    create_scratch_warehouse,
    read_order_rows,
    read_current_orders,
    read_orders_with_verdicts,
    read_current_restaurants,
    read_current_reviews,
)
from tiffin.queries.layers_sql import LAYER_CTES, outside_fences_sql
from tiffin.reports import panels


def kpi_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total orders, average delivery time, average distance and percentage liked."""
    return panels.kpi_counters(read_orders_with_verdicts(spark, sf_dir))


KPI_COUNTERS_SQL = f"""{LAYER_CTES}
SELECT count(*) AS total_orders, avg(delivery_time_min) AS avg_delivery_time_min,
    avg(distance_km) AS avg_distance_km, 100 * avg(liked) AS pct_liked
FROM fact"""


def orders_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily order counts and day-over-day changes, sorted by date."""
    return panels.orders_per_day(read_current_orders(spark, sf_dir))


ORDERS_PER_DAY_SQL = f"""{LAYER_CTES}, daily AS (
    SELECT order_date, count(*) AS total_orders
    FROM current_orders WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT today.*, CASE WHEN today.order_date > (SELECT min(order_date) FROM daily)
    THEN today.total_orders - coalesce(yesterday.total_orders, 0) END AS change_from_previous_day
FROM daily today LEFT JOIN daily yesterday ON yesterday.order_date = today.order_date - 1
ORDER BY today.order_date"""


def orders_by_cuisine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order count and percentage of total orders for each cuisine."""
    order_counts = panels.orders_per_restaurant(read_current_orders(spark, sf_dir))
    return panels.orders_by_cuisine(
        order_counts, read_current_restaurants(spark, sf_dir)
    )


ORDERS_BY_CUISINE_SQL = f"""{LAYER_CTES}
SELECT cuisine, count(*) AS total_orders, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM fact GROUP BY cuisine"""


def delivery_time_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return average delivery time grouped separately by weather, traffic and vehicle type."""
    return panels.delivery_time_breakdown(read_current_orders(spark, sf_dir))


DELIVERY_TIME_BREAKDOWN_SQL = LAYER_CTES + " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {dimension} AS category, count(*) AS total_orders,
        avg(delivery_time_min) AS avg_delivery_time_min
    FROM current_orders GROUP BY category""" for dimension in panels.DELIVERY_DIMENSIONS
)


def top_rated_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten restaurants by rating."""
    return panels.top_rated(read_current_restaurants(spark, sf_dir))


TOP_RATED_RESTAURANTS_SQL = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY aggregate_rating DESC, restaurant_id)::INT AS rank_no,
    restaurant_id, name, city, cuisine, aggregate_rating, votes
FROM current_restaurants WHERE aggregate_rating IS NOT NULL QUALIFY rank_no <= 10"""


def most_ordered_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten restaurants by order count."""
    order_counts = panels.orders_per_restaurant(read_current_orders(spark, sf_dir))
    return panels.most_ordered(order_counts, read_current_restaurants(spark, sf_dir))


MOST_ORDERED_RESTAURANTS_SQL = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, restaurant_id)::INT AS rank_no,
    restaurant_id, name, city, cuisine, count(*) AS total_orders
FROM current_orders LEFT JOIN current_restaurants USING (restaurant_id)
WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, name, city, cuisine QUALIFY rank_no <= 10"""


def outlier_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose distance or delivery time is outside the exact IQR bounds."""
    bounds = exact_fences(read_order_rows(spark, sf_dir))
    return panels.outlier_orders(
        flag_outliers(read_current_orders(spark, sf_dir), bounds)
    )


OUTLIER_ORDERS_SQL = f"""{LAYER_CTES}
FROM (
    SELECT order_id, restaurant_id, distance_km, delivery_time_min,
        {outside_fences_sql("distance_km")} AS is_distance_outlier,
        {outside_fences_sql("delivery_time_min")} AS is_delivery_time_outlier
    FROM current_orders)
WHERE is_distance_outlier OR is_delivery_time_outlier"""


def sample_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a random sample of ten reviews."""
    return panels.sample_reviews(read_current_reviews(spark, sf_dir), DEFAULT_SEED)


def recent_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most recently placed orders."""
    return panels.recent_orders(
        read_current_orders(spark, sf_dir), read_current_restaurants(spark, sf_dir)
    )


RECENT_ORDERS_SQL = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY placed_at DESC, order_id)::INT AS rank_no, order_id,
    placed_at AS order_ts, restaurant_id, name AS restaurant_name, distance_km, delivery_time_min
FROM current_orders LEFT JOIN current_restaurants USING (restaurant_id)
WHERE placed_at IS NOT NULL QUALIFY rank_no <= 10"""


def dashboard_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold, materialise all dashboard datasets from it, and return the chart values.

    Detail tables, such as top restaurants and outlier orders, are also written but are not
    returned.
    """
    warehouse = create_scratch_warehouse(spark)
    load_to_gold(warehouse, read_landed_feeds(spark, sf_dir))
    dashboard.refresh(warehouse)
    return dashboard.chart_values(warehouse.current())


DASHBOARD_REFRESH_SQL = f"""
SELECT 'kpi' AS panel, label, amount
FROM (SELECT COLUMNS(*)::DOUBLE FROM ({KPI_COUNTERS_SQL}))
    UNPIVOT INCLUDE NULLS (amount FOR label IN (COLUMNS(*)))
UNION ALL SELECT 'trend', strftime(order_date, '%Y%m%d')::INT::VARCHAR, total_orders
    FROM ({ORDERS_PER_DAY_SQL})
UNION ALL SELECT 'cuisine', cuisine, total_orders FROM ({ORDERS_BY_CUISINE_SQL})
UNION ALL SELECT dimension, category, avg_delivery_time_min FROM ({DELIVERY_TIME_BREAKDOWN_SQL})"""
