"""Queries that analyse demand, delivery speed and customer satisfaction."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.gold import restaurant_lookup, with_restaurant
from tiffin.queries.common import (
    read_current_orders,
    read_orders_with_verdicts,
    read_current_restaurants,
    read_current_reviews,
)
from tiffin.queries.layers_sql import LAYER_CTES
from tiffin.reports import analysis


def weather_traffic_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate delivery time by weather and traffic level."""
    return analysis.weather_traffic_matrix(read_current_orders(spark, sf_dir))


WEATHER_TRAFFIC_MATRIX_SQL = f"""{LAYER_CTES}
SELECT weather, traffic_level, count(*) AS total_orders,
    avg(delivery_time_min) AS avg_delivery_time_min,
    stddev_samp(delivery_time_min) AS stddev_delivery_time_min,
    avg(delivery_time_min) / (SELECT nullif(avg(delivery_time_min), 0) FROM current_orders)
        AS ratio_to_overall
FROM current_orders GROUP BY weather, traffic_level"""


def fleet_by_city(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare vehicle types within each city, for fleet allocation."""
    return analysis.fleet_by_city(
        read_current_orders(spark, sf_dir), read_current_restaurants(spark, sf_dir)
    )


FLEET_BY_CITY_SQL = f"""{LAYER_CTES}
SELECT city, vehicle_type, count(*) AS total_orders,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share_pct,
    avg(delivery_time_min) AS avg_delivery_time_min, avg(distance_km) AS avg_distance_km,
    sum(delivery_time_min) FILTER (is_trip) / sum(distance_km) FILTER (is_trip) AS minutes_per_km
FROM (SELECT *, delivery_time_min > 0 AND distance_km > 0 AS is_trip FROM fact)
GROUP BY city, vehicle_type"""


def city_cuisine_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up orders by city and cuisine, with city subtotals and a grand total."""
    fact = read_orders_with_verdicts(spark, sf_dir)
    return analysis.city_cuisine_totals(fact, read_current_restaurants(spark, sf_dir))


CITY_CUISINE_TOTALS_SQL = f"""{LAYER_CTES}
SELECT CASE grouping(city, cuisine) WHEN 3 THEN 'all' WHEN 1 THEN 'city' ELSE 'city_cuisine' END
        AS grain,
    city, cuisine, count(*) AS total_orders, count(DISTINCT restaurant_id) AS restaurants,
    avg(delivery_time_min) AS avg_delivery_time_min, 100 * avg(liked) AS pct_liked
FROM fact GROUP BY ROLLUP (city, cuisine)"""


def weekday_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate demand and delivery time by weekday and time of day."""
    return analysis.weekday_demand(read_current_orders(spark, sf_dir))


WEEKDAY_DEMAND_SQL = f"""{LAYER_CTES}, dated AS (
    SELECT *, dayname(order_date) AS day_name, isodow(order_date) >= 6 AS is_weekend
    FROM current_orders WHERE order_date IS NOT NULL
)
SELECT day_name, time_of_day, is_weekend, count(*) AS total_orders,
    count(*) / max(dates) AS orders_per_day, avg(delivery_time_min) AS avg_delivery_time_min
FROM dated
JOIN (SELECT day_name, count(DISTINCT order_date) AS dates FROM dated GROUP BY ALL) USING (day_name)
GROUP BY day_name, time_of_day, is_weekend"""


def hourly_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate demand, prep time and delivery time by hour of day, for planning courier shifts."""
    return analysis.hourly_demand(read_current_orders(spark, sf_dir))


HOURLY_DEMAND_SQL = f"""{LAYER_CTES}
SELECT isodow(placed_at) >= 6 AS is_weekend, hour(placed_at)::INT AS order_hour,
    count(*) AS total_orders, avg(prep_time_min) AS avg_prep_time_min,
    avg(delivery_time_min) AS avg_delivery_time_min
FROM current_orders GROUP BY ALL"""


def liked_by_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentage of liked orders by listed restaurant rating, in half-star buckets."""
    return analysis.liked_by_rating(
        read_orders_with_verdicts(spark, sf_dir),
        read_current_restaurants(spark, sf_dir),
    )


LIKED_BY_RATING_SQL = f"""{LAYER_CTES}
SELECT if(aggregate_rating > 0, floor(aggregate_rating * 2) / 2, NULL) AS rating_from,
    count(DISTINCT restaurant_id) AS restaurants, count(*) AS total_orders,
    count(liked) AS labelled_orders, 100 * avg(liked) AS pct_liked
FROM fact LEFT JOIN current_restaurants USING (restaurant_id) GROUP BY rating_from"""


def restaurant_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each restaurant's listed rating, order volume, speed and percentage of liked orders."""
    fact = read_orders_with_verdicts(spark, sf_dir)
    return analysis.restaurant_scorecard(fact, read_current_restaurants(spark, sf_dir))


RESTAURANT_SCORECARD_SQL = f"""{LAYER_CTES}
SELECT restaurant_id, name, aggregate_rating, count(order_id) AS total_orders,
    count(liked) AS labelled_orders, avg(prep_time_min) AS avg_prep_time_min,
    avg(delivery_time_min) AS avg_delivery_time_min, 100 * avg(liked) AS pct_liked
FROM current_restaurants LEFT JOIN fact USING (restaurant_id) GROUP BY ALL"""


def liked_by_delivery_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the percentage of liked orders by delivery time, in ten-minute buckets."""
    return analysis.liked_by_delivery_time(read_orders_with_verdicts(spark, sf_dir))


LIKED_BY_DELIVERY_TIME_SQL = f"""{LAYER_CTES}
SELECT floor(delivery_time_min / 10) * 10 AS band_start_min, count(*) AS total_orders,
    count(liked) AS labelled_orders, 100 * avg(liked) AS pct_liked
FROM fact GROUP BY band_start_min"""


def order_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of order volume for each restaurant decile, busiest first."""
    return analysis.order_concentration(read_current_orders(spark, sf_dir))


ORDER_CONCENTRATION_SQL = f"""{LAYER_CTES}, ranked AS (
    SELECT count(*) AS placed,
        10 * (row_number() OVER (ORDER BY count(*) DESC, restaurant_id) - 1) // count(*) OVER () + 1
            AS decile
    FROM current_orders WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
)
SELECT decile::INT AS decile, count(*) AS restaurants, sum(placed)::BIGINT AS total_orders,
    100 * sum(placed) / sum(sum(placed)) OVER () AS share_pct,
    100 * sum(sum(placed)) OVER (ORDER BY decile) / sum(sum(placed)) OVER () AS cumulative_share_pct
FROM ranked GROUP BY decile"""


def approx_linked_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct restaurants with orders, per day and overall."""
    return analysis.approx_linked_restaurants(read_current_orders(spark, sf_dir))


def approx_delivery_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 95th percentile of delivery time per city."""
    cities = restaurant_lookup(read_current_restaurants(spark, sf_dir), "city")
    return analysis.approx_delivery_percentiles(
        with_restaurant(read_current_orders(spark, sf_dir), cities)
    )


def review_words_by_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the liked and disliked reviews containing each word, to surface praise and complaints."""
    return analysis.words_by_verdict(read_current_reviews(spark, sf_dir))


# DuckDB lowercases per character, so Unicode's dotted I and final sigma need explicit handling.
REVIEW_WORDS_BY_VERDICT_SQL = rf"""{LAYER_CTES}, lowered AS (
    SELECT liked, lower(regexp_replace(replace(review_text, 'İ', 'i' || chr(775)),
        '([\p{{Lu}}\p{{Ll}}])Σ($|[^\p{{Lu}}\p{{Ll}}])', '\1ς\2', 'g')) AS text
    FROM current_reviews
)
SELECT word, count(*) FILTER (liked = 1) AS liked_reviews,
    count(*) FILTER (liked = 0) AS disliked_reviews,
    count(*) FILTER (liked IS NULL) AS unlabelled_reviews, 100 * avg(liked) AS pct_liked
FROM (SELECT liked, unnest(list_distinct(regexp_extract_all(text, '\pL+'))) AS word FROM lowered)
GROUP BY word"""
