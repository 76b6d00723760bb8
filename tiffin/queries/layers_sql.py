"""DuckDB SQL fragments for the medallion layers, used to build the queries' SQL equivalents."""

from tiffin.queries.common import FIRST_RUN_CUTOFF, SECOND_RUN_CUTOFF


def last_row_sql(*key_columns: str) -> str:
    """Build a QUALIFY clause that keeps the most recently landed row per key."""
    return f"""QUALIFY {key_columns[0]} IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY {", ".join(key_columns)} ORDER BY landed_at DESC, source_file DESC, line_no DESC)"""


def verdicts_sql(predicate: str = "true") -> str:
    """Build a subquery for each order's ``liked`` label from the reviews matching the predicate."""
    return f"""(
        SELECT order_id, review_id, liked, landed_at
        FROM (FROM review_rows WHERE {predicate} {last_row_sql("review_id")})
        QUALIFY review_id = max(review_id) OVER (PARTITION BY order_id))"""


def outside_fences_sql(measure: str, predicate: str = "true") -> str:
    """Build an outlier check using the exact IQR bounds of order rows matching the predicate."""
    q1, q3 = (f"quantile_disc({measure}, {quantile})" for quantile in (0.25, 0.75))
    return f"""(
        {measure} < (SELECT {q1} - 1.5 * ({q3} - {q1}) FROM order_rows WHERE {predicate})
        OR {measure} > (SELECT {q3} + 1.5 * ({q3} - {q1}) FROM order_rows WHERE {predicate}))"""


def normalised_sql(measure: str, window: str = "()") -> str:
    """Build the expression for a measure's ``_norm`` column, min-max scaled over the window."""
    min_expr = f"min({measure}) OVER {window}"
    max_expr = f"max({measure}) OVER {window}"
    return f"""CASE WHEN {min_expr} < {max_expr} THEN ({measure} - {min_expr}) / ({max_expr} - {min_expr})
        ELSE 0 END AS {measure}_norm"""


# Shared WITH clause defining CTEs for the landed rows, their latest versions and the fact table.
LAYER_CTES = rf"""
WITH order_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_ts, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND order_ts >= '0001' THEN try_strptime(order_ts, '%Y-%m-%d %H:%M:%S')
            END AS placed_at,
        placed_at::DATE AS order_date,
        strftime(order_date, '%Y%m%d')::INT AS date_key,
        1 + (landed_at >= '{FIRST_RUN_CUTOFF}')::INT + (landed_at >= '{SECOND_RUN_CUTOFF}')::INT AS run_no,
        source_file IN (SELECT file_path FROM processed_files) AS is_recorded
    FROM landing_orders
), review_rows AS (
    SELECT * REPLACE (
        CASE WHEN lower(trim(liked, ' ')) IN ('yes', 'true', '1', 'liked') THEN 1
            WHEN lower(trim(liked, ' ')) IN ('no', 'false', '0', 'not liked') THEN 0 END AS liked),
        landing_reviews.liked AS raw_liked
    FROM landing_reviews
), current_orders AS (
    SELECT * REPLACE (
        coalesce(weather, 'Unknown') AS weather,
        coalesce(traffic_level, 'Unknown') AS traffic_level)
    FROM order_rows {last_row_sql("order_id")}
), current_reviews AS (
    FROM review_rows {last_row_sql("review_id")}
), current_restaurants AS (
    FROM landing_restaurants {last_row_sql("restaurant_id")}
), fact AS (
    SELECT current_orders.*, city, cuisine, liked
    FROM current_orders
    LEFT JOIN current_restaurants USING (restaurant_id)
    LEFT JOIN {verdicts_sql()} USING (order_id)
)"""

DAILY_SUMMARY_SELECT = """
SELECT date_key, count(*) AS total_orders,
    round(avg(delivery_time_min)::DECIMAL(38, 10), 1)::DOUBLE AS avg_delivery_time_min,
    round(avg(distance_km)::DECIMAL(38, 10), 1)::DOUBLE AS avg_distance_km,
    round(avg(100 * liked)::DECIMAL(38, 10), 1)::DOUBLE AS pct_liked
FROM fact GROUP BY date_key"""
