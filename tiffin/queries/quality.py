"""Data quality queries on the landing data."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.outliers import exact_fences, flag_outliers
from tiffin.plans import loads
from tiffin.queries.common import (
    read_landed_feeds,
    create_scratch_warehouse,
    read_order_rows,
    read_current_orders,
    read_current_restaurants,
    read_current_reviews,
    round_trip_table,
)
from tiffin.queries.layers_sql import LAYER_CTES, outside_fences_sql
from tiffin.reports import audit, quality
from tiffin.schemas import CATEGORIES, MEASURES, ORDER_FIELDS, ORIGIN, REVIEWS
from tiffin.sources.recorded import RecordedZone, read_feed, read_table


def null_rate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the null rate of each order column before cleaning."""
    return quality.null_rates(read_order_rows(spark, sf_dir), ORDER_FIELDS)


NULL_RATE_REPORT_SQL = " UNION ALL ".join(f"""
    SELECT '{col_name}' AS column_name, count(*) AS total_rows, count(*) - count({col_name}) AS null_rows,
        null_rows / nullif(total_rows, 0) AS null_rate
    FROM landing_orders""" for col_name in ORDER_FIELDS)


def outlier_rate_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outlier rate per order date, using exact IQR fences over all order rows."""
    fences = exact_fences(read_order_rows(spark, sf_dir))
    return quality.outlier_rate_daily(
        flag_outliers(read_current_orders(spark, sf_dir), fences)
    )


OUTLIER_RATE_DAILY_SQL = f"""{LAYER_CTES}
SELECT date_key, count(*) AS total_orders, count(*) FILTER (far) AS distance_outliers,
    count(*) FILTER (slow) AS delivery_time_outliers,
    count(*) FILTER (far OR slow) AS outlier_orders, outlier_orders / total_orders AS outlier_rate
FROM (
    SELECT date_key, {outside_fences_sql("distance_km")} AS far, {outside_fences_sql("delivery_time_min")} AS slow
    FROM current_orders)
GROUP BY date_key"""


def validate_landing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and list rows that fail key, timestamp or foreign key checks, with the reason."""
    violations_df = round_trip_table(
        "failing_landing_rows",
        quality.find_rule_violations(read_landed_feeds(spark, sf_dir)),
    )
    return violations_df.select("table_name", *ORIGIN, "reason")


VALIDATE_LANDING_ROWS_SQL = f"""{LAYER_CTES}, checks AS (
    SELECT 'landing_orders' AS table_name, source_file, line_no, unnest([
        if(order_id IS NULL, 'null_key', NULL), if(restaurant_id IS NULL, 'null_reference', NULL),
        if(order_ts IS NULL, 'missing_time', if(placed_at IS NULL, 'bad_time', NULL))]) AS reason
    FROM order_rows
    UNION ALL
    SELECT 'landing_reviews', source_file, line_no, unnest([
        if(review_id IS NULL, 'null_key', NULL), if(order_id IS NULL, 'null_reference', NULL)])
    FROM landing_reviews
    UNION ALL
    SELECT 'landing_restaurants', source_file, line_no, if(restaurant_id IS NULL, 'null_key', NULL)
    FROM landing_restaurants
)
FROM checks WHERE reason IS NOT NULL"""


def duplicate_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate orders with their number of distinct versions."""
    return quality.duplicate_orders(read_order_rows(spark, sf_dir))


DUPLICATE_ORDERS_SQL = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT ({", ".join(ORDER_FIELDS)})) AS version_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landing_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING row_count > 1"""


def link_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and duplicate references between orders, restaurants and reviews."""
    tables = (
        read_current_orders(spark, sf_dir),
        read_current_reviews(spark, sf_dir),
        read_current_restaurants(spark, sf_dir),
    )
    return quality.link_integrity(*tables)


LINK_INTEGRITY_SQL = LAYER_CTES + " UNION ALL ".join(
    f"""
    SELECT '{check_name}' AS check_name, count(*) AS checked_rows,
        count(*) FILTER (partners {failure_condition}) AS failed_rows,
        failed_rows / nullif(checked_rows, 0) AS failed_rate
    FROM (
        SELECT (SELECT count(*) FROM current_{right_table} b WHERE a.{join_key} = b.{join_key}) AS partners
        FROM current_{check_name.partition("_")[0]} a)"""
    for check_name, right_table, join_key, failure_condition in (
        ("orders_without_restaurant", "restaurants", "restaurant_id", "= 0"),
        ("orders_without_review", "reviews", "order_id", "= 0"),
        ("orders_with_many_reviews", "reviews", "order_id", "> 1"),
        ("reviews_without_order", "orders", "order_id", "= 0"),
        ("restaurants_without_orders", "orders", "restaurant_id", "= 0"),
    )
)


def label_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw review label with its parsed value and frequency."""
    return quality.label_spellings(read_feed(spark, sf_dir, REVIEWS))


LABEL_SPELLINGS_SQL = f"""{LAYER_CTES}
SELECT raw_liked, liked, count(*) AS reviews, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM current_reviews GROUP BY raw_liked, liked"""


def category_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find category values that differ from the most common spelling only in case or padding."""
    return quality.category_variants(read_current_orders(spark, sf_dir))


CATEGORY_VARIANTS_SQL = f"""{LAYER_CTES}
SELECT column_name, spelling, count(*) AS total_orders,
    first_value(spelling) OVER (
        PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling
    ) AS usual_spelling
FROM current_orders UNPIVOT (spelling FOR column_name IN ({", ".join(CATEGORIES)}))
GROUP BY column_name, spelling QUALIFY spelling != usual_spelling"""


def stuck_file_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order files with an all-null column or a constant measure."""
    return quality.find_null_or_constant_columns(read_order_rows(spark, sf_dir))


STUCK_FILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT source_file, count(*) AS row_count, '{col_name}' AS column_name, '{fault}' AS fault,
        count({col_name}) AS value_count
    FROM landing_orders GROUP BY source_file
    HAVING count(DISTINCT {col_name}) = {distinct_count}"""
    for fault, distinct_count, col_names in (
        ("all_null", 0, ORDER_FIELDS),
        ("constant", 1, MEASURES),
    )
    for col_name in col_names
)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows by days from order date to landing, to size the refresh lookback window."""
    return quality.late_arrivals(read_order_rows(spark, sf_dir))


LATE_ARRIVALS_SQL = f"""{LAYER_CTES}
SELECT (landed_at::DATE - order_date)::INT AS lag_days, count(*) FILTER (place = 1) AS first_rows,
    count(*) FILTER (place > 1) AS repeat_rows, count(DISTINCT source_file) AS file_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file, line_no) AS place
    FROM order_rows WHERE order_id IS NOT NULL)
GROUP BY lag_days"""


def file_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each order file's rows that are rejected, current or superseded in silver."""
    return quality.file_lineage(read_order_rows(spark, sf_dir))


FILE_LINEAGE_SQL = f"""{LAYER_CTES}
SELECT source_file, min(landed.landed_at) AS landed_at, count(*) AS bronze_rows,
    count(*) - count(landed.order_id) AS rejected_rows, count(kept.order_id) AS current_rows,
    count(landed.order_id) - count(kept.order_id) AS superseded_rows
FROM landing_orders landed LEFT JOIN current_orders kept USING (source_file, line_no)
GROUP BY source_file"""


def layer_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load, then count the rows of each stored table to reconcile the layers."""
    warehouse = create_scratch_warehouse(spark)
    loads.full_load(RecordedZone(read_landed_feeds(spark, sf_dir)), warehouse)
    return audit.layer_row_counts(warehouse.current())


LAYER_AUDIT_SQL = LAYER_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, '{table_name.partition("_")[0]}' AS layer, count(*) AS row_count
    FROM {relation}"""
    for table_name, relation in {
        "bronze_orders": "landing_orders",
        "bronze_reviews": "landing_reviews",
        "bronze_restaurants": "landing_restaurants",
        "silver_orders": "current_orders",
        "silver_reviews": "current_reviews",
        "silver_restaurants": "current_restaurants",
        "gold_fact_orders": "fact",
        "gold_dim_restaurant": "current_restaurants",
        "gold_dim_date": "(SELECT DISTINCT date_key FROM fact WHERE date_key IS NOT NULL)",
        "gold_daily_summary": "(SELECT DISTINCT date_key FROM fact)",
    }.items()
)


def new_file_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify landing files as new, done, overwritten or gone using the processed-files ledger."""
    landing_files_df, ledger_df = (
        read_table(spark, sf_dir, t) for t in ("landing_files", "processed_files")
    )
    return quality.file_status(landing_files_df, ledger_df)


NEW_FILE_DETECTION_SQL = """
SELECT file_path,
    CASE WHEN processed_at IS NULL THEN 'new' WHEN modified_at IS NULL THEN 'gone'
        WHEN modified_at > processed_at THEN 'overwritten' ELSE 'done' END AS status,
    processed_at, status = 'new' AS to_ingest
FROM landing_files
FULL JOIN (SELECT file_path, min(processed_at) AS processed_at FROM processed_files GROUP BY ALL)
    USING (file_path)"""
