"""Queries that replay the recorded dataset as a stream.

Rows arrive in three batches. The job is restarted for each batch, so every query also exercises
checkpoint recovery.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from tiffin.execution import run_concurrently, pinned
from tiffin.operators.outliers import exact_fences
from tiffin.plans import gold
from tiffin.queries.common import (
    RUN_CUTOFFS,
    stage_order_runs,
    create_scratch_warehouse,
    read_order_batches,
    split_ingested_and_new_rows,
    read_current_restaurants,
    temporary_zone,
)
from tiffin.queries.layers_sql import (
    DAILY_SUMMARY_SELECT,
    LAYER_CTES,
    outside_fences_sql,
    verdicts_sql,
)
from tiffin.schemas import ORDERS, OUTLIER_FLAGS, REVIEWS
from tiffin.sources.recorded import read_feed
from tiffin.sources.replay import split_by_run, land_in_turn, stream_in_turn
from tiffin.streaming import file_arrival, live_tables, monitors


def file_arrival_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream incoming order files through bronze and silver to gold, and return the summary."""
    warehouse = create_scratch_warehouse(spark)
    with temporary_zone(spark) as zone:
        for _ in stage_order_runs(zone, warehouse, sf_dir):
            file_arrival.load_orders(zone, warehouse).awaitTermination()
    return warehouse.table(gold.DAILY_SUMMARY)


FILE_ARRIVAL_STREAM_SQL = f"{LAYER_CTES} {DAILY_SUMMARY_SELECT}"


def stream_bronze_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream incoming order files into bronze, and count the stored rows per source file."""
    warehouse = create_scratch_warehouse(spark)
    with temporary_zone(spark) as zone:
        for _ in land_in_turn(zone, ORDERS, read_order_batches(spark, sf_dir)):
            file_arrival.ingest_orders(zone, warehouse).awaitTermination()
    bronze_df = warehouse.table(ORDERS.bronze)
    return bronze_df.groupBy("source_file").agg(
        count("*").alias("row_count"),
        count_if(isnull("order_id")).alias("null_key_rows"),
        F.max("line_no").alias("last_line_no"),
    )


STREAM_BRONZE_INGEST_SQL = """
SELECT source_file, count(*) AS row_count, count(*) - count(order_id) AS null_key_rows,
    max(line_no) AS last_line_no
FROM landing_orders GROUP BY source_file"""


def stream_current_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest version of each order from a stream of inserts and updates."""
    order_stream, batch_feeder = stream_in_turn(read_order_batches(spark, sf_dir))
    warehouse = create_scratch_warehouse(spark)
    for _ in batch_feeder:
        live_tables.maintain_current_orders(order_stream, warehouse).awaitTermination()
    output_cols = [
        "order_id",
        "order_date",
        "restaurant_id",
        "weather",
        "traffic_level",
        *OUTLIER_FLAGS,
    ]
    return warehouse.table(ORDERS.silver).select(*output_cols, "rows_seen")


STREAM_CURRENT_ORDERS_SQL = f"""{LAYER_CTES}
SELECT order_id, order_date, restaurant_id, weather, traffic_level, distance_km, delivery_time_min,
    rows_seen
FROM current_orders
JOIN (SELECT order_id, count(*) AS rows_seen FROM landing_orders GROUP BY ALL) USING (order_id)"""


def stream_order_review_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the order and review streams, regardless of which side arrives first."""
    review_batches = split_by_run(read_feed(spark, sf_dir, REVIEWS), RUN_CUTOFFS)
    (order_stream, order_feeder), (review_stream, review_feeder) = run_concurrently(
        spark,
        partial(stream_in_turn, read_order_batches(spark, sf_dir)),
        partial(stream_in_turn, review_batches),
    )
    warehouse = create_scratch_warehouse(spark)
    for _ in zip(order_feeder, review_feeder):
        live_tables.maintain_reviewed_orders(
            order_stream, review_stream, warehouse
        ).awaitTermination()
    return warehouse.table(live_tables.REVIEWED_ORDERS).drop("date_key")


STREAM_ORDER_REVIEW_MATCH_SQL = f"""{LAYER_CTES}
SELECT order_id, review_id, restaurant_id, delivery_time_min, liked,
    review.landed_at < current_orders.landed_at AS review_first
FROM current_orders JOIN {verdicts_sql()} review USING (order_id)"""


def stream_cuisine_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain per-cuisine counters from the order stream, retracting superseded values."""
    (order_stream, batch_feeder), cuisines_df = run_concurrently(
        spark,
        partial(stream_in_turn, read_order_batches(spark, sf_dir)),
        partial(
            pinned,
            read_current_restaurants(spark, sf_dir).select("restaurant_id", "cuisine"),
        ),
    )
    warehouse = create_scratch_warehouse(spark)
    for _ in batch_feeder:
        live_tables.maintain_cuisine_counters(
            order_stream, cuisines_df, warehouse
        ).awaitTermination()
    return warehouse.table(live_tables.CUISINE_COUNTERS)


STREAM_CUISINE_COUNTERS_SQL = f"""{LAYER_CTES}
SELECT cuisine, count(*) AS total_orders, avg(delivery_time_min) AS avg_delivery_time_min
FROM fact GROUP BY cuisine"""


def stream_quality_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed order rows with null keys, invalid times or missing values per landing day."""
    order_stream, batch_feeder = stream_in_turn(read_order_batches(spark, sf_dir))
    warehouse = create_scratch_warehouse(spark)
    for _ in batch_feeder:
        monitors.monitor_quality(order_stream, warehouse).awaitTermination()
    return warehouse.table(monitors.DAILY_QUALITY)


STREAM_QUALITY_MONITOR_SQL = f"""{LAYER_CTES}
SELECT landed_at::DATE AS landed_date, count(*) AS row_count,
    count(*) - count(order_id) AS null_key_rows, count(*) - count(placed_at) AS undated_rows,
    count(*) - count(weather || traffic_level) AS unknown_category_rows,
    count(*) - count(distance_km + delivery_time_min) AS missing_measure_rows
FROM order_rows GROUP BY landed_date"""


def stream_outlier_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return incoming order rows outside the exact IQR fences of previously ingested files."""
    ingested_df, new_df = split_ingested_and_new_rows(spark, sf_dir)
    (order_stream, batch_feeder), fences = run_concurrently(
        spark,
        partial(stream_in_turn, split_by_run(new_df, RUN_CUTOFFS)),
        partial(exact_fences, ingested_df),
    )
    warehouse = create_scratch_warehouse(spark)
    for _ in batch_feeder:
        monitors.alert_on_outliers(order_stream, fences, warehouse).awaitTermination()
    return warehouse.table(monitors.OUTLIER_ALERTS).drop("run_no")


STREAM_OUTLIER_ALERTS_SQL = f"""{LAYER_CTES}
FROM (
    SELECT source_file, line_no, order_id, distance_km, delivery_time_min,
        {outside_fences_sql("distance_km", "is_recorded")} AS is_distance_outlier,
        {outside_fences_sql("delivery_time_min", "is_recorded")} AS is_delivery_time_outlier
    FROM order_rows WHERE NOT is_recorded)
WHERE is_distance_outlier OR is_delivery_time_outlier"""
