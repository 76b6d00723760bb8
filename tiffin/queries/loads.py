"""Queries that run end-to-end loads and return the resulting warehouse data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, isnotnull

from tiffin.execution import run_concurrently, pinned
from tiffin.folders import unique_name
from tiffin.operators.joins import Lookup
from tiffin.plans import gold, loads, preparation, silver
from tiffin.queries.common import (
    AS_OF,
    stage_order_runs,
    read_landed_feeds,
    create_scratch_warehouse,
    split_ingested_and_new_rows,
    temporary_zone,
)
from tiffin.queries.layers_sql import (
    DAILY_SUMMARY_SELECT,
    LAYER_CTES,
    last_row_sql,
    normalised_sql,
)
from tiffin.reports.releases import compare_releases
from tiffin.schemas import (
    EXTRA_COLUMNS,
    MEASURES,
    NORMALISED_MEASURES,
    ORDERS,
    OUTLIER_FLAGS,
)
from tiffin.sources import replay
from tiffin.sources.landing import LandingZone
from tiffin.sources.recorded import RecordedZone, read_table
from tiffin.sources.warehouse import Warehouse

_SCORED_MEASURES = (*OUTLIER_FLAGS, *NORMALISED_MEASURES, *OUTLIER_FLAGS.values())


def full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all landing files, load them to gold, and return daily metrics from three gold tables.

    The load also records null rates for bronze orders, quarantines rows with a null ID, logs each
    table's row count and registers the tables in a catalog namespace.
    """
    rows_by_feed = read_landed_feeds(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark, f"tiffin_{unique_name()}")
    with temporary_zone(spark) as zone:
        run_concurrently(
            spark,
            *(
                partial(replay.land, zone, feed, rows_by_feed[feed])
                for feed in rows_by_feed
            ),
        )
        loads.full_load(zone, warehouse)

    release = warehouse.current()
    dim_date = release.table(gold.DIM_DATE).select("date_key", "day_name")
    summary = release.table(gold.DAILY_SUMMARY).join(dim_date, "date_key", "left")
    orders_with_cuisine = release.table(gold.FACT_ORDERS).filter(isnotnull("cuisine"))
    return _with_daily_count(summary, orders_with_cuisine, "orders_with_cuisine")


FULL_LOAD_SQL = f"""{LAYER_CTES}
SELECT summary.*, day_name, orders_with_cuisine
FROM ({DAILY_SUMMARY_SELECT}) summary
JOIN (
    SELECT date_key, dayname(order_date) AS day_name, count(cuisine) AS orders_with_cuisine
    FROM fact GROUP BY ALL
) days ON summary.date_key IS NOT DISTINCT FROM days.date_key"""


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental load after each of three batches of order files and return silver.

    Each run reads only files not yet in the ledger, normalises within its batch and flags outliers
    using cumulative IQR bounds, so an order's ``run_no`` identifies the statistics applied to it.
    """
    warehouse = create_scratch_warehouse(spark)
    with temporary_zone(spark) as zone:
        for _ in stage_order_runs(zone, warehouse, sf_dir):
            loads.increment(zone, warehouse, [ORDERS])
    silver_df = warehouse.table(ORDERS.silver)
    return silver_df.select("order_id", "run_no", "order_date", *_SCORED_MEASURES)


INCREMENTAL_LOAD_WITHOUT_FLAGS_SQL = f"""{LAYER_CTES}
SELECT order_id, run_no, order_date, distance_km, delivery_time_min,
    {", ".join(normalised_sql(measure, "(PARTITION BY run_no)") for measure in MEASURES)}
FROM (FROM order_rows {last_row_sql("order_id", "run_no")})
{last_row_sql("order_id")}"""


def full_load_then_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a full load of the ledger's files and a catch-up load of the rest, then return silver."""
    rows_by_feed = read_landed_feeds(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    ingested_rows, _ = split_ingested_and_new_rows(spark, sf_dir)
    loads.full_load(RecordedZone(rows_by_feed | {ORDERS: ingested_rows}), warehouse)
    loads.catch_up(RecordedZone(rows_by_feed), warehouse, [ORDERS])

    release = warehouse.current()
    bronze_counts = (
        release.table(ORDERS.bronze)
        .groupBy("order_id")
        .agg(count("*").alias("bronze_rows"))
    )
    # Silver is derived from bronze, so any order without duplicates has exactly one bronze row.
    duplicates = pinned(bronze_counts.filter("bronze_rows > 1"))
    duplicate_lookup = Lookup.measured(duplicates, "order_id", duplicates.count())
    silver_df = duplicate_lookup.attach(release.table(ORDERS.silver)).fillna(
        {"bronze_rows": 1}
    )
    return silver_df.select(*bronze_counts.columns, *_SCORED_MEASURES)


FULL_LOAD_THEN_INCREMENT_WITHOUT_FLAGS_SQL = f"""{LAYER_CTES}
SELECT order_id, bronze_rows, distance_km, delivery_time_min,
    {", ".join(map(normalised_sql, MEASURES))}
FROM current_orders
JOIN (SELECT order_id, count(*) AS bronze_rows FROM order_rows GROUP BY ALL) USING (order_id)"""


def incremental_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt one run after bronze and one after silver, restart both, and return the summary.

    Interruptions are simulated by skipping the remaining stages. ``bronze_rows`` shows that the
    restarts did not ingest any row twice.
    """
    warehouse = create_scratch_warehouse(spark)
    with temporary_zone(spark) as zone:
        for run_no in stage_order_runs(zone, warehouse, sf_dir):
            if run_no >= 2:
                loads.update_bronze(zone, warehouse, [ORDERS])
            if run_no == 3:
                loads.update_silver(warehouse)
            # Restart from the two root paths only, without any in-memory state.
            restart_args = LandingZone(spark, zone.root), Warehouse(
                spark, warehouse.root
            )
            loads.increment(*restart_args, [ORDERS])

    ingested_orders = silver.standardize_orders(warehouse.table(ORDERS.bronze))
    return _with_daily_count(
        warehouse.table(gold.DAILY_SUMMARY), ingested_orders, "bronze_rows"
    )


INCREMENTAL_RESTART_SQL = f"""{LAYER_CTES}
SELECT *, (SELECT count(*) FROM order_rows WHERE date_key IS NOT DISTINCT FROM summary.date_key)
    AS bronze_rows
FROM ({DAILY_SUMMARY_SELECT}) summary"""


def rerun_without_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental load twice on the same files to show that it is idempotent."""
    zone = RecordedZone(read_landed_feeds(spark, sf_dir))
    warehouse = create_scratch_warehouse(spark)
    loads.increment(zone, warehouse)
    before = warehouse.current()
    loads.increment(zone, warehouse)
    table_names = [
        ORDERS.ledger,
        ORDERS.bronze,
        ORDERS.silver,
        gold.FACT_ORDERS,
        gold.DAILY_SUMMARY,
    ]
    comparison = compare_releases(before, warehouse.current(), table_names)
    return comparison.replace(ORDERS.ledger, "file_ledger", "table_name")


RERUN_WITHOUT_NEW_FILES_SQL = LAYER_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS rows_before, count(*) AS rows_after, false AS changed
    FROM {relation}"""
    for table_name, relation in {
        "file_ledger": "(SELECT DISTINCT source_file FROM landing_orders)",
        "bronze_orders": "landing_orders",
        "silver_orders": "current_orders",
        "gold_fact_orders": "fact",
        "gold_daily_summary": "(SELECT DISTINCT date_key FROM fact)",
    }.items()
)


def uploads_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline from the downloaded source files to gold and return the daily summary."""
    source_files = read_table(spark, sf_dir, "source_uploads")
    warehouse = create_scratch_warehouse(spark)
    with temporary_zone(spark) as zone:
        loads.prepare_and_load(source_files, zone, warehouse, AS_OF)
    return warehouse.table(gold.DAILY_SUMMARY)


def extra_columns_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare and load the delivery files, and return the extra columns preserved in silver."""
    source_files = read_table(spark, sf_dir, "source_uploads")
    warehouse = create_scratch_warehouse(spark)
    with temporary_zone(spark) as zone:
        preparation.prepare_orders(source_files, zone, AS_OF)
        loads.increment(zone, warehouse, [ORDERS])
    extra_columns = explode(EXTRA_COLUMNS).alias("column_name", "column_value")
    return warehouse.table(ORDERS.silver).select(
        "order_id", "order_date", extra_columns
    )


def _with_daily_count(summary: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    daily_counts = rows.groupBy(col("date_key").alias("counted_key")).agg(
        count("*").alias(name)
    )
    join_condition = col("date_key").eqNullSafe(col("counted_key"))
    return (
        summary.join(daily_counts, join_condition, "left")
        .drop("counted_key")
        .fillna(0, [name])
    )
