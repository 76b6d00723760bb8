"""Queries for individual incremental load steps: appends, upserts, refreshes and history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tiffin.execution import run_concurrently
from tiffin.plans import bronze, gold, loads, silver, withdrawal
from tiffin.plans.upserts import cache_upsert_source, upsert
from tiffin.queries.common import (
    FIRST_RUN_CUTOFF,
    LAST_ORDER_DAY,
    RUN_COUNT,
    RUN_CUTOFFS,
    SECOND_RUN_CUTOFF,
    read_landed_feeds,
    load_to_gold,
    create_scratch_warehouse,
    read_order_batches,
    read_order_rows,
    split_ingested_and_new_rows,
)
from tiffin.queries.layers_sql import (
    DAILY_SUMMARY_SELECT,
    LAYER_CTES,
    last_row_sql,
    outside_fences_sql,
    verdicts_sql,
)
from tiffin.reports import audit, history, quality, releases
from tiffin.schemas import (
    FEEDS,
    ORDER_FIELDS,
    ORDERS,
    ORIGIN,
    OUTLIER_FLAGS,
    RESTAURANT_FIELDS,
    RESTAURANTS,
    REVIEWS,
)
from tiffin.sources.recorded import RecordedZone, read_feed, read_table
from tiffin.sources.replay import split_by_run, with_run_no
from tiffin.sources.warehouse import Warehouse


def bronze_append_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append unprocessed files to bronze and return the file ledger with row counts."""
    (ingested_rows, _), warehouse = split_ingested_and_new_rows(
        spark, sf_dir
    ), create_scratch_warehouse(spark)
    ledger = quality.deduplicate_ledger(read_table(spark, sf_dir, "processed_files"))
    with warehouse.next_release() as initial_release:
        run_concurrently(
            spark,
            partial(bronze.append, initial_release, ORDERS, ingested_rows),
            partial(initial_release.append, ORDERS.ledger, ledger),
        )
    landing_files = read_table(spark, sf_dir, "landing_files")
    zone = RecordedZone(
        {ORDERS: read_order_rows(spark, sf_dir)}, {ORDERS: landing_files}
    )
    loads.update_bronze(zone, warehouse, [ORDERS])

    ingested_files = releases.ingested_files(warehouse.current(), ORDERS)
    is_new = (col("run_no") > initial_release.run_no).alias("is_new")
    return ingested_files.select("file_path", is_new, "bronze_rows")


BRONZE_APPEND_NEW_FILES_SQL = """
SELECT file_path, file_path NOT IN (SELECT file_path FROM processed_files) AS is_new,
    (SELECT count(*) FROM landing_orders WHERE source_file = file_path) AS bronze_rows
FROM (SELECT file_path FROM processed_files UNION SELECT file_path FROM landing_files)"""


def silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed silver with orders from files in the ledger, then upsert orders from the other files.

    Source rows overwrite target rows even if they landed earlier. This is required when a file is
    deliberately loaded to override existing data.
    """
    warehouse = create_scratch_warehouse(spark)
    for batch in split_ingested_and_new_rows(spark, sf_dir):
        _upsert_run(warehouse, batch, keep_newer=False)
    release = warehouse.current()
    action = when(col("run_no") == release.run_no, col("upsert_action")).otherwise(
        "kept"
    )
    return release.table(ORDERS.silver).select(
        *ORDER_FIELDS, action.alias("upsert_action")
    )


SILVER_UPSERT_SQL = f"""{LAYER_CTES}
SELECT order_id, distance_km, coalesce(weather, 'Unknown') AS weather,
    coalesce(traffic_level, 'Unknown') AS traffic_level, time_of_day, vehicle_type, prep_time_min,
    courier_experience_yrs, delivery_time_min, restaurant_id, placed_at AS order_ts,
    if(is_recorded, 'kept', if(count(*) OVER sides = 2, 'updated', 'inserted')) AS upsert_action
FROM (FROM order_rows {last_row_sql("order_id", "is_recorded")})
WINDOW sides AS (PARTITION BY order_id)
QUALIFY is_recorded = min(is_recorded) OVER sides"""


def upsert_out_of_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches out of order (3, 1, 2); older rows must not overwrite newer ones."""
    first_batch, second_batch, third_batch = read_order_batches(spark, sf_dir)
    warehouse = create_scratch_warehouse(spark)
    for batch in third_batch, first_batch, second_batch:
        _upsert_run(warehouse, batch)
    return with_run_no(warehouse.table(ORDERS.silver), RUN_CUTOFFS).select(
        "order_id",
        col("run_no").alias("batch_no"),
        "restaurant_id",
        "delivery_time_min",
        *ORIGIN,
        "refused_offers",
    )


UPSERT_OUT_OF_ORDER_SQL = f"""{LAYER_CTES}
SELECT order_id, run_no AS batch_no, restaurant_id, delivery_time_min, source_file, line_no,
    if(run_no = 3, offers - 1, 0)::INT AS refused_offers
FROM current_orders
JOIN (SELECT order_id, count(DISTINCT run_no) AS offers FROM order_rows GROUP BY ALL)
    USING (order_id)"""


def silver_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert three batches, then use time travel to read silver as of the second run."""
    warehouse = create_scratch_warehouse(spark)
    for batch in read_order_batches(spark, sf_dir):
        _upsert_run(warehouse, batch)
    output_columns = [
        "order_id",
        "run_no",
        "order_date",
        "restaurant_id",
        "weather",
        *OUTLIER_FLAGS,
    ]
    return warehouse.as_of(run_no=2).table(ORDERS.silver).select(output_columns)


SILVER_AS_OF_SQL = f"""{LAYER_CTES}
SELECT order_id, run_no, order_date, restaurant_id, coalesce(weather, 'Unknown') AS weather,
    distance_km, delivery_time_min
FROM order_rows WHERE run_no <= 2 {last_row_sql("order_id")}"""


def gold_partial_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh only dates affected by the last run's orders and reviews, and diff the summaries."""
    early_orders, late_orders = split_by_run(
        read_order_rows(spark, sf_dir), [SECOND_RUN_CUTOFF]
    )
    early_reviews, late_reviews = split_by_run(
        read_feed(spark, sf_dir, REVIEWS), [SECOND_RUN_CUTOFF]
    )
    warehouse = create_scratch_warehouse(spark)
    before = load_to_gold(warehouse, {ORDERS: early_orders, REVIEWS: early_reviews})
    after = load_to_gold(warehouse, {ORDERS: late_orders, REVIEWS: late_reviews})
    return releases.summary_changes(before, after)


GOLD_PARTIAL_REFRESH_SQL = f"""{LAYER_CTES}, earlier AS (
    SELECT date_key, count(*) AS total_orders
    FROM (FROM order_rows WHERE run_no <= 2 {last_row_sql("order_id")}) GROUP BY date_key
)
SELECT coalesce(later.date_key, earlier.date_key) AS date_key,
    coalesce(earlier.total_orders, 0) AS orders_before,
    coalesce(later.total_orders, 0) AS total_orders,
    avg_delivery_time_min, avg_distance_km, pct_liked
FROM ({DAILY_SUMMARY_SELECT}) later
FULL JOIN earlier ON later.date_key IS NOT DISTINCT FROM earlier.date_key"""


def late_review_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late-arriving and updated reviews, and return fact rows whose ``liked`` changed."""
    early_reviews, late_reviews = split_by_run(
        read_feed(spark, sf_dir, REVIEWS), [SECOND_RUN_CUTOFF]
    )
    warehouse = create_scratch_warehouse(spark)
    before = load_to_gold(
        warehouse, {ORDERS: read_order_rows(spark, sf_dir), REVIEWS: early_reviews}
    )
    return releases.verdict_changes(
        before, load_to_gold(warehouse, {REVIEWS: late_reviews})
    )


LATE_REVIEW_REFRESH_SQL = f"""{LAYER_CTES}
SELECT order_id, date_key, earlier.liked AS liked_before, fact.liked AS liked_after
FROM fact LEFT JOIN {verdicts_sql(f"landed_at < '{SECOND_RUN_CUTOFF}'")} earlier USING (order_id)
WHERE liked_before IS DISTINCT FROM liked_after"""


def dim_restaurant_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert restaurants, propagate their attributes to the fact table, and report the changes."""
    early_restaurants, late_restaurants = split_by_run(
        read_feed(spark, sf_dir, RESTAURANTS), [FIRST_RUN_CUTOFF]
    )
    warehouse = create_scratch_warehouse(spark)
    before = load_to_gold(
        warehouse,
        {ORDERS: read_order_rows(spark, sf_dir), RESTAURANTS: early_restaurants},
    )
    return releases.restaurant_changes(
        before, load_to_gold(warehouse, {RESTAURANTS: late_restaurants})
    )


DIM_RESTAURANT_REFRESH_SQL = f"""{LAYER_CTES}, earlier AS (
    SELECT *, ({", ".join(RESTAURANT_FIELDS)}) AS content
    FROM landing_restaurants WHERE landed_at < '{FIRST_RUN_CUTOFF}' {last_row_sql("restaurant_id")}
), later AS (
    SELECT *, ({", ".join(RESTAURANT_FIELDS)}) AS content FROM current_restaurants
)
SELECT restaurant_id,
    CASE WHEN earlier.line_no IS NULL THEN 'inserted'
        WHEN earlier.content IS DISTINCT FROM later.content THEN 'updated'
        ELSE 'unchanged' END AS change_type,
    later.city, later.cuisine, earlier.city AS previous_city, earlier.cuisine AS previous_cuisine,
    if(later.city IS DISTINCT FROM earlier.city OR later.cuisine IS DISTINCT FROM earlier.cuisine,
        (SELECT count(*) FROM current_orders WHERE restaurant_id = later.restaurant_id), 0)
        AS orders_restated
FROM later LEFT JOIN earlier USING (restaurant_id)"""


def incremental_equals_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all three feeds in two runs and reconcile the fact table with a rebuild from bronze."""
    batches_by_feed = {
        feed: split_by_run(df, [SECOND_RUN_CUTOFF])
        for feed, df in read_landed_feeds(spark, sf_dir).items()
    }
    warehouse = create_scratch_warehouse(spark)
    for run_batches in zip(*batches_by_feed.values()):
        with warehouse.next_release(new_run=True) as draft:
            run_concurrently(
                spark,
                *(
                    partial(bronze.append, draft, *feed_and_batch)
                    for feed_and_batch in zip(batches_by_feed, run_batches)
                ),
            )
        loads.process_pending(warehouse)
    return audit.reconcile_fact_with_bronze(warehouse.current()).drop(
        "stale_flag_orders"
    )


INCREMENTAL_EQUALS_FULL_SQL = f"""{LAYER_CTES}
SELECT date_key, count(*) AS expected_orders, count(*) AS stored_orders,
    0::BIGINT AS differing_orders
FROM fact GROUP BY date_key"""


def history_increment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill six months, incrementally load the last days' files, and return the daily summary.

    The second run reads only target rows near the incoming keys and rewrites only the affected
    date partitions, so its cost scales with the batch size rather than the full history.
    """
    history_by_feed = {
        feed: read_table(spark, sf_dir, f"history_{feed.name}") for feed in FEEDS
    }
    warehouse = create_scratch_warehouse(spark)
    for run_batches in zip(
        *(split_by_run(df, [LAST_ORDER_DAY]) for df in history_by_feed.values())
    ):
        load_to_gold(warehouse, dict(zip(history_by_feed, run_batches)))
    return warehouse.table(gold.DAILY_SUMMARY)


HISTORY_INCREMENT_SQL = (
    LAYER_CTES.replace("landing_", "history_") + DAILY_SUMMARY_SELECT
)


def outlier_flag_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load two order batches, repair the first's outlier flags, and return the fact table flags."""
    warehouse = create_scratch_warehouse(spark)
    for batch in split_by_run(read_order_rows(spark, sf_dir), [FIRST_RUN_CUTOFF]):
        load_to_gold(warehouse, {ORDERS: batch})
    loads.repair_flags(warehouse)
    fact_orders = warehouse.table(gold.FACT_ORDERS)
    return fact_orders.select(
        "order_id", "date_key", *OUTLIER_FLAGS, *OUTLIER_FLAGS.values()
    )


OUTLIER_FLAG_REPAIR_WITHOUT_FLAGS_SQL = f"""{LAYER_CTES}
SELECT order_id, date_key, distance_km, delivery_time_min FROM current_orders"""


def withdraw_order_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll back files that were overwritten after ingestion and return the affected orders."""
    warehouse = create_scratch_warehouse(spark)
    loads.increment(
        RecordedZone({ORDERS: read_order_rows(spark, sf_dir)}), warehouse, [ORDERS]
    )
    before = warehouse.current()
    landing_files, ledger = (
        read_table(spark, sf_dir, table_name)
        for table_name in ("landing_files", "processed_files")
    )
    overwritten_files = quality.file_status(landing_files, ledger).filter(
        "status = 'overwritten'"
    )
    withdrawal.withdraw_files(warehouse, overwritten_files)
    return releases.reverted_orders(before, warehouse.current())


WITHDRAW_ORDER_FILES_SQL = f"""{LAYER_CTES}, overwritten AS (
    SELECT file_path FROM landing_files JOIN processed_files USING (file_path)
    WHERE modified_at > processed_at
), successors AS (
    FROM order_rows WHERE source_file NOT IN (FROM overwritten) {last_row_sql("order_id")}
)
SELECT order_id, lost.source_file AS withdrawn_file,
    if(successors.line_no IS NULL, 'removed', 'reverted') AS outcome,
    lost.date_key AS date_key_before, successors.source_file, successors.line_no,
    successors.date_key, successors.delivery_time_min
FROM current_orders lost LEFT JOIN successors USING (order_id)
WHERE lost.source_file IN (FROM overwritten)"""


def _outside_run_fences_sql(measure: str) -> str:
    when_clauses = (
        f"WHEN {run_no} THEN {outside_fences_sql(measure, f'run_no <= {run_no}')}"
        for run_no in range(1, RUN_COUNT + 1)
    )
    return f"CASE run_no {' '.join(when_clauses)} END"


def run_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-run metrics: rows ingested, orders upserted, table row count and outlier rate."""
    return history.run_history(
        with_run_no(read_order_rows(spark, sf_dir), RUN_CUTOFFS), RUN_COUNT
    )


RUN_HISTORY_SQL = f"""{LAYER_CTES}, offers AS (
    SELECT run_no, run_no = min(run_no) OVER (PARTITION BY order_id) AS is_new,
        coalesce({" OR ".join(map(_outside_run_fences_sql, OUTLIER_FLAGS))}, false) AS is_flagged
    FROM (FROM order_rows {last_row_sql("order_id", "run_no")})
)
SELECT run AS run_no,
    (SELECT count(DISTINCT source_file) FROM order_rows WHERE run_no = run) AS new_files,
    (SELECT count(*) FROM order_rows WHERE run_no = run) AS new_rows,
    (SELECT count(*) FROM order_rows WHERE run_no = run AND order_id IS NULL) AS rejected_rows,
    (SELECT count(*) FROM offers WHERE run_no = run AND is_new) AS inserted_orders,
    (SELECT count(*) FROM offers WHERE run_no = run AND NOT is_new) AS updated_orders,
    (SELECT count(DISTINCT order_id) FROM order_rows WHERE run_no <= run) AS silver_rows,
    (SELECT avg(is_flagged::INT) FROM offers WHERE run_no = run) AS outlier_rate
FROM (VALUES (1), (2), (3)) runs(run)"""


def stale_outlier_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored outlier flags that are stale because the IQR bounds have drifted."""
    order_rows = with_run_no(read_order_rows(spark, sf_dir), RUN_CUTOFFS)
    return history.stale_outlier_flags(order_rows, RUN_COUNT)


STALE_OUTLIER_FLAGS_SQL = LAYER_CTES + " UNION ALL ".join(f"""
    FROM (
        SELECT order_id, '{measure}' AS column_name, run_no, {measure} AS measure_value,
            {_outside_run_fences_sql(measure)} AS stored_flag,
            {outside_fences_sql(measure)} AS current_flag
        FROM current_orders)
    WHERE stored_flag != current_flag""" for measure in OUTLIER_FLAGS)


def order_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of silver orders, with validity ranges in run numbers."""
    versions = history.order_versions(
        with_run_no(read_order_rows(spark, sf_dir), RUN_CUTOFFS)
    )
    validity_columns = ["version_no", "from_run", "until_run"]
    return versions.select(
        "order_id", *validity_columns, "restaurant_id", "order_ts", "delivery_time_min"
    )


ORDER_VERSION_HISTORY_SQL = f"""{LAYER_CTES}, states AS (
    SELECT *, ({", ".join(ORDER_FIELDS)}) AS content
    FROM order_rows {last_row_sql("order_id", "run_no")}
), changes AS (
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY run_no)
)
SELECT order_id, row_number() OVER runs::INT AS version_no, run_no AS from_run,
    lead(run_no) OVER runs AS until_run, restaurant_id, order_ts, delivery_time_min
FROM changes WINDOW runs AS (PARTITION BY order_id ORDER BY run_no)"""


def _upsert_run(warehouse: Warehouse, rows: DataFrame, keep_newer: bool = True) -> None:
    """Upsert a batch into silver as a new run, skipping outlier flags, normalisation and gold."""
    with (
        warehouse.next_release(new_run=True) as draft,
        cache_upsert_source(draft, ORDERS, silver.current_orders(rows)) as source,
    ):
        run_concurrently(
            draft.spark,
            partial(upsert, draft, ORDERS, source, keep_newer=keep_newer),
            partial(silver.set_aside, draft, ORDERS, rows),
        )
