"""Tables updated incrementally from streams of landed rows.

Corrections can arrive arbitrarily late, so no watermark could safely evict an order from a state
store. The silver tables serve as the state instead: they are queryable, and each micro-batch
rewrites only the day partitions it affects. Each job writes to its own warehouse.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from tiffin.execution import run_concurrently
from tiffin.functions.metrics import (
    partial_mean_aggregates,
    rollup_mean,
    rollup_total_orders,
    total_orders,
)
from tiffin.operators.versions import latest_with_count
from tiffin.plans import gold, silver
from tiffin.plans.upserts import cache_upsert_source, replace_days, upsert
from tiffin.schemas import LINEAGE, ORDERS
from tiffin.sources.warehouse import DayPartitions, Draft, Warehouse, repartition_by_day
from tiffin.streaming import sinks

REVIEWED_ORDERS = "reviewed_orders"
CUISINE_COUNTERS = "cuisine_counters"

_DAILY_CUISINE_COUNTERS = "daily_cuisine_counters"


def maintain_current_orders(
    order_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each order into silver, with a running ``rows_seen`` count."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        updates_df = silver.standardize_orders(
            latest_with_count(batch, "order_id", "rows_seen")
        )
        with cache_upsert_source(draft, ORDERS, updates_df):
            upsert(draft, ORDERS, updates_df, add_up=["rows_seen"])

    landed_df = order_stream.select(*ORDERS.fields, *LINEAGE)
    return sinks.start(
        sinks.writer(landed_df, warehouse, ORDERS.silver, trigger_interval),
        warehouse,
        process_batch,
    )


def maintain_reviewed_orders(
    order_stream: DataFrame,
    review_stream: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a join of each order to its highest-ID review, regardless of which arrives first."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        order_days, review_days = run_concurrently(
            draft.spark,
            partial(_upsert_orders, draft, batch.filter("is_order")),
            partial(silver.load_reviews, draft, batch.filter("NOT is_order")),
        )
        affected_days = order_days | review_days
        orders_df = draft.table(ORDERS.silver, affected_days)
        joined_df = _join_orders_to_reviews(
            orders_df, silver.read_reviews_pruned_by_keys(draft, orders_df, "order_id")
        )
        draft.overwrite_days(
            REVIEWED_ORDERS,
            repartition_by_day(joined_df, "date_key"),
            "date_key",
            affected_days,
        )

    combined_df = order_stream.withColumn("is_order", lit(True)).unionByName(
        review_stream.withColumn("is_order", lit(False)), allowMissingColumns=True
    )
    return sinks.start(
        sinks.writer(combined_df, warehouse, REVIEWED_ORDERS, trigger_interval),
        warehouse,
        process_batch,
    )


def maintain_cuisine_counters(
    order_stream: DataFrame,
    restaurants_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the order count and mean delivery time per cuisine.

    Each micro-batch recomputes the days it affects. Subtracting replaced values from running sums
    would be as cheap, but a single huge invalid value would leave a permanent rounding error.
    """
    measure = "delivery_time_min"
    cuisines_df = gold.restaurant_lookup(restaurants_df, "cuisine")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        affected_days = _upsert_orders(draft, batch)
        orders_df = gold.with_restaurant(
            draft.table(ORDERS.silver, affected_days), cuisines_df
        )
        daily_df = orders_df.groupBy("date_key", "cuisine").agg(
            total_orders(), *partial_mean_aggregates(measure)
        )
        replace_days(draft, _DAILY_CUISINE_COUNTERS, daily_df, affected_days)
        rollup_exprs = rollup_total_orders(), rollup_mean(measure).alias(
            f"avg_{measure}"
        )
        counters_df = (
            draft.table(_DAILY_CUISINE_COUNTERS).groupBy("cuisine").agg(*rollup_exprs)
        )
        draft.overwrite(CUISINE_COUNTERS, counters_df)

    return sinks.start(
        sinks.writer(order_stream, warehouse, CUISINE_COUNTERS, trigger_interval),
        warehouse,
        process_batch,
    )


def _upsert_orders(draft: Draft, batch: DataFrame) -> DayPartitions:
    """Upsert orders with only the columns needed for the review join and cuisine counters."""
    columns = ["order_id", "date_key", "restaurant_id", "delivery_time_min", *LINEAGE]
    with cache_upsert_source(
        draft, ORDERS, silver.current_orders(batch).select(columns)
    ) as updates_df:
        return upsert(draft, ORDERS, updates_df)


def _join_orders_to_reviews(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    deduplicated_reviews_df = reviews_df.groupBy("order_id").agg(
        F.max("review_id").alias("review_id"),
        max_by("liked", "review_id").alias("liked"),
        max_by("landed_at", "review_id").alias("review_landed_at"),
    )
    review_first = (col("review_landed_at") < col("landed_at")).alias("review_first")
    columns = ["order_id", "review_id", "restaurant_id", "delivery_time_min", "liked"]
    return orders_df.join(deduplicated_reviews_df, "order_id").select(
        *columns, review_first, "date_key"
    )
