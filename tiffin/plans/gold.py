"""Gold layer: an orders fact table, restaurant and date dimensions, and a daily summary."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, max_by, month

from tiffin.execution import run_concurrently, create_literal_df
from tiffin.functions.metrics import (
    count_per_day,
    round_to_one_decimal,
    pct_liked,
    total_orders,
)
from tiffin.functions.times import day_name, is_weekend, date_from_key
from tiffin.operators.joins import Lookup, salted_join
from tiffin.operators.sieves import should_prefilter
from tiffin.plans import silver
from tiffin.plans.upserts import replace_days
from tiffin.schemas import ORDERS, RESTAURANT_FIELDS, RESTAURANTS, REVIEWS, Feed
from tiffin.sources.views import JoinedColumns
from tiffin.sources.warehouse import (
    UNDATED_WEEK,
    DayPartitions,
    Draft,
    repartition_by_day,
)

DIM_RESTAURANT = "gold_dim_restaurant"
DIM_DATE = "gold_dim_date"
FACT_ORDERS = "gold_fact_orders"
DAILY_SUMMARY = "gold_daily_summary"

# Joined to the fact table at read time, so a restaurant update does not rewrite any fact rows.
_RESTAURANT_COLUMNS = ["city", "cuisine"]


def dim_restaurant(restaurants: DataFrame) -> DataFrame:
    """Build the restaurant dimension from silver restaurants, dropping the lineage columns."""
    return restaurants.select(*RESTAURANT_FIELDS)


def dim_date(df: DataFrame) -> DataFrame:
    """Build the date dimension: one row per distinct ``date_key``, with calendar attributes."""
    day = date_from_key(col("date_key"))
    return count_per_day(df, "rows").select(
        day.alias("order_date"),
        "date_key",
        day_name(day).alias("day_name"),
        month(day).alias("month"),
        is_weekend(day).alias("is_weekend"),
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``liked`` from each order's highest review ID, so that no order is counted twice."""
    return reviews.groupBy("order_id").agg(max_by("liked", "review_id").alias("liked"))


def with_verdicts(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``liked`` from :func:`get_latest_verdicts`; null for orders without a review."""
    return orders.join(get_latest_verdicts(reviews), "order_id", "left")


def restaurant_lookup(restaurants: DataFrame, *attributes: str) -> Lookup:
    """Build a lookup of the given restaurant attributes for :func:`with_restaurant`."""
    return Lookup.measured(
        restaurants.select("restaurant_id", *attributes), "restaurant_id"
    )


def with_restaurant(orders: DataFrame, restaurants: Lookup) -> DataFrame:
    """Add restaurant attributes to each order; null if no restaurant matches."""
    return restaurants.join(orders, spread_by=["order_id"])


def fact_orders(
    orders: DataFrame, reviews: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build one fact row per silver order, with outlier flags, ``liked``, city and cuisine."""
    orders_with_liked = with_verdicts(
        orders.select(*silver.GOLD_ORDER_COLUMNS), reviews
    )
    enriched_orders = with_restaurant(
        orders_with_liked, restaurant_lookup(restaurants, *_RESTAURANT_COLUMNS)
    )
    return enriched_orders.select(*orders_with_liked.columns, *_RESTAURANT_COLUMNS)


def fact_orders_per_review(
    orders: DataFrame, reviews: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build one fact row per order-review pair. An order without reviews gets a single row."""
    linked_reviews = reviews.filter(col("order_id").isNotNull()).select(
        "order_id", "review_id", "liked"
    )
    review_counts = linked_reviews.groupBy("order_id").agg(
        count("*").alias("review_count")
    )
    orders_with_counts = orders.join(review_counts, "order_id", "left").fillna(
        {"review_count": 0}
    )
    enriched_orders = with_restaurant(
        orders_with_counts, restaurant_lookup(restaurants, *_RESTAURANT_COLUMNS)
    )
    joined_df = salted_join(
        linked_reviews,
        enriched_orders,
        "order_id",
        spread_by=["review_id"],
        how="right",
    )
    return joined_df.filter(col("review_id").isNotNull() | (col("review_count") == 0))


def daily_summary(fact_df: DataFrame) -> DataFrame:
    """Compute daily order count, mean delivery time, mean distance and % liked, including null dates."""
    return fact_df.groupBy("date_key").agg(
        total_orders(),
        *(
            round_to_one_decimal(avg(m)).alias(f"avg_{m}")
            for m in ("delivery_time_min", "distance_km")
        ),
        round_to_one_decimal(pct_liked()).alias("pct_liked"),
    )


def rebuild(draft: Draft) -> None:
    """Rebuild all four gold tables."""
    draft.forget(DIM_RESTAURANT, DIM_DATE, FACT_ORDERS, DAILY_SUMMARY)
    silver.pop_changed_days(draft)
    _apply_changes(draft, {ORDERS: draft.partitions(ORDERS.silver)})


def refresh(draft: Draft) -> None:
    """Refresh gold incrementally, rewriting only the day partitions that changed in silver."""
    _apply_changes(draft, silver.pop_changed_days(draft))


def _apply_changes(draft: Draft, changes: dict[Feed, DayPartitions]) -> None:
    days = changes.get(ORDERS, set()) | changes.get(REVIEWS, set())
    is_initial_load = ORDERS in changes and not draft.has(FACT_ORDERS)

    steps = []
    if days or is_initial_load:
        steps.append(partial(_refresh_days, draft, days))
    if RESTAURANTS in changes or is_initial_load:
        dimension_df = dim_restaurant(silver.read_silver_restaurants(draft))
        steps.append(partial(draft.overwrite, DIM_RESTAURANT, dimension_df))
    run_concurrently(draft.spark, *steps)


def _refresh_days(draft: Draft, days: DayPartitions) -> None:
    is_initial_load = not draft.has(FACT_ORDERS)
    previous_dates = _date_keys(draft.partitions(FACT_ORDERS))
    _refresh_fact(draft, days)
    fact_partitions = draft.partitions(FACT_ORDERS)
    changed_dates = _date_keys(days)

    affected_partitions = (
        day for day in fact_partitions if _date_keys({day}) <= changed_dates
    )
    summary_df = daily_summary(draft.own_columns(FACT_ORDERS, affected_partitions))
    steps = [partial(replace_days, draft, DAILY_SUMMARY, summary_df, changed_dates)]
    if (
        current_dates := _date_keys(fact_partitions)
    ) != previous_dates or is_initial_load:
        dates_df = create_literal_df(
            draft.spark,
            ({"date_key": key} for key in current_dates),
            {"date_key": "int"},
        )
        steps.append(partial(draft.overwrite, DIM_DATE, dim_date(dates_df)))
    run_concurrently(draft.spark, *steps)


def _refresh_fact(draft: Draft, days: DayPartitions) -> None:
    """Rebuild the given day partitions of the fact table from silver.

    If the ``liked`` lookup can be broadcast, no orders are shuffled. Otherwise, large inputs are
    prefiltered so that only orders with a possible match are shuffled.
    """
    orders = draft.table(ORDERS.silver, days).select(
        *silver.GOLD_ORDER_COLUMNS, UNDATED_WEEK
    )
    reviews = silver.read_reviews_pruned_by_keys(draft, orders, "order_id")
    # This predicate makes the Bloom filter and the join read the same rows and share one shuffle.
    verdicts = get_latest_verdicts(reviews).filter(
        "order_id IS NOT NULL AND liked IS NOT NULL"
    )
    liked_lookup = Lookup.measured(
        verdicts, "order_id", draft.most_rows(REVIEWS.silver)
    )
    if not liked_lookup.is_small:
        liked_lookup = Lookup.measured(liked_lookup.rows, "order_id", reviews.count())
    in_place = should_prefilter(draft.most_rows(ORDERS.silver)) and should_prefilter(
        orders.count()
    )
    if in_place or liked_lookup.is_small:
        fact_df = liked_lookup.attach(orders)
    else:
        fact_df = repartition_by_day(liked_lookup.join(orders), "date_key")
    draft.overwrite_days(FACT_ORDERS, fact_df, "date_key", days, in_place=in_place)
    joined_cols = JoinedColumns(
        table=DIM_RESTAURANT, key="restaurant_id", columns=_RESTAURANT_COLUMNS
    )
    draft.show_from(FACT_ORDERS, joined_cols)


def _date_keys(days: DayPartitions) -> DayPartitions:
    """Convert partitions to date keys, mapping the weekly partitions of undated orders to None."""
    return {day if day and day > 0 else None for day in days}
