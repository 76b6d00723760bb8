"""Business reports on the star schema: demand, delivery speed and satisfaction.

As in :mod:`tiffin.reports.panels`, orders are pre-aggregated by restaurant before the join to the
restaurant dimension wherever the measure allows it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    least,
    lit,
    percentile_approx,
    regexp_extract_all,
    sequence,
    stddev,
    try_divide,
    when,
)

from tiffin.execution import pinned
from tiffin.functions.metrics import (
    avg_measure,
    partial_mean_aggregates,
    rollup_mean,
    rollup_total_orders,
    pct_liked,
    total_orders,
)
from tiffin.functions.times import is_weekend
from tiffin.operators.quantiles import SKETCH_ACCURACY
from tiffin.plans.gold import dim_date
from tiffin.reports.panels import orders_per_restaurant

BAND_MINUTES = 10
RATING_BAND = 0.5
DELIVERY_PERCENTILES = {"median_min": 0.5, "p90_min": 0.9, "p95_min": 0.95}

_DELIVERY_TIME = "delivery_time_min"
_DECILES = 10

# 2^14 HyperLogLog registers give a standard error below 1%.
_DISTINCT_SKETCH_BITS = 14


def weather_traffic_matrix(orders_df: DataFrame) -> DataFrame:
    """Summarise delivery time by weather and traffic level, with the ratio to the overall mean."""
    stats_df = orders_df.groupBy("weather", "traffic_level").agg(
        total_orders(),
        avg_measure(_DELIVERY_TIME),
        stddev(_DELIVERY_TIME).alias(f"stddev_{_DELIVERY_TIME}"),
        *partial_mean_aggregates(_DELIVERY_TIME),
    )
    ratio = try_divide(
        f"avg_{_DELIVERY_TIME}", stats_df.agg(rollup_mean(_DELIVERY_TIME)).scalar()
    )
    return stats_df.withColumn("ratio_to_overall", ratio).drop(
        f"{_DELIVERY_TIME}_sum", f"{_DELIVERY_TIME}_count"
    )


def fleet_by_city(orders_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Return order share, mean time and distance, and minutes per km by city and vehicle type."""
    is_valid_trip = (col(_DELIVERY_TIME) > 0) & (col("distance_km") > 0)
    per_restaurant_df = orders_df.groupBy("restaurant_id", "vehicle_type").agg(
        total_orders(),
        *partial_mean_aggregates(_DELIVERY_TIME, "distance_km"),
        F.sum(when(is_valid_trip, col(_DELIVERY_TIME))).alias("trip_minutes"),
        F.sum(when(is_valid_trip, col("distance_km"))).alias("trip_km"),
    )
    fleet_df = (
        per_restaurant_df.join(restaurants_df, "restaurant_id", "left")
        .groupBy("city", "vehicle_type")
        .agg(
            rollup_total_orders(),
            rollup_mean(_DELIVERY_TIME).alias(f"avg_{_DELIVERY_TIME}"),
            rollup_mean("distance_km").alias("avg_distance_km"),
            (F.sum("trip_minutes") / F.sum("trip_km")).alias("minutes_per_km"),
        )
    )
    share_pct = (
        col("total_orders")
        * 100
        / F.sum("total_orders").over(Window.partitionBy("city"))
    )
    return fleet_df.select(
        *fleet_df.columns[:3], share_pct.alias("city_share_pct"), *fleet_df.columns[3:]
    )


def city_cuisine_totals(fact_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Roll up order metrics to each ``grain``: 'all', 'city' and 'city_cuisine'."""
    per_restaurant_df = fact_df.groupBy("restaurant_id").agg(
        total_orders(), *partial_mean_aggregates(_DELIVERY_TIME, "liked")
    )
    enriched_df = per_restaurant_df.join(restaurants_df, "restaurant_id", "left")
    # A rollup of empty input has no grand total, so add a placeholder row with zero orders.
    placeholder_df = fact_df.sparkSession.range(0, 1, numPartitions=1).toDF(
        "total_orders"
    )
    grain = (
        when(grouping("city") == 1, "all")
        .when(grouping("cuisine") == 1, "city")
        .otherwise("city_cuisine")
    )
    metrics = {
        "total_orders": F.sum("total_orders"),
        "restaurants": count("restaurant_id"),
        f"avg_{_DELIVERY_TIME}": rollup_mean(_DELIVERY_TIME),
        "pct_liked": rollup_mean("liked") * 100,
    }
    return (
        enriched_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("city", "cuisine")
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("grain", "city", "cuisine", *metrics)
        .filter((col("total_orders") > 0) | (col("grain") == "all"))
    )


def weekday_demand(orders_df: DataFrame) -> DataFrame:
    """Return order count, orders per day and mean delivery time by weekday and time of day."""
    grouped_orders = orders_df.groupBy("date_key", "time_of_day")
    daily_df = pinned(
        grouped_orders.agg(total_orders(), *partial_mean_aggregates(_DELIVERY_TIME))
    )
    weekday_date_count = count("*").over(Window.partitionBy("day_name"))
    return (
        daily_df.join(
            dim_date(daily_df).withColumn("dates", weekday_date_count), "date_key"
        )
        .groupBy("day_name", "time_of_day", "is_weekend")
        .agg(
            rollup_total_orders(),
            (F.sum("total_orders") / F.max("dates")).alias("orders_per_day"),
            rollup_mean(_DELIVERY_TIME).alias(f"avg_{_DELIVERY_TIME}"),
        )
    )


def hourly_demand(orders_df: DataFrame) -> DataFrame:
    """Return order count, mean prep time and mean delivery time by weekend flag and hour.

    Orders without a valid timestamp form one row with both grouping keys null.
    """
    order_ts = col("order_ts")
    group_cols = is_weekend(order_ts).alias("is_weekend"), hour(order_ts).alias(
        "order_hour"
    )
    return orders_df.groupBy(*group_cols).agg(
        total_orders(), avg_measure("prep_time_min"), avg_measure(_DELIVERY_TIME)
    )


def liked_by_rating(fact_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Return the percentage of liked orders per half-star bucket of catalogue rating.

    The bucket is null for unlisted or unrated restaurants. A rating of 0 means unrated.
    """
    rating = col("aggregate_rating")
    bucket_start = when(rating > 0, rating - rating % RATING_BAND).alias("rating_from")
    return (
        fact_df.groupBy("restaurant_id")
        .agg(total_orders(), *partial_mean_aggregates("liked"))
        .join(restaurants_df, "restaurant_id", "left")
        .groupBy(bucket_start)
        .agg(
            count("restaurant_id").alias("restaurants"),
            rollup_total_orders(),
            F.sum("liked_count").alias("labelled_orders"),
            (rollup_mean("liked") * 100).alias("pct_liked"),
        )
    )


def restaurant_scorecard(fact_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Return each listed restaurant's rating, order counts, mean times and percentage liked."""
    metrics_df = fact_df.groupBy("restaurant_id").agg(
        total_orders(),
        count("liked").alias("labelled_orders"),
        avg_measure("prep_time_min"),
        avg_measure(_DELIVERY_TIME),
        pct_liked(),
    )
    return (
        restaurants_df.select("restaurant_id", "name", "aggregate_rating")
        .join(metrics_df, "restaurant_id", "left")
        .fillna(0, ["total_orders", "labelled_orders"])
    )


def liked_by_delivery_time(fact_df: DataFrame) -> DataFrame:
    """Return the percentage of liked orders per delivery time bucket."""
    # Avoid floor(): it returns a 64-bit integer, which the largest dirty values overflow.
    minutes = col(_DELIVERY_TIME)
    remainder = minutes % BAND_MINUTES
    bucket_start = minutes - remainder - when(remainder < 0, BAND_MINUTES).otherwise(0)
    return fact_df.groupBy(bucket_start.alias("band_start_min")).agg(
        total_orders(), count("liked").alias("labelled_orders"), pct_liked()
    )


def order_concentration(orders_df: DataFrame) -> DataFrame:
    """Return the share of orders per restaurant decile, ranked by descending order count.

    Tied restaurants are interchangeable here, so only the distinct order counts are ranked.
    N orders give at most sqrt(2N) distinct counts: about a million for a trillion orders.
    """
    ranked_counts_df = (
        orders_per_restaurant(orders_df.filter(col("restaurant_id").isNotNull()))
        .groupBy(col("total_orders").alias("orders_each"))
        .agg(count("*").alias("tied"))
        .withColumn(
            "last_rank", F.sum("tied").over(Window.orderBy(desc("orders_each")))
        )
        .withColumn("ranked", F.sum("tied").over(Window.partitionBy()))
    )
    decile = col("decile")
    lower_rank, upper_rank = (
        ceil(boundary * col("ranked") / _DECILES) for boundary in (decile - 1, decile)
    )
    overlap = least("last_rank", upper_rank) - greatest(
        col("last_rank") - col("tied"), lower_rank
    )
    deciles_df = (
        ranked_counts_df.withColumn("decile", explode(sequence(lit(1), lit(_DECILES))))
        .filter(overlap > 0)
        .groupBy("decile")
        .agg(
            F.sum(overlap).alias("restaurants"),
            F.sum(overlap * col("orders_each")).alias("total_orders"),
        )
    )
    grand_total = F.sum("total_orders").over(Window.partitionBy())
    running_total = F.sum("total_orders").over(Window.orderBy("decile"))
    return deciles_df.withColumns(
        {
            "share_pct": col("total_orders") * 100 / grand_total,
            "cumulative_share_pct": running_total * 100 / grand_total,
        }
    )


def approx_linked_restaurants(orders_df: DataFrame) -> DataFrame:
    """Estimate distinct restaurants per day, and overall by merging the daily HLL sketches."""
    sketch = hll_sketch_agg("restaurant_id", _DISTINCT_SKETCH_BITS)
    daily_df = orders_df.groupBy("date_key").agg(total_orders(), sketch.alias("sketch"))
    overall_df = daily_df.agg(
        coalesce(F.sum("total_orders"), lit(0)).alias("total_orders"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_restaurants")
    return (
        daily_df.withColumn("grain", lit("day"))
        .unionByName(
            overall_df.withColumn("grain", lit("all")), allowMissingColumns=True
        )
        .select("grain", "date_key", "total_orders", estimate)
    )


def approx_delivery_percentiles(fact_df: DataFrame) -> DataFrame:
    """Estimate delivery time percentiles per ``city`` from sketches merged across tasks."""
    percentiles = percentile_approx(
        _DELIVERY_TIME, list(DELIVERY_PERCENTILES.values()), SKETCH_ACCURACY
    )
    percentile_cols = (
        col("points")[i].alias(name) for i, name in enumerate(DELIVERY_PERCENTILES)
    )
    return (
        fact_df.filter(col(_DELIVERY_TIME).isNotNull())
        .groupBy("city")
        .agg(count("*").alias("timed_orders"), percentiles.alias("points"))
        .select("city", "timed_orders", *percentile_cols)
    )


def words_by_verdict(reviews_df: DataFrame) -> DataFrame:
    """Count the silver reviews containing each word (a sequence of letters), by review label."""
    words = array_distinct(regexp_extract_all("review_text_clean", lit(r"\p{L}++"), 0))
    liked = col("liked")
    return (
        reviews_df.select(liked, explode(words).alias("word"))
        .groupBy("word")
        .agg(
            count_if(liked == 1).alias("liked_reviews"),
            count_if(liked == 0).alias("disliked_reviews"),
            count_if(liked.isNull()).alias("unlabelled_reviews"),
            pct_liked(),
        )
    )
