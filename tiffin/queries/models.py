"""Queries that fit models on silver data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.models import delivery_time, segments, sentiment
from tiffin.plans.linking import DEFAULT_SEED
from tiffin.queries.common import (
    SECOND_RUN_CUTOFF,
    read_current_orders,
    read_current_reviews,
)
from tiffin.sources.replay import landed_before

LAST_WEEK = date(2024, 3, 4)


def delivery_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster orders into five segments of similar deliveries."""
    return segments.delivery_segments(read_current_orders(spark, sf_dir), DEFAULT_SEED)


def delivery_time_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how distance, weather, traffic and vehicle each affect delivery time, in minutes."""
    return delivery_time.delivery_time_effects(read_current_orders(spark, sf_dir))


def delivery_time_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict delivery times for the last week's orders and for orders missing a date or time."""
    return delivery_time.predict_delivery_time(
        read_current_orders(spark, sf_dir), train_before=LAST_WEEK
    )


def review_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict sentiment for the last run's reviews and for reviews without a valid label."""
    return sentiment.predict_sentiment(
        read_current_reviews(spark, sf_dir), may_train=landed_before(SECOND_RUN_CUTOFF)
    )
