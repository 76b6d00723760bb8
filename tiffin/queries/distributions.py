"""Queries that profile the distributions of the order measures."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.queries.common import read_order_rows
from tiffin.reports import distributions
from tiffin.schemas import MEASURES


def numeric_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the min, max, mean, exact quartiles and outlier counts for the four measures."""
    return distributions.numeric_profile(read_order_rows(spark, sf_dir))


NUMERIC_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{measure}' AS column_name, count(x) AS value_count, min(x) AS min_value,
        max(x) AS max_value, avg(x) AS mean_value, min(low) AS q1, min(high) AS q3,
        count(*) FILTER (x < low - 1.5 * (high - low)) AS low_outliers,
        count(*) FILTER (x > high + 1.5 * (high - low)) AS high_outliers
    FROM (
        SELECT {measure} AS x, quantile_disc({measure}, 0.25) OVER () AS low,
            quantile_disc({measure}, 0.75) OVER () AS high
        FROM landing_orders)""" for measure in MEASURES)


def iqr_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate quartiles and IQR bounds for distance and delivery time."""
    return distributions.iqr_bounds(read_order_rows(spark, sf_dir))


def running_iqr_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cumulative approximate IQR bounds by landing date to track drift as bronze grows."""
    return distributions.running_iqr_bounds(read_order_rows(spark, sf_dir))


def iterated_outlier_fences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Iteratively recompute IQR bounds on the inliers so extremes cannot mask milder outliers."""
    return distributions.iterated_fences(read_order_rows(spark, sf_dir))
