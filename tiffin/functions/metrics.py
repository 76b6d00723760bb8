"""Aggregations shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide


def total_orders() -> Column:
    """Count orders, assuming one row per order."""
    return count("*").alias("total_orders")


def avg_measure(measure: str) -> Column:
    """Return the mean of the non-null values, aliased as ``avg_<measure>``."""
    return avg(measure).alias(f"avg_{measure}")


def pct_liked() -> Column:
    """Return the percentage of liked orders among those with a non-null ``liked``."""
    return avg(col("liked") * 100).alias("pct_liked")


def round_to_one_decimal(mean: Column) -> Column:
    """Round half up to one decimal place.

    The inner rounding removes floating-point summation error. Without it, a mean that lies exactly
    on a rounding boundary could round either way depending on row order.
    """
    return F.round(F.round(mean, 10), 1)


def count_per_day(df: DataFrame, alias: str) -> DataFrame:
    """Count rows per non-null ``date_key``.

    Filters on the count because a filter on the key would be pushed down and parse every timestamp
    a second time.
    """
    return (
        df.groupBy("date_key")
        .agg(count("date_key").alias(alias))
        .filter(col(alias) > 0)
    )


def partial_mean_aggregates(*measures: str) -> list[Column]:
    """Return each measure's sum and count, for :func:`rollup_mean` to use at a coarser grain."""
    sums = [F.sum(measure).alias(f"{measure}_sum") for measure in measures]
    return sums + [count(measure).alias(f"{measure}_count") for measure in measures]


def rollup_total_orders() -> Column:
    """Sum the per-group counts from :func:`total_orders`."""
    return F.sum("total_orders").alias("total_orders")


def rollup_mean(measure: str) -> Column:
    """Combine :func:`partial_mean_aggregates` into a mean, or null if there are no values."""
    return try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def share_pct(counts_df: DataFrame, count_col: str) -> Column:
    """Return each group's percentage of the total count.

    The total is a scalar subquery that reuses the shuffles of ``counts_df``; a window would move
    all groups into a single partition.
    """
    return col(count_col) * 100 / counts_df.agg(F.sum(count_col)).scalar()
