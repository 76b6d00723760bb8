"""Delivery segmentation using k-means on the normalised measures.

MLlib's k-means initialises per partition, so its result depends on the input partitioning, and it
may leave clusters empty. Here, initialisation depends only on the data and the seed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    struct,
    try_divide,
)

from tiffin.execution import pinned
from tiffin.functions.draws import random_key, random_share
from tiffin.operators.scaling import normalise
from tiffin.schemas import MEASURES, NORMALISED_MEASURES

Centroids = list[list[float]]

SEGMENT_COUNT = 5

# Stop iterating once at most this fraction of the orders would change segment.
CONVERGENCE_TOLERANCE = 0.01


def delivery_segments(
    orders: DataFrame, seed: int, segment_count: int = SEGMENT_COUNT
) -> DataFrame:
    """Assign a 1-based ``segment`` to each order that has all four measures.

    Each iteration takes one pass over these orders with partial aggregation, as does sampling each
    initial centroid.
    """
    complete_orders = normalise(pinned(orders.select("order_id", *MEASURES))).dropna(
        subset=MEASURES
    )
    points = complete_orders.select("order_id", *NORMALISED_MEASURES)
    centroids = _init_centroids(points, segment_count, seed)
    if not centroids:
        return points.withColumn("segment", lit(1))
    return points.withColumn(
        "segment", _nearest_centroid(_fit_centroids(points, centroids, segment_count))
    )


def _fit_centroids(
    points: DataFrame, centroids: Centroids, segment_count: int
) -> Centroids:
    """Run Lloyd's algorithm until the fraction of reassigned points is within tolerance.

    ``centroids`` are always the means of the segments defined by the ``previous`` centroids, so the
    pass that computes the next means also checks whether the previous ones had converged.
    """
    previous = None
    while True:
        means, reassigned_fraction = _update_centroids(points, centroids, previous)
        new_centroid = (
            _farthest_point(points, means) if len(means) < segment_count else None
        )
        if new_centroid:
            previous, centroids = None, [*means, new_centroid]
        elif (
            previous
            and len(previous) == len(means)
            and reassigned_fraction <= CONVERGENCE_TOLERANCE
        ):
            return previous
        else:
            previous, centroids = centroids, means


def _update_centroids(
    points: DataFrame, centroids: Centroids, previous: Centroids | None
) -> tuple[Centroids, float]:
    """Return the means of the non-empty segments and the fraction of points reassigned."""
    segment = col("segment")
    is_reassigned = segment != _nearest_centroid(previous) if previous else lit(True)
    groups = (
        points.withColumn("segment", _nearest_centroid(centroids))
        .groupBy(segment)
        .agg(
            F.count("*").alias("size"),
            count_if(is_reassigned).alias("moved"),
            array(*map(_stable_mean, NORMALISED_MEASURES)).alias("mean"),
        )
        .collect()
    )
    reassigned_fraction = sum(group.moved for group in groups) / sum(
        group.size for group in groups
    )
    return [group.mean for group in sorted(groups)], reassigned_fraction


def _stable_mean(column: str) -> Column:
    """Return the mean, rounded so that summation order cannot affect a centroid, and clamped to
    the column's range so that the mean of identical points is exact.
    """
    return least(greatest(F.round(avg(column), 12), F.min(column)), F.max(column))


def _farthest_point(points: DataFrame, centroids: Centroids) -> list[float] | None:
    """Return the farthest point to reseed an empty segment, or None if all points are centroids."""
    squared_distance = _min_squared_distance(centroids).alias("gap")
    farthest = points.agg(
        F.max(struct(squared_distance, *NORMALISED_MEASURES))
    ).first()[0]
    return list(farthest[1:]) if farthest.gap > 0 else None


def _min_squared_distance(centroids: Centroids) -> Column:
    return array_min(array(*map(_squared_distance, centroids)))


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = array(*map(_squared_distance, centroids))
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distance(centre: Sequence[float]) -> Column:
    deltas = (
        f"({name} - double('{value}'))"
        for name, value in zip(NORMALISED_MEASURES, centre)
    )
    return expr(" + ".join(f"{delta} * {delta}" for delta in deltas))


def _init_centroids(points: DataFrame, count: int, seed: int) -> Centroids:
    """Choose initial centroids from all points with k-means++ (Arthur and Vassilvitskii, 2007).

    For weighted sampling, each point gets an exponentially distributed key whose rate is its squared
    distance to the nearest centroid so far, and the point with the smallest key is selected.
    """
    centroids = []
    while len(centroids) < count:
        uniform = random_share(
            random_key(seed, f"centre {len(centroids)}", ["order_id"])
        )
        sampling_key = try_divide(
            -log(uniform), _min_squared_distance(centroids) if centroids else lit(1)
        )
        sampled_point = points.agg(
            min_by(array(*NORMALISED_MEASURES), sampling_key)
        ).first()[0]
        if sampled_point is None:
            break
        centroids.append(sampled_point)
    return centroids
