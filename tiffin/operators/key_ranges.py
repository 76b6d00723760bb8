"""Range predicates that summarise a large set of ids for Parquet data skipping."""

import heapq
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, width_bucket

MAX_RANGES = 32

_BUCKET_COUNT = 4096


def build_key_range_filter(
    df: DataFrame, key: str, most_ranges: int = MAX_RANGES
) -> Column:
    """Build a range predicate on the integer column ``key`` that matches every id in ``df``.

    Sequential ids leave wide gaps between a batch's new ids and its few older ones, and the
    predicate excludes the widest gaps. For scattered ids it prunes nothing but is still correct.
    At most ``_BUCKET_COUNT`` + 1 min/max pairs are collected to the driver.
    """
    ids = df.select(key).dropna()
    min_id, max_id = (ids.agg(agg_fn(key)).scalar() for agg_fn in (F.min, F.max))
    bucket_ranges = sorted(
        ids.withColumn("_slot", width_bucket(key, min_id, max_id, _BUCKET_COUNT))
        .groupBy("_slot")
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .drop("_slot")
        .collect()
    )
    if not bucket_ranges:
        return lit(False)

    gaps = (
        (previous.last, current.first) for previous, current in pairwise(bucket_ranges)
    )
    widest_gaps = sorted(
        heapq.nlargest(most_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [bucket_ranges[0].first, *(gap_end for _, gap_end in widest_gaps)]
    ends = [*(gap_start for gap_start, _ in widest_gaps), bucket_ranges[-1].last]
    return expr(
        " OR ".join(
            f"{key} BETWEEN {start} AND {end}" for start, end in zip(starts, ends)
        )
    )
