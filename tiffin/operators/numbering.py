"""Row numbering, ranking and sampling without a single-partition sort."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftleft,
    spark_partition_id,
)

from tiffin.execution import pinned
from tiffin.functions.draws import random_key

RANGE_ID = "_range"

_COPIES_PER_TASK = 100_000


def add_row_numbers(
    df: DataFrame, order_by: Iterable[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1. Only exact duplicates may tie on ``order_by``."""
    # Using the input partition ID as the last sort key lets a large duplicate group span ranges.
    sort_keys = [*order_by, "_input"]
    sorted_df = range_partition_and_sort(
        df.withColumn("_input", spark_partition_id()), sort_keys
    )
    sorted_df = pinned(sorted_df.withColumn("_id", monotonically_increasing_id()))
    range_sizes = dict(sorted_df.groupBy(RANGE_ID).count().collect())
    # The generated ID has the row index in its lower 33 bits and the partition ID above them.
    row_index = col("_id") - shiftleft(col(RANGE_ID).cast("bigint"), 33)
    return sorted_df.select(
        *df.columns,
        (lookup_by_range(compute_range_offsets(range_sizes)) + row_index + 1).alias(
            output_col
        ),
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort rows globally and add each row's range partition ID as ``RANGE_ID``.

    Spark samples the range boundaries, so pin the result before using it more than once.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(RANGE_ID, spark_partition_id())


def compute_range_offsets(range_sizes: Mapping[int, int]) -> list[int]:
    """Return each range's starting offset, up to the highest range ID in ``range_sizes``."""
    preceding_sizes = (
        range_sizes.get(range_id, 0) for range_id in range(max(range_sizes, default=0))
    )
    return list(accumulate(preceding_sizes, initial=0))


def lookup_by_range(values: Iterable[int]) -> Column:
    """Return the element of ``values`` indexed by the row's ``RANGE_ID``."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})[{RANGE_ID}]")


def number_duplicates(
    df: DataFrame, output_col: str, per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Number identical rows from 1, making every row of a table without a key unique.

    Duplicates are counted before the shuffle, then exploded in blocks distributed across tasks.
    """
    block_starts = explode(sequence(lit(1), col("_copies"), lit(per_task)))
    block_end = least(col("_start") + per_task - 1, col("_copies"))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_start", block_starts)
        .repartition(*df.columns, "_start")
        .select(*df.columns, explode(sequence("_start", block_end)).alias(output_col))
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[str | Column], n: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(output_col), "*"
    )


def draw_sample(
    df: DataFrame, id_cols: Sequence[str], n: int, seed: int, output_col: str
) -> DataFrame:
    """Return a uniform random sample of exactly ``n`` rows (all if fewer), numbered from 1."""
    keyed_df = df.withColumn("_draw", random_key(seed, "sample", id_cols))
    return rank_top_n(keyed_df, ["_draw", *id_cols], n, output_col).drop("_draw")
