"""Exact and approximate quantiles of columns too large for one task."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    nanvl,
    percentile,
    percentile_approx,
    struct,
    when,
)

from tiffin.execution import pinned
from tiffin.operators.numbering import (
    RANGE_ID,
    lookup_by_range,
    compute_range_offsets,
    range_partition_and_sort,
)

QUARTILES = (0.25, 0.75)

# Gives a rank error of 0.001, a tenth of the outlier rule's tolerance, while keeping sketches
# small enough to merge from hundreds of thousands of tasks.
SKETCH_ACCURACY = 1000

# Adds a rank error of 0.0025. With this many points, two fall exactly on the quartiles.
_SUMMARY_POINTS = 202

# Each merge adds a rank error of 0.000125.
_MERGED_SUMMARY_POINTS = 4002


def histogram(df: DataFrame, measures: Iterable[str], *group_cols: str) -> DataFrame:
    """Count the ``frequency`` of each ``value`` per measure, pre-aggregating before the shuffle."""
    unpivoted_df = df.unpivot(
        list(group_cols), list(measures), "column_name", "value"
    ).dropna(subset="value")
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        count("*").alias("frequency")
    )


class Span(NamedTuple):
    """A contiguous slice of sorted values, with offset ``skipped`` and length ``size``."""

    skipped: int
    size: int

    def overlap(self, other: "Span") -> "Span":
        """Return the intersection of the two spans."""
        start = max(self.skipped, other.skipped)
        end = min(self.skipped + self.size, other.skipped + other.size)
        return Span(start, max(end - start, 0))


class RankedValues:
    """Exact order statistics for a small number of series.

    A :func:`histogram` is sorted globally by series and value, then materialised. Only the range
    sizes are collected to the driver. They locate the range containing any rank, so a quantile
    needs a running total over just that range, and the source rows are never rescanned.
    """

    def __init__(
        self, histogram_df: DataFrame, series_cols: Sequence[str] = ("column_name",)
    ):
        self.series = list(series_cols)
        self.rows = pinned(
            range_partition_and_sort(histogram_df, [*series_cols, "value"])
        )

        range_sizes, series_sizes = Counter(), Counter()
        for range_id, *key, size in (
            self.rows.groupBy(RANGE_ID, *series_cols).sum("frequency").collect()
        ):
            range_sizes[range_id] += size
            series_sizes[tuple(key)] += size
        self._range_starts = compute_range_offsets(range_sizes)

        self.spans: dict[tuple, Span] = {}
        offset = 0
        for key, size in sorted(series_sizes.items()):
            self.spans[key] = Span(offset, size)
            offset += size

    def quartiles(self, spans: Mapping[tuple, Span]) -> dict[tuple, list[float]]:
        """Return the values at ranks ceil(n/4) and ceil(3n/4) in each series' span of n values."""
        ranks = {
            key: [span.skipped + (quartile * span.size + 3) // 4 for quartile in (1, 3)]
            for key, span in spans.items()
        }
        values = self._values_at({rank for pair in ranks.values() for rank in pair})
        return {key: [values[rank] for rank in pair] for key, pair in ranks.items()}

    def between(self, bounds: Mapping[tuple, tuple[float, float]]) -> dict[tuple, Span]:
        """Return the span of each series' values within its inclusive lower and upper bounds."""

        def count_where(key: tuple, condition: Column) -> Column:
            for column, key_value in zip(self.series, key):
                condition &= col(column) == key_value
            return F.sum(when(condition, col("frequency")).otherwise(0))

        value = col("value")
        counts = (
            array(
                count_where(key, value < lower),
                count_where(key, value.between(lower, upper)),
            )
            for key, (lower, upper) in bounds.items()
        )
        return {
            key: Span(self.spans[key].skipped + count_below, count_within)
            for key, (count_below, count_within) in zip(
                bounds, self.rows.agg(*counts).first()
            )
        }

    def _values_at(self, ranks: set[int]) -> dict[int, float]:
        if not ranks:
            return {}
        range_ids = {bisect_left(self._range_starts, rank) - 1 for rank in ranks}
        window = Window.partitionBy(RANGE_ID).orderBy(*self.series, "value")
        running_total = F.sum("frequency").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        last_rank = col("last_rank")
        first_rank = col("last_rank") - col("frequency") + 1
        matching_ranks = F.filter(
            lit(sorted(ranks)), lambda rank: rank.between(first_rank, last_rank)
        )
        return dict(
            self.rows.filter(col(RANGE_ID).isin(range_ids))
            .withColumn(
                "last_rank", lookup_by_range(self._range_starts) + running_total
            )
            .select(explode(matching_ranks), "value")
            .collect()
        )


def estimate_quantiles(
    df: DataFrame, measures: Iterable[str], probabilities: Iterable[float]
) -> DataFrame:
    """Return the ``value_count`` and approximate quantiles (``points``) per ``column_name``.

    All measures are computed in one pass. A measure with no values gets a row with null points.
    """
    probability_array = _double_array(probabilities)

    def build_stats(measure: str) -> Column:
        value = nanvl(measure, lit(None))
        return struct(
            lit(measure).alias("column_name"),
            count(value).alias("value_count"),
            percentile_approx(value, probability_array, SKETCH_ACCURACY).alias(
                "points"
            ),
        )

    return df.agg(array(*map(build_stats, measures)).alias("all")).select(inline("all"))


def build_quantile_summary(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Summarise each measure as evenly spaced quantiles, using :func:`estimate_quantiles`.

    Summaries stored per batch provide the quartiles of a growing table without rescanning it.
    """
    return estimate_quantiles(
        df, measures, ((i + 0.5) / _SUMMARY_POINTS for i in range(_SUMMARY_POINTS))
    )


def fold_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each measure's summaries whose counts fall in the same power-of-two bucket.

    A value is merged once per doubling of its summary's count, so both the number of summaries
    and the error grow logarithmically. Any additional columns are aggregated with ``max``.
    """
    keys = ["column_name", "magnitude"]
    bucketed_df = summaries.withColumn("magnitude", floor(log2("value_count")))
    other_cols = (
        name for name in summaries.columns if name not in ("column_name", "value_count")
    )
    grouped_df = bucketed_df.groupBy(keys).agg(
        F.sum("value_count").alias("value_count"),
        count("*").alias("members"),
        *(F.max(name).alias(name) for name in other_cols),
    )
    probabilities = _double_array(
        (i + 0.5) / _MERGED_SUMMARY_POINTS for i in range(_MERGED_SUMMARY_POINTS)
    )
    merged_df = _weighted_quantiles(bucketed_df, keys, probabilities).toDF(
        *keys, "folded"
    )
    points = when(col("members") > 1, col("folded")).otherwise(col("points"))
    return (
        grouped_df.join(merged_df, keys)
        .withColumn("points", points)
        .select(summaries.columns)
    )


def quartiles_from_summaries(summaries: DataFrame) -> dict[str, list[float]]:
    """Estimate each measure's overall quartiles. The error does not grow with the summary count."""
    return dict(
        _weighted_quantiles(
            summaries, ["column_name"], _double_array(QUARTILES)
        ).collect()
    )


def _weighted_quantiles(
    summaries: DataFrame, keys: list[str], probabilities: Column
) -> DataFrame:
    weight = floor(
        col("value_count") * _MERGED_SUMMARY_POINTS * _SUMMARY_POINTS / F.size("points")
    )
    points_df = summaries.select(
        *keys, weight.alias("weight"), explode("points").alias("value")
    )
    return points_df.groupBy(keys).agg(
        percentile("value", probabilities, col("weight"))
    )


def _double_array(values: Iterable[float]) -> Column:
    return expr(f"array({', '.join(f'{value}D' for value in values)})")
