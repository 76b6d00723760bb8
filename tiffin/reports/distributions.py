"""Quartiles and IQR fences of the order measures. Inputs are bronze rows, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    when,
)

from tiffin.execution import create_literal_df
from tiffin.operators.outliers import Fences
from tiffin.operators.quantiles import (
    QUARTILES,
    RankedValues,
    estimate_quantiles,
    histogram,
)
from tiffin.schemas import MEASURES, OUTLIER_FLAGS

_OUTLIER_MEASURES = tuple(OUTLIER_FLAGS)

# Gives a rank error of about 0.0015 at 99% confidence, well within the 0.01 tolerance.
_MERGEABLE_SKETCH_SIZE = 2000

_ROUND_FIELDS = {
    "column_name": "string",
    "round_no": "int",
    "value_count": "bigint",
    "lower_fence": "double",
    "upper_fence": "double",
    "removed_count": "bigint",
}


def numeric_profile(
    bronze_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the count, min, max, mean, exact quartiles and outlier counts of each measure."""
    ranked_values = RankedValues(histogram(bronze_df, measures))
    quartiles = ranked_values.quartiles(ranked_values.spans)
    quartiles_df = create_literal_df(
        bronze_df.sparkSession,
        (
            {"column_name": name, **Fences(*quartiles.get((name,), ()))._asdict()}
            for name in measures
        ),
        {"column_name": "string", "q1": "double", "q3": "double"},
    )
    value = col("value")
    frequency = col("frequency")
    fences = Fences(col("q1"), col("q3"))
    stats_df = (
        ranked_values.rows.join(broadcast(quartiles_df), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
            F.sum(when(value < fences.lower, frequency)).alias("low_outliers"),
            F.sum(when(value > fences.upper, frequency)).alias("high_outliers"),
        )
    )
    return (
        quartiles_df.join(stats_df, "column_name", "left")
        .select(*stats_df.columns[:5], "q1", "q3", *stats_df.columns[5:])
        .fillna(0, ["value_count", "low_outliers", "high_outliers"])
    )


def iqr_bounds(
    bronze_df: DataFrame, measures: Sequence[str] = _OUTLIER_MEASURES
) -> DataFrame:
    """Compute approximate quartiles and IQR fences for all measures in one pass."""
    bound_cols = _bound_columns(col("points")[0], col("points")[1])
    return estimate_quantiles(bronze_df, measures, QUARTILES).select(
        "column_name", "value_count", *bound_cols
    )


def running_iqr_bounds(
    bronze_df: DataFrame, measures: Sequence[str] = _OUTLIER_MEASURES
) -> DataFrame:
    """Compute cumulative :func:`iqr_bounds` as of each landing date.

    Rows are scanned once to build daily KLL sketches, which a cumulative window then merges.
    """
    dated_df = bronze_df.withColumn("landed_date", col("landed_at").cast("date"))
    daily_df = (
        dated_df.unpivot("landed_date", list(measures), "column_name", "value")
        .withColumn("value", nanvl("value", lit(None)))
        .groupBy("landed_date", "column_name")
        .agg(
            count("value").alias("values"),
            kll_sketch_agg_double("value", _MERGEABLE_SKETCH_SIZE).alias("sketch"),
        )
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("landed_date")
    cumulative_df = daily_df.withColumns(
        {
            "value_count": F.sum("values").over(cumulative_window),
            "merged": kll_merge_agg_double("sketch", _MERGEABLE_SKETCH_SIZE).over(
                cumulative_window
            ),
        }
    )
    q1, q3 = (
        when(
            col("value_count") > 0,
            kll_sketch_get_quantile_double("merged", lit(probability)),
        )
        for probability in QUARTILES
    )
    return cumulative_df.select(
        "landed_date", "column_name", "value_count", *_bound_columns(q1, q3)
    )


def iterated_fences(
    bronze_df: DataFrame, measures: Sequence[str] = _OUTLIER_MEASURES
) -> DataFrame:
    """Remove IQR outliers until none remain, returning one row per measure and iteration.

    The remaining values are always a contiguous sorted range, so the input is read and ranked once.
    """
    ranked_values = RankedValues(histogram(bronze_df, measures))
    spans, round_no, results = ranked_values.spans, 0, []
    while spans:
        round_no += 1
        fences = {
            key: Fences(*quartiles)
            for key, quartiles in ranked_values.quartiles(spans).items()
        }
        bounds = {key: (fence.lower, fence.upper) for key, fence in fences.items()}
        inlier_spans = {
            key: spans[key].overlap(span)
            for key, span in ranked_values.between(bounds).items()
        }
        for key, span in spans.items():
            result = (
                *key,
                round_no,
                span.size,
                *bounds[key],
                span.size - inlier_spans[key].size,
            )
            results.append(dict(zip(_ROUND_FIELDS, result)))
        spans = {
            key: span
            for key, span in inlier_spans.items()
            if 0 < span.size < spans[key].size
        }
    return create_literal_df(bronze_df.sparkSession, results, _ROUND_FIELDS)


def _bound_columns(q1: Column, q3: Column) -> list[Column]:
    fences = Fences(q1, q3)
    cols_by_name = {
        "q1": q1,
        "q3": q3,
        "lower_fence": fences.lower,
        "upper_fence": fences.upper,
    }
    return [column.alias(name) for name, column in cols_by_name.items()]
