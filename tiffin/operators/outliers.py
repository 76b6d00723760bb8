"""Interquartile range (IQR) outlier detection. Outliers are flagged, never dropped."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tiffin.operators.quantiles import (
    QUARTILES,
    RankedValues,
    estimate_quantiles,
    histogram,
    quartiles_from_summaries,
)
from tiffin.schemas import OUTLIER_FLAGS

IQR_MULTIPLIER = 1.5


class Fences(NamedTuple):
    """Tukey fences from a measure's quartiles: numbers, columns, or None if it has no values."""

    q1: float | Column | None = None
    q3: float | Column | None = None

    @property
    def lower(self) -> float | Column | None:
        return (
            None if self.q1 is None else self.q1 - IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    @property
    def upper(self) -> float | Column | None:
        return (
            None if self.q3 is None else self.q3 + IQR_MULTIPLIER * (self.q3 - self.q1)
        )

    def exclude(self, value: Column) -> Column:
        """Return whether the value is strictly outside the fences; null if it or they are missing."""
        return (value < lit(self.lower)) | (value > lit(self.upper))


def exact_fences(
    rows: DataFrame, measures: Iterable[str] = OUTLIER_FLAGS
) -> dict[str, Fences]:
    """Compute each measure's fences from its exact quartiles."""
    ranked = RankedValues(histogram(rows, measures))
    quartiles = ranked.quartiles(ranked.spans)
    return {measure: Fences(*quartiles.get((measure,), ())) for measure in measures}


def approximate_fences(
    rows: DataFrame, measures: Iterable[str] = OUTLIER_FLAGS
) -> dict[str, Fences]:
    """Estimate each measure's fences in a single pass, with a rank error well below 0.01."""
    estimates = estimate_quantiles(rows, measures, QUARTILES).collect()
    return {row.column_name: Fences(*(row.points or ())) for row in estimates}


def fences_from_summaries(
    summaries: DataFrame, measures: Iterable[str] = OUTLIER_FLAGS
) -> dict[str, Fences]:
    """Estimate each measure's fences from the quantile summaries of one or more batches."""
    quartiles = quartiles_from_summaries(summaries)
    return {measure: Fences(*quartiles.get(measure, ())) for measure in measures}


def flag_outliers(orders: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Add outlier flags for distance and delivery time. Also supports streaming DataFrames."""
    return orders.withColumns(
        {
            flag: fences[measure].exclude(col(measure))
            for measure, flag in OUTLIER_FLAGS.items()
        }
    )


def is_flagged() -> Column:
    """Return true if either outlier flag is true. A null flag and a false flag yield null."""
    return expr(" OR ".join(OUTLIER_FLAGS.values()))
