"""Closed-form ridge regression from moments computed in a single aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, lit, when

INTERCEPT = "intercept"


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge regression.

    ``coefficients`` covers the intercept and every term, or is empty without training rows.
    """

    terms: dict[str, Column]
    coefficients: dict[str, float]
    training_rows: int

    def prediction(self) -> Column:
        """Return the prediction column, which is null if there were no training rows."""
        if not self.training_rows:
            return lit(None).cast("double")
        effects = (term * self.coefficients[name] for name, term in self.terms.items())
        return sum(effects, lit(self.coefficients[INTERCEPT]))


def fit_ridge(
    df: DataFrame,
    target: Column,
    numeric_features: Mapping[str, Column],
    indicators: Mapping[str, Column],
    penalty: float = 1.0,
) -> RidgeModel:
    """Minimise the squared errors plus ``penalty`` times the squared non-intercept coefficients.

    ``target`` and ``numeric_features`` must not be null; a null indicator is treated as false. Rows
    are grouped by indicator bitmask, so only numeric columns need moments, and one row is collected
    per bitmask. Centred moments avoid the catastrophic cancellation of raw sums of squares.
    """
    dummies = {
        name: when(condition, 1).otherwise(0) for name, condition in indicators.items()
    }
    bitmask = sum(
        (dummy * 2**bit for bit, dummy in enumerate(dummies.values())), lit(0)
    )
    numeric_cols = {
        f"x{index}": column
        for index, column in enumerate([*numeric_features.values(), target])
    }
    covariances = (
        covar_pop(*pair) for pair in combinations_with_replacement(numeric_cols, 2)
    )
    group_stats = sorted(
        df.select(
            bitmask.alias("pattern"),
            *(column.alias(name) for name, column in numeric_cols.items()),
        )
        .groupBy("pattern")
        .agg(F.count("*"), array(*map(avg, numeric_cols)), array(*covariances))
        .collect()
    )
    terms = {**dummies, **numeric_features}
    if not group_stats:
        return RidgeModel(terms, {}, 0)

    count, means, scatter = _pooled_moments(group_stats, len(dummies))
    # The target is the last column. Centring removes the intercept from the normal equations.
    slopes = np.linalg.solve(
        scatter[:-1, :-1] + penalty * np.eye(len(terms)), scatter[:-1, -1]
    )
    intercept = float(means[-1] - means[:-1] @ slopes)
    return RidgeModel(
        terms, {INTERCEPT: intercept, **dict(zip(terms, slopes.tolist()))}, count
    )


def _pooled_moments(
    group_stats: list[Row], indicator_count: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, means and scatter matrix across all groups, with the indicators first."""
    bitmasks, sizes, numeric_means, covariances = map(np.array, zip(*group_stats))
    group_means = np.hstack(
        [(bitmasks[:, None] >> np.arange(indicator_count)) & 1, numeric_means]
    )
    means = np.average(group_means, axis=0, weights=sizes)
    between_scatter = (sizes * (group_means - means).T) @ (group_means - means)

    # Indicators are constant within a group, so only numeric columns add within-group scatter.
    within_scatter = np.zeros_like(between_scatter)
    rows, columns = (
        index + indicator_count for index in np.triu_indices(numeric_means.shape[1])
    )
    within_scatter[rows, columns] = within_scatter[columns, rows] = sizes @ covariances
    return int(sizes.sum()), means, between_scatter + within_scatter
