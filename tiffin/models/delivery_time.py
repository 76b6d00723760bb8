"""Regression models that explain and predict delivery time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnan, least, lit, when

from tiffin.execution import create_literal_df, pinned
from tiffin.functions.times import midnight
from tiffin.models.ridge import INTERCEPT, fit_ridge
from tiffin.operators.outliers import Fences, exact_fences
from tiffin.schemas import MEASURES

_TARGET = "delivery_time_min"
_NUMERIC_FEATURES = ("distance_km", "prep_time_min", "courier_experience_yrs")

# The reference levels are clear weather, low traffic and a scooter.
_CATEGORY_LEVELS = {
    "weather": ("Rainy", "Windy", "Foggy", "Snowy"),
    "traffic_level": ("Medium", "High"),
    "vehicle_type": ("Bike", "Car"),
}

# Values more than this many IQRs beyond the quartiles are treated as recording errors.
_PLAUSIBLE_IQR_MULTIPLIER = 4


def delivery_time_effects(orders: DataFrame) -> DataFrame:
    """Estimate each term's marginal effect in minutes, using orders with no missing measures."""
    numeric_features = {name: col(name) for name in _NUMERIC_FEATURES}
    model = fit_ridge(
        orders.dropna(subset=MEASURES),
        col(_TARGET),
        numeric_features,
        _category_indicators(),
    )
    effects = (
        {
            "term": term,
            "coefficient": model.coefficients.get(term),
            "training_orders": model.training_rows,
        }
        for term in (INTERCEPT, *model.terms)
    )
    schema = {"term": "string", "coefficient": "double", "training_orders": "bigint"}
    return create_literal_df(orders.sparkSession, effects, schema)


def predict_delivery_time(orders: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled orders before ``train_before`` and return ``predicted_min`` for the rest.

    Missing or implausible numeric features are imputed and flagged with separate indicators, and
    training targets are clipped, so that recording errors do not distort the fit. The plausible
    ranges use exact quartiles: a quantile sketch would make predictions depend on partitioning.
    """
    is_training = (col("order_ts") < midnight(train_before)) & col(_TARGET).isNotNull()
    training_flag = coalesce(is_training & ~isnan(_TARGET), lit(False)).alias(
        "is_training"
    )
    features = pinned(
        orders.select("order_id", *MEASURES, *_CATEGORY_LEVELS, training_flag)
    )
    training_df = features.filter("is_training")
    ranges = {
        name: _plausible_range(quartiles)
        for name, quartiles in exact_fences(training_df, MEASURES).items()
    }

    numeric_features = {}
    indicators = _category_indicators()
    for name in _NUMERIC_FEATURES:
        is_plausible = col(name).between(*ranges[name])
        numeric_features[name] = when(is_plausible, col(name)).otherwise(
            sum(ranges[name]) / 2
        )
        indicators[f"{name} missing"] = is_plausible.isNull()
        indicators[f"{name} implausible"] = ~is_plausible
    lower_bound, upper_bound = map(lit, ranges[_TARGET])
    clipped_target = least(greatest(_TARGET, lower_bound), upper_bound)

    prediction = fit_ridge(
        training_df, clipped_target, numeric_features, indicators
    ).prediction()
    scoring_df = features.filter(~col("is_training"))
    return scoring_df.select("order_id", _TARGET, prediction.alias("predicted_min"))


def _category_indicators() -> dict[str, Column]:
    return {
        f"{column}={level}": col(column) == level
        for column, levels in _CATEGORY_LEVELS.items()
        for level in levels
    }


def _plausible_range(quartiles: Fences) -> tuple[float, float]:
    q1, q3 = (quartile or 0.0 for quartile in quartiles)
    margin = _PLAUSIBLE_IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin
