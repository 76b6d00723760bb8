"""Naive Bayes sentiment classification of review text.

The model is a DataFrame with one row per training term, so it need not fit on a single machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    floor,
    lit,
    log,
    regexp_extract_all,
)

from tiffin.execution import pinned
from tiffin.operators.joins import Lookup

# Match a word or a symbol. A negation is kept with the next word, so 'not fresh' is a single term.
_TERM_PATTERN = r"(?U)(?:(?:not|no|never|hardly|\w++'t)\s++)?\w++|\p{So}"

# Sum log-likelihood ratios as fixed-point integers so summation order cannot change a prediction.
_FIXED_POINT_SCALE = 10**9


def predict_sentiment(reviews: DataFrame, may_train: Column) -> DataFrame:
    """Train on the labelled silver reviews where ``may_train`` is true and predict the rest.

    ``predicted_liked`` depends only on the cleaned text, and is null only without training data.
    """
    is_training = (may_train & col("liked").isNotNull()).alias("is_training")
    texts = pinned(
        reviews.select("review_id", "liked", "review_text_clean", is_training)
    )
    training_df = texts.filter("is_training")
    scoring_df = texts.filter(~col("is_training"))

    liked_count, disliked_count = training_df.agg(*_class_counts()).first()
    if not (liked_count and disliked_count):
        constant_prediction = lit(
            liked_count > 0 if liked_count or disliked_count else None
        ).cast("int")
        return scoring_df.select(
            "review_id", "liked", constant_prediction.alias("predicted_liked")
        )

    term_weights = Lookup.measured(
        _log_likelihood_ratios(pinned(term_counts(training_df))), "term"
    )
    terms = scoring_df.select(
        "review_id", "liked", explode_outer(_extract_terms()).alias("term")
    )
    log_odds = coalesce(F.sum("evidence"), lit(0)) + round(
        math.log(liked_count / disliked_count) * _FIXED_POINT_SCALE
    )
    return (
        term_weights.join(terms, spread_by=["review_id"])
        .groupBy("review_id", "liked")
        .agg((log_odds > 0).cast("int").alias("predicted_liked"))
    )


def term_counts(training_df: DataFrame) -> DataFrame:
    """Count the ``liked_reviews`` and ``disliked_reviews`` that contain each ``term``."""
    terms = training_df.select("liked", explode(_extract_terms()).alias("term"))
    return terms.groupBy("term").agg(*_class_counts())


def _log_likelihood_ratios(counts: DataFrame) -> DataFrame:
    """Return each term's Laplace-smoothed liked/disliked log-likelihood ratio, in fixed point."""
    count_cols = "liked_reviews", "disliked_reviews"
    totals = counts.agg(*(F.sum(col(name) + 1) for name in count_cols)).first()
    liked_prob, disliked_prob = (
        (col(name) + 1) / (total or 1) for name, total in zip(count_cols, totals)
    )
    return counts.select(
        "term",
        floor(log(liked_prob / disliked_prob) * _FIXED_POINT_SCALE).alias("evidence"),
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("liked") == 1).alias("liked_reviews"),
        count_if(col("liked") == 0).alias("disliked_reviews"),
    ]


def _extract_terms() -> Column:
    return array_distinct(
        regexp_extract_all("review_text_clean", lit(_TERM_PATTERN), 0)
    )
