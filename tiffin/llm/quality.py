"""A quality classifier that learns from unlabelled documents by co-training.

One classifier uses text features and the other uses page metadata. In each round, both score all
unlabelled documents, and each one's most confident predictions become pseudo-labels for the other
(Blum and Mitchell, 1998). The two calibrated views are then combined into one score.

Texts are read once. Pseudo-labelling and final scoring run as Spark expressions over the
materialised feature views.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    row_number,
    struct,
    tanh,
    when,
    xxhash64,
)

from tiffin.execution import pinned
from tiffin.llm.labels import resolve_labels, sample_labelled_rows, sigmoid
from tiffin.llm.quality_views import (
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUM_CONTENT_FEATURES,
    METADATA_BUCKETS,
    extract_features,
)

VIEWS = ("content", "metadata")

_FOLDS = 3
_PSEUDO_LABEL_WEIGHT = 0.25
_RIDGE = 1.0
_CALIBRATION_RIDGE = 0.01
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and sample size limits.

    A prediction qualifies as a pseudo-label if its calibrated probability reaches ``confidence``.
    In round n, each view selects its n * ``growth`` most confident predictions, following the class
    distribution of the labels. Pseudo-labels are reselected every round, so early errors can be
    corrected. Keep ``rounds`` * ``growth`` within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, or all high-confidence rows are shuffled.
    """

    rounds: int = 3
    confidence: float = 0.9
    growth: int = 300
    max_labelled_rows: int = 10_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps features to log-odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, and a linear model that combines their log-odds.

    ``taught`` records the number of pseudo-labels each view produced for the other in each round.
    """

    classifiers: Mapping[str, LinearModel]
    combination: LinearModel
    taught: Sequence[Mapping[str, int]]

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``content_score``, ``metadata_score`` and the combined ``score``."""
        scored = features.withColumns(
            {v: _log_odds(v, self.classifiers[v]) for v in VIEWS}
        )
        weighted_terms = (
            col(view) * float(w) for view, w in zip(VIEWS, self.combination.weights)
        )
        log_odds = {f"{view}_score": col(view) for view in VIEWS}
        log_odds["score"] = sum(weighted_terms, lit(self.combination.bias))
        scores = (
            ((1 + tanh(value / 2)) / 2).alias(name) for name, value in log_odds.items()
        )
        return scored.select("doc_id", *scores)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    categorical_columns: Sequence[str] = CATEGORICAL_COLUMNS,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train a model on the documents and score each row with :meth:`QualityModel.score`.

    Scores range from 0 to 1 and estimate the probability that ``quality`` is 1 in ``labels``. Every
    row is scored, even with a null id, text or metadata, and duplicate rows get identical scores.
    Null labels are ignored. If there are no labels, every score is 0.5.
    """
    features = pinned(extract_features(documents, categorical_columns, numeric_columns))
    return co_train(features, labels, training).score(features)


def co_train(
    features: DataFrame,
    labels: DataFrame,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit on materialised :func:`extract_features` output, using a bounded labelled sample."""
    resolved_labels = resolve_labels(labels, "quality")
    labelled = sample_labelled_rows(
        features, resolved_labels, training.max_labelled_rows
    ).toArrow()
    labelled = labelled.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    y_true = labelled["label"].to_numpy()
    positive_rate = (y_true.sum() + 1) / (len(y_true) + 2)
    # Deduplicate so that one heavily duplicated text cannot fill a view's entire quota.
    unlabelled = pinned(
        features.join(resolved_labels, "doc_id", "left_anti").select(*VIEWS).distinct()
    )

    fits = {view: _fit_view(view, labelled, labelled.slice(0, 0)) for view in VIEWS}
    pseudo_label_counts = []
    for round_no in range(1, training.rounds + 1):
        classifiers = {view: classifier for view, (classifier, _) in fits.items()}
        quota = round_no * training.growth
        pseudo_labels = _select_pseudo_labels(
            unlabelled, classifiers, training.confidence, quota, positive_rate
        )
        labels_by_teacher = {
            view: pseudo_labels.filter(pc.field("teacher") == view) for view in VIEWS
        }
        pseudo_label_counts.append(
            {view: len(rows) for view, rows in labels_by_teacher.items()}
        )
        fits = {
            view: _fit_view(view, labelled, labels_by_teacher[other])
            for view, other in (VIEWS, VIEWS[::-1])
        }

    out_of_fold_log_odds = np.column_stack([log_odds for _, log_odds in fits.values()])
    classifiers = {view: classifier for view, (classifier, _) in fits.items()}
    return QualityModel(
        classifiers,
        _fit_platt_scaling(out_of_fold_log_odds, y_true),
        pseudo_label_counts,
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, LinearModel],
    min_confidence: float,
    quota: int,
    positive_rate: float,
) -> pa.Table:
    """Select about ``quota`` of the most confident predictions per ``teacher`` across all rows.

    Each task shuffles only its top-ranked rows.
    """
    predictions = (
        struct(
            lit(view).alias("teacher"), _log_odds(view, classifier).alias("log_odds")
        )
        for view, classifier in classifiers.items()
    )
    confidence_window = Window.partitionBy("teacher", "label").orderBy(
        F.abs("log_odds").desc(), xxhash64(*VIEWS)
    )
    negative_quota, positive_quota = (
        math.ceil(quota * rate) for rate in (1 - positive_rate, positive_rate)
    )
    return (
        unlabelled.select(*VIEWS, inline(array(*predictions)))
        .filter(F.abs("log_odds") >= math.log(min_confidence / (1 - min_confidence)))
        .withColumn("label", (col("log_odds") > 0).cast("int"))
        .withColumn("place", row_number().over(confidence_window))
        .filter(col("place") <= max(negative_quota, positive_quota))
        .filter(
            col("place")
            <= when(col("label") == 1, positive_quota).otherwise(negative_quota)
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )


def _log_odds(view: str, classifier: LinearModel) -> Column:
    weights = (
        f"array({', '.join(f'{weight!r}D' for weight in classifier.weights.tolist())})"
    )
    if view == "content":
        terms = f"zip_with(content, {weights}, (value, weight) -> value * weight)"
    else:
        terms = f"transform(metadata, bucket -> {weights}[bucket])"
    return expr(
        f"aggregate({terms}, {classifier.bias!r}D, (total, term) -> total + term)"
    )


def _build_feature_matrix(view: str, table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table[view]).to_numpy()
    if view == "content":
        return values.reshape(-1, NUM_CONTENT_FEATURES).astype(float)
    features = np.zeros((len(table), METADATA_BUCKETS))
    np.add.at(features, (pc.list_parent_indices(table[view]).to_numpy(), values), 1)
    return features


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table
) -> tuple[LinearModel, np.ndarray]:
    """Fit a calibrated classifier and return it with out-of-fold log-odds for the labelled rows."""
    features = np.concatenate(
        [
            _build_feature_matrix(view, labelled),
            _build_feature_matrix(view, pseudo_labelled),
        ]
    )
    targets = np.concatenate(
        [labelled["label"].to_numpy(), pseudo_labelled["label"].to_numpy()]
    )
    sample_weights = np.repeat(
        [1, _PSEUDO_LABEL_WEIGHT], [len(labelled), len(pseudo_labelled)]
    )
    # Content features differ in scale, so each is penalised as if it had been standardised.
    scale = features.var(axis=0) + 1e-4 if view == "content" and len(features) else 1.0

    # Labelled rows are sorted by label, so round-robin assignment produces stratified folds.
    margins = np.zeros(len(labelled))
    for fold in range(_FOLDS):
        holdout_indices = np.arange(fold, len(labelled), _FOLDS)
        train_data = (
            np.delete(values, holdout_indices, axis=0)
            for values in (features, targets, sample_weights)
        )
        margins[holdout_indices] = _fit_logistic(*train_data, _RIDGE * scale)(
            features[holdout_indices]
        )

    uncalibrated = _fit_logistic(features, targets, sample_weights, _RIDGE * scale)
    platt = _fit_platt_scaling(margins[:, None], targets[: len(labelled)])
    slope = float(platt.weights[0])
    return LinearModel(
        slope * uncalibrated.weights, slope * uncalibrated.bias + platt.bias
    ), platt(margins[:, None])


def _fit_platt_scaling(margins: np.ndarray, y_true: np.ndarray) -> LinearModel:
    """Fit Platt scaling, using smoothed targets to avoid overconfidence on small samples."""
    num_positive = y_true.sum()
    num_negative = len(y_true) - y_true.sum()
    targets = np.where(
        y_true == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return _fit_logistic(margins, targets, np.ones(len(y_true)), _CALIBRATION_RIDGE)


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: np.ndarray | float,
) -> LinearModel:
    """Fit ridge logistic regression using Newton's method with step halving."""
    feature_means = features.sum(axis=0) / max(len(features), 1)
    design = np.column_stack([features - feature_means, np.ones(len(features))])
    penalty = np.append(np.broadcast_to(ridge, feature_means.shape), _CALIBRATION_RIDGE)

    def compute_loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        log_loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + penalty @ candidate**2 / 2

    coefficients = np.zeros(len(penalty))
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (sample_weights * (probabilities - targets))
            + penalty * coefficients
        )
        weighted_design = (
            design
            * np.sqrt(sample_weights * probabilities * (1 - probabilities))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        coefficients -= step
    return LinearModel(
        coefficients[:-1], float(coefficients[-1] - coefficients[:-1] @ feature_means)
    )
