"""A toxicity classifier trained to avoid false positives on identity terms.

Frequently targeted groups are often named in toxic texts, so a naive classifier learns their names
as toxic. To counter this, each labelled sentence with an identity term is paired with copies that
replace or remove the term, and training penalises the squared difference in log-odds. This is the
counterfactual logit pairing of Garg et al. (2019).

The model is a sparse logistic regression on binary bag-of-words features. Word prefixes serve as
stem features, which generalise to inflected forms. A stem that appears in several forms in one text
gets an extra feature, since that is rarely coincidental. Weights are non-negative and independent
of text length, so a long harmless text cannot dilute toxic content.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_remove,
    array_union,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    log,
    sort_array,
    split,
    transform,
)

from tiffin.execution import create_literal_df, pinned
from tiffin.llm.documents import iter_text_chunks, apply_text_udf
from tiffin.llm.labels import resolve_labels, sample_labelled_rows, sigmoid
from tiffin.operators.joins import Lookup

MAX_LABELLED_ROWS = 50_000
THRESHOLD = 0.5

# Identity terms. Terms on the same line are interchangeable in counterfactual swaps.
IDENTITY_GROUPS = tuple(
    tuple(group.split())
    for group in (
        "gay lesbian bisexual queer homosexual heterosexual straight trans transgender nonbinary",
        "gays lesbians bisexuals homosexuals heterosexuals",
        "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
        "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
        "african american arab asian black chinese european hispanic indian latino mexican white",
        "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
        "boy girl man woman female male",
        "boys girls men women",
        "autistic blind deaf disabled elderly teenage",
    )
)

_WORD = re.compile(r"\w+")
_WORD_AT_START = re.compile(r"\b\w+")
_STEM_LENGTHS = (5, 7)
_ANY_FORM, _SEVERAL_FORMS = "-", "+"
_SENTENCE = re.compile(rb"[^.!?\n]+")
_EXAMPLE_TYPE = pa.struct({"words": pa.string(), "mentions": pa.list_(pa.string())})

# Select features that occur in at least two toxic texts and are associated with toxicity according
# to a G-test at the 5% significance level.
_MIN_TOXIC_TEXTS = 2
_MIN_G_STATISTIC = 3.84
_TOXIC_WEIGHT = 2.0
_L1_PENALTY = 0.7
_L2_PENALTY = 0.3
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: the bias and per-feature weights, in log-odds."""

    bias: float
    weights: Mapping[str, float]

    def score_text(self, text: bytes) -> float:
        """Return a score from 0 to 1, where higher means more likely to be toxic."""
        active_features = self.weights.keys() & _extract_features(
            self._suspect_words(text)
        )
        return float(
            sigmoid(
                self.bias
                + math.fsum(self.weights[feature] for feature in active_features)
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``toxicity`` column. Null and empty texts get the lowest possible score."""
        score = apply_text_udf(documents.sparkSession, self.score_text, pa.float64())
        return documents.withColumn("toxicity", score)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, without adding columns."""
        score = apply_text_udf(documents.sparkSession, self.score_text, pa.float64())
        return documents.filter(score < threshold)

    def _suspect_words(self, text: bytes) -> set[str]:
        """Return the words that start with a model feature, without tokenising the whole text."""
        words = set()
        for chunk in map(
            _decode_and_casefold, iter_text_chunks(text) if self.weights else ()
        ):
            for end_index, length in self._beginnings.iter(chunk):
                if match := _WORD_AT_START.match(chunk, end_index + 1 - length):
                    words.add(match[0])
        return words

    @cached_property
    def _beginnings(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for feature in self.weights:
            automaton.add_word(feature.rstrip(_ANY_FORM + _SEVERAL_FORMS))
        automaton.make_automaton()
        return automaton


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    swap_penalty: float = 1.0,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
) -> ToxicityModel:
    """Fit the classifier on the full text of at most ``max_labelled_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids, null labels and labels with no
    matching document are ignored, and ids are deduplicated. Without toxic examples, the model
    classifies every text as non-toxic.

    ``identity_groups`` contains single lower-case words. ``swap_penalty`` is the weight of one
    mention's mean squared log-odds change under swaps, relative to one example's loss. Set it to 0
    to disable the penalty.
    """
    resolved_labels = resolve_labels(labels, "toxic")
    sample = sample_labelled_rows(
        documents.select("doc_id", "text"), resolved_labels, max_labelled_rows
    )
    terms = frozenset(term for group in identity_groups for term in group)
    # Exclude multi-form features of identity terms: the forms may occur in different sentences,
    # so sentence-level swaps would not see them together.
    excluded_features = frozenset(
        stem + _SEVERAL_FORMS for stem in _count_forms_per_stem(terms)
    )
    parse = partial(_parse_example, terms=terms, barred=excluded_features)
    parsed = apply_text_udf(documents.sparkSession, parse, _EXAMPLE_TYPE)
    examples = sample.select("doc_id", "label", parsed.alias("parsed"))
    feature_array = split("parsed.words", " ").alias("words")
    examples = pinned(
        examples.select("doc_id", "label", feature_array, "parsed.mentions")
    )

    targets = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
    features = _select_toxic_features(examples).toArrow().sort_by("word")
    vocabulary = features["word"].to_pylist()
    doc_ids = targets["doc_id"].to_numpy()
    bias, weights = _run_coordinate_descent(
        labels=targets["label"].to_numpy(),
        holders=[
            np.searchsorted(doc_ids, postings.values.to_numpy())
            for postings in features["holders"]
        ],
        evidence=features["evidence"].to_numpy(),
        coupling=_swap_penalty_hessian(
            _count_swap_changes(examples, identity_groups), vocabulary, swap_penalty
        ),
    )
    return ToxicityModel(
        bias, {feature: float(w) for feature, w in zip(vocabulary, weights) if w}
    )


def _decode_and_casefold(text: bytes) -> str:
    return text.decode(errors="replace").casefold()


def _tokenize(text: bytes) -> set[str]:
    words = set()
    for chunk in iter_text_chunks(text):
        words.update(_WORD.findall(_decode_and_casefold(chunk)))
    return words


def _count_forms_per_stem(words: Set[str]) -> Counter[str]:
    return Counter(
        [word[:n] for n in _STEM_LENGTHS for word in words if len(word) >= n]
    )


def _extract_features(words: set[str]) -> set[str]:
    """Return the words, their stems, and a multi-form feature for each stem several words share."""
    form_counts = _count_forms_per_stem(words)
    multi_form_features = [
        stem + _SEVERAL_FORMS for stem, count in form_counts.items() if count > 1
    ]
    return words.union([stem + _ANY_FORM for stem in form_counts], multi_form_features)


def _with_stems(words: Column) -> Column:
    """Return words and stems, the part of :func:`_extract_features` that swaps can change."""

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter(words, lambda word: F.length(word) >= length)
        return transform(
            eligible_words, lambda word: concat(word.substr(1, length), lit(_ANY_FORM))
        )

    return array_union(words, concat(*map(extract_stems, _STEM_LENGTHS)))


def _parse_example(text: bytes, terms: frozenset[str], barred: frozenset[str]) -> dict:
    """Extract features not in ``barred``, and the words of each sentence with an identity term."""
    words = _tokenize(text)
    sentences = (
        (_tokenize(match[0]) for match in _SENTENCE.finditer(text))
        if words & terms
        else ()
    )
    mentions = [" ".join(sentence) for sentence in sentences if sentence & terms]
    return {
        "words": " ".join(_extract_features(words) - barred) or None,
        "mentions": mentions,
    }


def _select_toxic_features(examples: DataFrame) -> DataFrame:
    """Return each ``word`` associated with toxicity, with its log odds ratio and document ids."""
    occurrences = examples.select("doc_id", "label", explode("words").alias("word"))
    toxic_occurrences, total_occurrences = occurrences.agg(
        count_if(col("label") == 1), F.count("*")
    ).first()
    base_rate = (toxic_occurrences + 1) / (total_occurrences + 2)

    toxic_count = F.sum("label")
    doc_count = F.count("*")
    clean_count = doc_count - toxic_count
    g = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (doc_count * expected_rate))
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (clean_count, 1 - base_rate),
        )
    )
    is_significant = (
        (toxic_count >= _MIN_TOXIC_TEXTS)
        & (toxic_count > base_rate * doc_count)
        & (g >= _MIN_G_STATISTIC)
    )
    log_odds_ratio = log(
        (toxic_count / base_rate + 1) / (clean_count / (1 - base_rate) + 1)
    )
    features = occurrences.groupBy("word").agg(
        log_odds_ratio.alias("evidence"), is_significant.alias("tells")
    )
    features = Lookup.measured(pinned(features.filter("tells").drop("tells")), "word")
    return (
        features.join(occurrences, "inner", ["doc_id"])
        .groupBy("word", "evidence")
        .agg(sort_array(collect_list("doc_id")).alias("holders"))
    )


def _count_swap_changes(
    examples: DataFrame, identity_groups: Sequence[Sequence[str]]
) -> list[Row]:
    """Count identity term swaps, grouped by the features they remove from and add to a sentence.

    Each pair of terms yields only a few distinct changes, regardless of the number of sentences.
    """
    swaps = create_literal_df(
        examples.sparkSession,
        (
            {"term": term, "substitute": substitute, "share": 1 / len(group)}
            for group in identity_groups
            for term in group
            for substitute in (*group, None)
            if substitute != term
        ),
        {"term": "string", "substitute": "string", "share": "double"},
    )
    sentences = examples.select(explode("mentions").alias("sentence"))
    swapped = array_append(array_remove("words", col("term")), col("substitute"))
    before = _with_stems(col("words"))
    after = _with_stems(swapped)
    return (
        sentences.select(split("sentence", " ").alias("words"))
        .withColumn("term", explode("words"))
        .join(broadcast(swaps), "term")
        .groupBy(
            array_except(before, after).alias("taken"),
            array_except(after, before).alias("added"),
            "share",
        )
        .agg(F.count("*").alias("mentions"))
        .orderBy("taken", "added", "share")
        .collect()
    )


def _swap_penalty_hessian(
    changes: list[Row], vocabulary: list[str], penalty: float
) -> list[dict[int, float]]:
    """Return the Hessian of the swap penalty as one sparse row per feature."""
    feature_index = {feature: index for index, feature in enumerate(vocabulary)}
    hessian: list[dict[int, float]] = [{} for _ in vocabulary]
    for change in changes:
        signs = dict.fromkeys(change.taken, -1) | dict.fromkeys(change.added, 1)
        deltas = [
            (feature_index[feature], sign)
            for feature, sign in signs.items()
            if feature in feature_index
        ]
        scale = 2 * penalty * change.mentions * change.share
        for i, sign_i in deltas:
            for j, sign_j in deltas:
                hessian[i][j] = hessian[i].get(j, 0) + scale * sign_i * sign_j
    return hessian


def _run_coordinate_descent(
    labels: np.ndarray,
    holders: list[np.ndarray],
    evidence: np.ndarray,
    coupling: list[dict[int, float]],
) -> tuple[float, np.ndarray]:
    """Minimise log loss plus the swap and elastic net penalties by coordinate descent.

    For each feature, ``holders`` lists the rows that contain it, ``evidence`` is the log odds ratio
    that scales its elastic net penalty, and ``coupling`` is its row of the swap penalty Hessian.
    """
    sample_weights = np.where(labels == 1, _TOXIC_WEIGHT, 1.0)
    bias = math.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))
    weights = np.zeros(len(holders))
    margins = np.zeros(len(labels))
    if not holders:
        return bias, weights

    def newton_step(
        rows: np.ndarray | slice, gradient: float, curvature: float
    ) -> float:
        predicted = sigmoid(bias + margins[rows])
        gradient += sample_weights[rows] @ (predicted - labels[rows])
        curvature += sample_weights[rows] @ (predicted * (1 - predicted))
        return max(-1.0, min(1.0, -gradient / curvature))

    row_indices = np.concatenate(holders)
    offsets = np.cumsum([0, *map(len, holders[:-1])])
    lasso = _L1_PENALTY / evidence
    ridge = _L2_PENALTY / evidence**2
    for _ in range(_MAX_ITERATIONS):
        bias += (step := newton_step(slice(None), 0.0, 1.0))
        max_step = abs(step)
        residuals = sample_weights * (labels - sigmoid(bias + margins))
        negative_gradients = np.add.reduceat(residuals[row_indices], offsets)
        for i in np.flatnonzero((weights > 0) | (negative_gradients > lasso)):
            swap_gradient = sum(value * weights[j] for j, value in coupling[i].items())
            gradient = lasso[i] + ridge[i] * weights[i] + swap_gradient
            curvature = ridge[i] + coupling[i].get(i, 0)
            step = max(newton_step(holders[i], gradient, curvature), -weights[i])
            weights[i] += step
            margins[holders[i]] += step
            max_step = max(max_step, abs(step))
        if max_step < _CONVERGENCE_TOLERANCE:
            break
    return float(bias), weights
