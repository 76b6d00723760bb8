"""Tests for document quality scoring. The pages and spam defined here are synthetic."""

import random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, random_text
from tests.support import rows_of, read_table_rows
from tiffin.execution import pinned
from tiffin.llm import queries
from tiffin.llm.quality import CoTrainingConfig, co_train, score_quality
from tiffin.llm.quality_views import extract_features

LABELS_SCHEMA = "doc_id bigint, quality int"
SCORE_COLUMNS = ("content_score", "metadata_score", "score")


def test_co_training_learns_spam_patterns_missing_from_labels(spark):
    """The labelled data covers neither the 'new spam' site nor digit-style spam."""
    rng = random.Random(1)
    styles = {
        "prose": lambda text: text,
        "symbols": lambda text: text.replace(" ", "$$$ "),
        "digits": lambda text: text.translate(str.maketrans("a", "7")),
    }
    style_site_pairs = [("prose", "library"), ("symbols", "old spam")] * 300
    style_site_pairs += [("symbols", "new spam"), ("digits", "old spam")] * 150
    rows = [
        (doc_id, styles[style](random_text(doc_id, rng.randint(30, 200))), site)
        for doc_id, (style, site) in enumerate(style_site_pairs)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, site string")
    features_df = pinned(extract_features(docs_df, categories=["site"], amounts=[]))
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )

    def compute_mean_scores(rounds: int) -> tuple[float, float]:
        model = co_train(features_df, labels_df, CoTrainingConfig(rounds=rounds))
        assert len(model.taught) == rounds and all(
            min(counts.values()) for counts in model.taught
        )
        scored = sorted(model.score(features_df).filter("doc_id >= 600").collect())
        return (
            sum(row.metadata_score for row in scored[::2]) / 150,
            sum(row.content_score for row in scored[1::2]) / 150,
        )

    new_site_baseline, digits_baseline = compute_mean_scores(rounds=0)
    new_site_score, digits_score = compute_mean_scores(rounds=3)
    assert new_site_score < 0.15 and new_site_score < new_site_baseline / 2
    assert digits_score < 0.5 < digits_baseline


def test_corpus_holdout_accuracy_and_brier_score(spark, corpus):
    scored = {
        row["doc_id"]: row for row in rows_of(queries.quality_scores(spark, corpus))
    }
    assert len(scored) == len(read_table_rows(corpus, "documents"))
    labelled = [
        (scored[row["doc_id"]], row["quality"])
        for row in read_table_rows(corpus, "labels")
    ]
    holdout = [(row, label) for row, label in labelled if row["held_out"]]
    assert (
        sum(row["predicted"] == label for row, label in holdout) / len(holdout) > 0.95
    )
    assert (
        sum((row["score"] - label) ** 2 for row, label in holdout) / len(holdout) < 0.03
    )


@pytest.mark.parametrize(
    "labels",
    [[(1, 0), (2, None), (4, 1), (4, 1), (5, 1), (None, 0), (99, 0)], [(4, 1)], []],
)
def test_scores_all_edge_case_rows(spark, odd_documents, labels):
    docs_df = odd_documents.selectExpr(
        "*", "string(NULL) AS source", "-doc_id AS n_chars"
    )
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    scored = rows_of(
        score_quality(
            docs_df, labels_df, ["source"], training=CoTrainingConfig(rounds=1)
        )
    )
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(0 <= row[name] <= 1 for row in scored for name in SCORE_COLUMNS)
    assert len({row["score"] for row in scored if row["doc_id"] == 4}) == 1
    assert labels or {row["score"] for row in scored} == {0.5}


def test_empty_input_returns_no_rows(spark, no_documents):
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert score_quality(
        no_documents, labels_df, [], [], CoTrainingConfig(rounds=1)
    ).isEmpty()
