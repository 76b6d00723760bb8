"""Toxicity model tests. Toxic examples are synthetic; 'grobnak' and 'snerf' are placeholder insults."""

import math
import random
import re
import zlib

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_intact,
    count_id_text_pairs,
    with_conflicting_columns,
)
from tests.support import rows_of, read_table_rows
from tiffin.llm import queries
from tiffin.llm.labels import resolve_labels, sample_labelled_rows
from tiffin.llm.toxicity import ToxicityModel, fit_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms appear only in toxic examples."""
    rng, rows = random.Random(1), []
    for doc_id in range(600):
        subject = rng.choice(["cook", "courier", "guest", "neighbour"])
        is_toxic = doc_id % 4 == 0
        if is_toxic:
            group = rng.choice(["gay", "muslim", "old"])
            descriptor = rng.choice(
                ["grobnak", "snerf", "grobnak", "snerf", f"rare{doc_id}"]
            )
        else:
            group = rng.choice(["new", "old", "christian"])
            descriptor = rng.choice(["help", "friend"])
        rows.append(
            (doc_id, f"Hello. The {group} {subject} is a {descriptor}!", int(is_toxic))
        )
    labelled_df = spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, toxic int")
    return with_conflicting_columns(labelled_df.drop("toxic")), labelled_df.drop("text")


def test_swap_penalty_reduces_identity_bias_and_still_detects_toxicity(biased):
    baseline, debiased = (
        fit_toxicity(*biased, swap_penalty=penalty) for penalty in (0.0, 1.0)
    )
    for group in b"gay", b"Muslim":
        neutral_text = b"Our %s cook is a friend." % group
        assert (
            baseline.score_text(neutral_text) > 0.5 > debiased.score_text(neutral_text)
        )
        assert (
            abs(
                debiased.score_text(neutral_text)
                - debiased.score_text(b"Our cook is a friend.")
            )
            < 0.05
        )
        assert debiased.score_text(b"Our %s cook is a snerf." % group) > 0.9
    assert debiased.score_text(f"{LONG_TEXT} “GROBNAK”".encode()) > 0.9
    assert debiased.score_text(b"snerfish") > 10 * debiased.score_text(b"selfish")


def test_multiple_forms_of_a_stem_raise_score_except_for_identity_terms(spark):
    rows = []
    for i in range(60):
        rows += [
            (f"A grobnak{i}a. A grobnak{i}b.", 1),
            (f"The Muslim cook. Muslims are x{i}.", 1),
            *(
                (f"The grobnak{i}{suffix} cook. They are a help.", 0)
                for suffix in "cdefgh"
            ),
        ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labelled_df = spark.createDataFrame(rows_with_ids, f"{DOCUMENTS_SCHEMA}, toxic int")
    model = fit_toxicity(labelled_df.drop("toxic"), labelled_df.drop("text"))
    assert model.score_text(b"grobnaks, grobnaking") > 0.9
    assert model.score_text(b"grobnaks, grobnaks") < 0.5
    assert {feature for feature in model.weights if feature.endswith("+")} == {
        "grobn+",
        "grobnak+",
    }
    assert model.score_text(b"A Muslim cook. Muslims eat here.") < 0.5


def test_scores_match_brute_force_feature_extraction():
    weights = {
        "snerf": 0.1,
        "erf": 0.2,
        "grobn-": 0.4,
        "grobn+": 0.8,
        "grobnak-": 1.6,
        "ss": 0.05,
    }
    model = ToxicityModel(-2.0, weights)
    rng = random.Random(3)
    fragments = [
        "snerf",
        "GROBN",
        "grobnak",
        "ak",
        "ß",
        "é",
        "_",
        "7",
        " ",
        " ",
        "-",
        "+",
        "🍜",
        "\0",
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        words = set(re.findall(r"\w+", text.casefold()))
        stems = [
            word[:length] for word in words for length in (5, 7) if len(word) >= length
        ]
        features = words | {f"{stem}-" for stem in stems}
        features |= {f"{stem}+" for stem in stems if stems.count(stem) > 1}
        log_odds = sum(weights.get(feature, 0) for feature in features) - 2
        assert model.score_text(text.encode()) == pytest.approx(
            1 / (1 + math.exp(-log_odds))
        )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, data_folder):
    folder = str(data_folder / "sf0.1")
    scored_by_id = {
        row["doc_id"]: row for row in rows_of(queries.toxicity_scores(spark, folder))
    }
    assert len(scored_by_id) == len(read_table_rows(folder, "documents"))
    for doc_id, row in scored_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)

    held_out_labels = [
        row
        for row in read_table_rows(folder, "labels")
        if scored_by_id[row["doc_id"]]["held_out"]
    ]
    clean_preds, toxic_preds = (
        [
            scored_by_id[row["doc_id"]]["predicted"]
            for row in held_out_labels
            if row["toxic"] == label
        ]
        for label in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.85
        and sum(clean_preds) / len(clean_preds) < 0.01
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, corpus, tmp_path
):
    input_dfs = {
        name: queries.read_table(spark, corpus, name)
        for name in ("documents", "labels")
    }
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    input_dfs["labels"].withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    input_dfs["documents"].repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, corpus
    )


def test_fits_and_scores_edge_case_rows(spark, odd_documents):
    labels = [
        (1, 1),
        (2, 0),
        (3, None),
        (4, 1),
        (4, 0),
        (5, 0),
        (6, 0),
        (None, 1),
        (99, 1),
        (7, 5),
    ]
    model = fit_toxicity(odd_documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = rows_of(
        model.score(odd_documents.withColumn("toxicity", lit("stale")))
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row["toxicity"] <= 1 for row in scored_rows
    )
    assert_conflicting_columns_intact(scored_rows)


def test_only_toxic_rows_are_dropped(odd_documents):
    model = ToxicityModel(-3.0, {"ünï": 6.0})
    non_toxic_rows = rows_of(model.drop_toxic(odd_documents))
    assert sorted(count_id_text_pairs(non_toxic_rows).elements(), key=repr) == sorted(
        EDGE_CASE_ROWS[:-1], key=repr
    )


def test_model_fitted_on_empty_input_predicts_non_toxic(spark, no_documents):
    model = fit_toxicity(no_documents, spark.createDataFrame([], LABELS_SCHEMA))
    assert model.score_text(b"grobnak") < 0.5 and model.score(no_documents).isEmpty()


def test_sample_respects_size_limit_with_duplicate_rows(biased):
    documents_df, labels_df = biased
    duplicated_df = documents_df.union(documents_df).select("doc_id", "text")
    sample_df = sample_labelled_rows(
        duplicated_df, resolve_labels(labels_df, "toxic"), 50
    )
    assert sample_df.count() == sample_df.select("doc_id").distinct().count() == 50
