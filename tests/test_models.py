import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_same_rows,
    get_latest_rows,
    parse_time,
    rows_of,
    read_table_rows,
)
from tiffin.models.delivery_time import predict_delivery_time
from tiffin.models.segments import delivery_segments
from tiffin.models.sentiment import predict_sentiment, term_counts
from tiffin.queries import common
from tiffin.queries.models import LAST_WEEK
from tiffin.schemas import MEASURES, NORMALISED_MEASURES


def read_latest_orders(folder: str) -> list[dict]:
    return get_latest_rows(read_table_rows(folder, "landing_orders"), "order_id")


def read_complete_orders(folder: str) -> list[dict]:
    return [
        order
        for order in read_latest_orders(folder)
        if all(order[m] is not None for m in MEASURES)
    ]


def test_segment_clustering_converges(run, filled_tables):
    result = run("delivery_segments", filled_tables)
    assert len(result) == len(read_complete_orders(filled_tables))
    points = np.array([[row[name] for name in NORMALISED_MEASURES] for row in result])
    segments = np.array([row["segment"] for row in result]) - 1
    assert set(segments) == set(range(5))

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98


@pytest.mark.parametrize("rare_points", [0, 2, 4])
def test_rare_points_among_duplicates_get_separate_segments(spark, rare_points):
    value = when(col("id") < rare_points, col("id") * 1.0).otherwise(0.3)
    orders = spark.range(50_000).select(
        col("id").alias("order_id"), *map(value.alias, MEASURES)
    )
    distinct_points = (
        delivery_segments(orders, seed=1).drop("order_id").distinct().collect()
    )
    assert sorted(point.segment for point in distinct_points) == list(
        range(1, rare_points + 2)
    )


def test_segments_are_independent_of_partitioning(spark, run, data_sets):
    repartitioned_df = common.read_current_orders(
        spark, data_sets["recorded"]
    ).repartition(7)
    expected = run("delivery_segments", data_sets["recorded"])
    assert_same_rows(rows_of(delivery_segments(repartitioned_df, seed=42)), expected)


def test_coefficients_match_direct_ridge_solution(run, filled_tables):
    def get_feature_value(order: dict, term: str) -> float:
        column, _, level = term.partition("=")
        if term == "intercept":
            return 1.0
        return float(order[column] == level if level else order[term])

    orders = read_complete_orders(filled_tables)
    result = run("delivery_time_effects", filled_tables)
    terms = [row["term"] for row in result]
    assert len(set(terms)) == 12 and {row["training_orders"] for row in result} == {
        len(orders)
    }

    design_matrix = np.array(
        [[get_feature_value(order, term) for term in terms] for order in orders]
    )
    penalty = np.diag([term != "intercept" for term in terms])
    target = [order["delivery_time_min"] for order in orders] + [0] * 12
    expected = np.linalg.lstsq(np.vstack([design_matrix, penalty]), target)[0]
    assert [row["coefficient"] for row in result] == pytest.approx(expected, abs=1e-8)


def is_training_order(order: dict) -> bool:
    order_ts = parse_time(order["order_ts"])
    return bool(
        order_ts
        and order_ts.date() < LAST_WEEK
        and order["delivery_time_min"] is not None
    )


def test_all_non_training_orders_get_finite_predictions(run, filled_tables):
    result = run("delivery_time_prediction", filled_tables)
    held_out = [
        order
        for order in read_latest_orders(filled_tables)
        if not is_training_order(order)
    ]
    assert sorted(row["order_id"] for row in result) == sorted(
        o["order_id"] for o in held_out
    )
    assert all(math.isfinite(row["predicted_min"]) for row in result)


def test_predictions_beat_mean_baseline_on_held_out_orders(run, data_sets):
    folder = data_sets["recorded"]
    mean = np.mean(
        [
            o["delivery_time_min"]
            for o in read_latest_orders(folder)
            if is_training_order(o)
        ]
    )
    result = run("delivery_time_prediction", folder)
    labelled = [row for row in result if row["delivery_time_min"] is not None]
    actual, predicted = np.array(
        [(r["delivery_time_min"], r["predicted_min"]) for r in labelled]
    ).T
    assert np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - mean).mean()


def test_held_out_labels_do_not_leak_into_model(spark, data_sets):
    orders = common.read_current_orders(spark, data_sets["recorded"])
    label_col = "delivery_time_min"
    masked_df = orders.withColumn(
        label_col, when(col("order_date") < LAST_WEEK, col(label_col))
    )
    predictions = (
        predict_delivery_time(df, LAST_WEEK).drop(label_col)
        for df in (orders, masked_df)
    )
    assert_same_rows(*map(rows_of, predictions))


def test_predictions_are_independent_of_partitioning(spark, run, data_sets):
    repartitioned_df = common.read_current_orders(
        spark, data_sets["recorded"]
    ).repartition(7)
    expected = run("delivery_time_prediction", data_sets["recorded"])
    assert_same_rows(
        rows_of(predict_delivery_time(repartitioned_df, LAST_WEEK)), expected
    )


def test_predictions_are_null_without_training_orders(spark, data_sets):
    orders = common.read_current_orders(spark, data_sets["awkward"])
    predictions = predict_delivery_time(orders, datetime.min.date())
    assert {row.predicted_min for row in predictions.collect()} == {None}


def test_sentiment_meets_accuracy_threshold_on_held_out_reviews(run, data_sets):
    labelled = [
        r
        for r in run("review_sentiment", data_sets["recorded"])
        if r["liked"] is not None
    ]
    assert np.mean([row["liked"] == row["predicted_liked"] for row in labelled]) >= 0.72


def test_all_late_or_unlabelled_reviews_get_predictions(run, data_sets):
    result = run("review_sentiment", data_sets["awkward"])
    assert sorted(row["review_id"] for row in result) == [2, 4, 5, 7, 9, 10, 2**63 - 1]
    assert {row["predicted_liked"] for row in result} <= {0, 1}


@pytest.mark.parametrize(
    "training, expected",
    [
        ([("was fresh", 1), ("was not fresh", 0)] * 3, [1, 0]),
        ([("was fresh", 1)], [1, 1]),
        ([("", 1), (None, 1), (" ", 0)], [1, 1]),
        ([], [None, None]),
    ],
    ids=["negation", "one verdict", "blank texts", "no training"],
)
def test_sentiment_with_small_training_sets(spark, training, expected):
    examples = [("it was fresh", None), ("it was not fresh", None), *training]
    rows = [(review_id, *review) for review_id, review in enumerate(examples)]
    reviews = spark.createDataFrame(
        rows, "review_id int, review_text_clean string, liked int"
    )
    predictions = predict_sentiment(reviews, may_train=lit(True)).orderBy("review_id")
    assert [row.predicted_liked for row in predictions.collect()] == expected


def test_models_handle_empty_tables(run, data_sets):
    for name in "delivery_segments", "delivery_time_prediction", "review_sentiment":
        assert run(name, data_sets["empty"]) == []
    effects = run("delivery_time_effects", data_sets["empty"])
    assert [(row["coefficient"], row["training_orders"]) for row in effects] == [
        (None, 0)
    ] * 12


def test_sentiment_vocabulary_is_not_truncated(spark):
    text_expr = (
        "array_join(transform(sequence(1, 1000), n -> concat('w', id, 'x', n)), ' ')"
    )
    training_df = spark.range(300).selectExpr(
        f"{text_expr} AS review_text_clean", "int(id % 2) AS liked"
    )
    assert term_counts(training_df).count() == 300_000
