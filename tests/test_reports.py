"""Test reports on small synthetic inputs against hand-computed results."""

from tests.support import order
from tiffin.reports import analysis, quality
from tiffin.schemas import MEASURES, ORDER_FIELDS, to_ddl


def test_reports_null_and_constant_columns_in_short_file(spark):
    varying_measures = [dict.fromkeys(MEASURES, float(n)) for n in range(3)]
    constant_values = {"distance_km": 7.0, "weather": None, "source_file": "short.csv"}
    rows = [
        order(n, **values | constant_values)
        for n, values in enumerate(varying_measures)
    ]
    landing_df = spark.createDataFrame(
        rows, to_ddl(ORDER_FIELDS | {"source_file": "string"})
    )
    assert sorted(quality.find_null_or_constant_columns(landing_df).collect()) == [
        ("short.csv", 3, "distance_km", "constant", 3),
        ("short.csv", 3, "weather", "all_null", 0),
    ]


def test_counts_each_word_once_per_review(spark):
    rows = [("hot, hot café", 1), ("hot4hours", 0), ("café's", None), (None, 1)]
    reviews_df = spark.createDataFrame(rows, "review_text_clean string, liked int")
    assert sorted(analysis.words_by_verdict(reviews_df).collect()) == [
        ("café", 1, 0, 1, 100),
        ("hot", 1, 1, 0, 50),
        ("hours", 0, 1, 0, 0),
        ("s", 0, 0, 1, None),
    ]
