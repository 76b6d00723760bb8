import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error, repeat, spark_partition_id

from tests.support import assert_same_rows, is_approx_quantile, rows_of
from tiffin.execution import pinned
from tiffin.operators import merging
from tiffin.operators.joins import Lookup, fits_broadcast, salted_join
from tiffin.operators.key_ranges import build_key_range_filter
from tiffin.operators.numbering import draw_sample, number_duplicates, add_row_numbers
from tiffin.operators.outliers import Fences, exact_fences, fences_from_summaries
from tiffin.operators.quantiles import (
    RankedValues,
    Span,
    fold_summaries,
    build_quantile_summary,
)
from tiffin.operators.scaling import normalise
from tiffin.operators.versions import latest


def max_partition_rows(df) -> int:
    return max(Counter(df.select(spark_partition_id()).collect()).values())


@pytest.fixture
def uncoalesced(settings):
    """Simulate cluster shuffles: many partitions, with coalescing and auto-broadcast disabled."""
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )


def make_record_versions(spark, *rows):
    df = spark.createDataFrame(rows, "k int, value string, line_no int, seen int")
    return df.withColumns({"landed_at": lit(0), "source_file": lit("f")})


def test_latest_keeps_entire_last_row_and_is_idempotent(spark):
    latest_df = latest(
        make_record_versions(
            spark, (1, "old", 1, 1), (1, None, 2, 1), (None, "x", 3, 1)
        ),
        "k",
    )
    assert [(row.k, row.value) for row in latest_df.collect()] == [(1, None)]
    assert latest(latest_df, "k").collect() == latest_df.collect()


@pytest.mark.parametrize(
    "keep_newer, older_offer",
    [(True, ("stored", "inserted", 1, 3)), (False, ("offered", "updated", 0, 3))],
)
@pytest.mark.parametrize("is_small", [True, False])
def test_merge(spark, keep_newer, older_offer, is_small):
    target_df = merging.mark_as_inserts(
        make_record_versions(spark, *[(k, "stored", 5, 1) for k in (1, 2, 3)])
    )
    source_df = make_record_versions(
        spark, (2, None, 9, 2), (3, "offered", 1, 2), (4, "offered", 1, 2)
    )
    matched_df = merging.resolve_matches(
        target_df, source_df, "k", keep_newer=keep_newer, add_up=["seen"]
    )
    match_lookup = Lookup(matched_df, "k", is_small)
    upserted_df = merging.get_upserted_rows(
        merging.mark_as_inserts(source_df), match_lookup
    )
    merged = (
        merging.get_retained_rows(target_df, match_lookup)
        .unionByName(upserted_df)
        .collect()
    )
    assert len(merged) == 4
    assert {
        r.k: (r.value, r.upsert_action, r.refused_offers, r.seen) for r in merged
    } == {
        1: ("stored", "inserted", 0, 1),
        2: (None, "updated", 0, 3),
        3: older_offer,
        4: ("offered", "inserted", 0, 2),
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS k", "-id AS attribute")
    joined_df = salted_join(skewed, lookup_df, "k", ["id"], how, rows_per_salt=50)
    assert_same_rows(rows_of(joined_df), rows_of(skewed.join(lookup_df, "k", how)))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, uncoalesced):
    lookup_df = spark.range(3000).selectExpr("id AS k", "-id AS attribute")
    assert max_partition_rows(skewed.join(lookup_df, "k", "left")) > 1000
    assert (
        max_partition_rows(
            salted_join(skewed, lookup_df, "k", ["id"], rows_per_salt=20)
        )
        < 400
    )


def test_fits_broadcast_uses_byte_size_not_row_count(spark):
    wide_df = spark.range(10).select(repeat(lit("x"), 1000).alias("text"))
    assert fits_broadcast(spark.range(100), limit_bytes=5000)
    assert not fits_broadcast(wide_df, limit_bytes=5000)


def test_fits_broadcast_skips_scan_for_fixed_width_rows_with_known_count(spark):
    unreadable_df = spark.range(1).select(
        raise_error("was read").cast("int").alias("k")
    )
    assert fits_broadcast(unreadable_df, row_count=100)
    assert not fits_broadcast(unreadable_df, row_count=10**9)


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [None],
        [7, 7, None],
        [-(2**63), -1, 2**63 - 2, 2**63 - 1],
        [3**n for n in range(39)],
    ],
)
def test_key_ranges_cover_every_id(spark, ids):
    df = spark.createDataFrame([(key,) for key in ids], "k bigint")
    assert (
        df.filter(build_key_range_filter(df, "k", most_ranges=3)).count()
        == df.dropna().count()
    )


def test_key_ranges_exclude_largest_gaps(spark):
    history = spark.range(100_000)
    batch = history.filter("id IN (5, 40000) OR id >= 90000 AND id % 2 = 1")
    assert (
        history.filter(build_key_range_filter(batch, "id", most_ranges=3)).count()
        == 2 + 9_999
    )


def test_rows_are_numbered_in_order_across_partitions(skewed, uncoalesced):
    numbered_df = add_row_numbers(skewed.repartition(7), ["k", "id"], "n")
    sorted_rows = sorted(
        numbered_df.collect(), key=lambda row: (row.k is not None, row.k, row.id)
    )
    assert [row.n for row in sorted_rows] == list(range(1, 3001))


def test_duplicates_are_numbered_without_gaps(skewed, uncoalesced):
    keys = skewed.select("k")
    assert sorted(row.n for row in add_row_numbers(keys, ["k"], "n").collect()) == list(
        range(1, 3001)
    )
    numbered_df = number_duplicates(keys, "n", per_task=30)
    assert sorted(row.n for row in numbered_df.filter("k IS NULL").collect()) == list(
        range(1, 1001)
    )
    assert numbered_df.count() == 3000 and max_partition_rows(numbered_df) < 500


def test_ranks_are_contiguous_across_partitions_with_one_span_per_series(
    spark, uncoalesced
):
    rows = [(i % 3, float(i), 1 + i % 7) for i in range(400)]
    frequencies = spark.createDataFrame(
        rows, "series int, value double, frequency bigint"
    )
    ranked = RankedValues(frequencies, ["series"])
    sorted_rows = [
        (series, value) for series, value, count in sorted(rows) for _ in range(count)
    ]

    unit_spans = {(offset,): Span(offset, 1) for offset in range(len(sorted_rows))}
    assert [q1 for q1, _ in ranked.quartiles(unit_spans).values()] == [
        v for _, v in sorted_rows
    ]
    for (series,), (offset, size) in ranked.between(
        dict.fromkeys(ranked.spans, (9, 200))
    ).items():
        expected = [
            row for row in sorted_rows if row[0] == series and 9 <= row[1] <= 200
        ]
        assert sorted_rows[offset : offset + size] == expected


def test_sample_is_uniform_and_varies_with_seed(spark):
    sample_a, sample_b = (
        {
            row.id
            for row in draw_sample(spark.range(4000), ["id"], 1000, seed, "n").collect()
        }
        for seed in (1, 2)
    )
    assert len(sample_a) == 1000
    assert all(
        190 < count < 310 for count in Counter(key // 1000 for key in sample_a).values()
    )
    assert 190 < len(sample_a & sample_b) < 310


@pytest.mark.parametrize("size", [1, 2, 4, 5, 5003])
def test_exact_quartiles_of_distinct_values(spark, uncoalesced, size):
    values = sorted(random.Random(seed).lognormvariate(0, 2) for seed in range(size))
    df = spark.createDataFrame([(v,) for v in [*values, None, math.nan]], "x double")
    expected = Fences(
        *(values[math.ceil(quantile * size) - 1] for quantile in (0.25, 0.75))
    )
    assert exact_fences(df, ["x"]) == {"x": expected}


def test_quantile_summaries_of_heterogeneous_batches_merge_within_rank_error(spark):
    batches = [
        range(20_000),
        range(15_000, 16_000),
        range(-7, 0),
        range(10**6, 10**6 + 5_000),
    ]
    combined_df, *remaining_dfs = (
        build_quantile_summary(
            spark.range(batch.start, batch.stop).selectExpr("double(id) AS x"), ["x"]
        )
        for batch in batches
    )
    for summary_df in remaining_dfs:
        combined_df = combined_df.union(summary_df)
    q1, q3 = fences_from_summaries(combined_df, ["x"])["x"]
    values = sorted(value for batch in batches for value in batch)
    assert is_approx_quantile(q1, values, 0.25) and is_approx_quantile(q3, values, 0.75)


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    df = spark.createDataFrame([(-2.0,), (-2.1,), (6.0,), (6.1,), (None,)], "x double")
    flags = df.select(Fences(1.0, 3.0).exclude(col("x")), Fences().exclude(col("x")))
    assert flags.collect() == [
        (flag, None) for flag in (False, True, False, True, None)
    ]


def test_normalise_handles_constant_and_all_null_columns(spark):
    rows = [(2.0, 5.0, None), (4.0, 5.0, None), (10.0, 5.0, None), (None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    normalised_df = normalise(df, df.columns).drop(*df.columns)
    assert normalised_df.collect() == [
        (value, 0.0, 0.0) for value in (0.0, 0.25, 1.0, None)
    ]


def test_summary_compaction_limits_row_count_and_preserves_quartiles(spark):
    def summarise(start: int, end: int):
        return build_quantile_summary(
            spark.range(start, end, numPartitions=1).selectExpr("double(id) x"), ["x"]
        )

    summaries = summarise(0, 0).union(summarise(0, 4000))
    for start in range(4000, 10_000, 2000):
        new_summaries = summarise(start, start + 1000).union(
            summarise(start + 1000, start + 2000)
        )
        summaries = pinned(fold_summaries(summaries.union(new_summaries)))
    q1, q3 = fences_from_summaries(summaries, ["x"])["x"]
    assert summaries.count() == 3 and abs(q1 - 2500) < 30 and abs(q3 - 7500) < 30
