"""Tests for the large-input code paths of loads: identical results with less shuffled data."""

import gzip
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, rows_of
from tiffin import queries
from tiffin.execution import pinned
from tiffin.folders import unique_name
from tiffin.operators.joins import Lookup
from tiffin.operators.sieves import Sieve
from tiffin.operators.versions import earliest, latest
from tiffin.plans import gold, loads, silver
from tiffin.plans.withdrawal import withdraw_files
from tiffin.reports.audit import reconcile_fact_with_bronze
from tiffin.schemas import ORDERS, RESTAURANTS, REVIEWS
from tiffin.sources import replay
from tiffin.sources.recorded import RecordedZone

ORDER_COUNT = 4000
TEXT_BYTES = ORDER_COUNT * 1024

LOADS = [
    "incremental_load",
    "incremental_restart",
    "file_arrival_stream",
    "incremental_equals_full",
    "full_load_then_increment",
    "late_review_refresh",
    "full_load",
    "gold_partial_refresh",
    "rerun_without_new_files",
    "layer_audit",
    "dashboard_refresh",
    "order_version_history",
    "dedup_orders",
    "withdraw_order_files",
    "delivery_time_effects",
]


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Return a function that forces the large-input code paths and disables auto-broadcast."""

    def enable() -> None:
        monkeypatch.setattr("tiffin.operators.sieves.MANY_ROWS", 1)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    return enable


@contextmanager
def recording_stages(spark) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = unique_name()
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    stage_metrics.extend(map(store.lastStageAttempt, stage_ids))


@contextmanager
def shuffling_less_than(spark, most_bytes: float) -> Iterator[None]:
    with recording_stages(spark) as stages:
        yield
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < most_bytes


@contextmanager
def shuffling_fewer_rows_than(spark, most_rows: float) -> Iterator[None]:
    with recording_stages(spark) as stages:
        yield
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < most_rows


def make_reviews(spark, ids: range, liked: str, file: str = "1.csv"):
    """Build synthetic reviews whose review_id equals their order_id."""
    ids_df = spark.range(ids.start, ids.stop, ids.step)
    reviews = ids_df.selectExpr(
        "id AS review_id", "id AS order_id", f"'{liked}' AS liked"
    )
    return with_landing_metadata(reviews, REVIEWS, file)


def make_wide_orders(
    spark, first_id: int = 0, file: str = "1.csv", count: int = ORDER_COUNT
):
    """Build synthetic orders, each with 1,024 characters of incompressible text."""
    hash_exprs = ", ".join(f"sha2(concat(id, '-{part}'), 512)" for part in range(8))
    df = spark.range(first_id, first_id + count, numPartitions=2).selectExpr(
        "id AS order_id",
        f"concat({hash_exprs}) AS weather",
        "id % 7 AS restaurant_id",
        "concat('2024-03-0', id % 3 + 1, ' 09:00:00') AS order_ts",
    )
    return pinned(with_landing_metadata(df, ORDERS, file))


def with_landing_metadata(df, feed, file: str = "1.csv"):
    columns = (
        (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in feed.fields.items()
    )
    return df.select(*columns).selectExpr(
        "*",
        f"'{file}' AS source_file",
        f"{feed.key} AS line_no",
        "TIMESTAMP_NTZ '2024-03-20' AS landed_at",
    )


@pytest.mark.parametrize("name", LOADS)
def test_large_input_path_matches_default_path(
    spark, data_sets, run, as_if_large, name
):
    expected = run(name, data_sets["awkward"])
    as_if_large()
    assert_same_rows(
        rows_of(queries.available()[name](spark, data_sets["awkward"])), expected
    )


@pytest.mark.parametrize("most_rows", [0, 1000])
def test_lookup_matches_left_join_regardless_of_prefilter_saturation(spark, most_rows):
    fact_df = spark.range(-500, 2500).selectExpr("nullif(id, 0) AS k", "id")
    lookup_df = spark.range(0, 3000, 5).selectExpr("int(id) AS k", "id * 2 AS value")
    joined_df = Lookup(lookup_df, "k", most_rows=most_rows).attach(fact_df)
    assert_same_rows(rows_of(joined_df), rows_of(fact_df.join(lookup_df, "k", "left")))


def test_incremental_load_shuffles_only_matched_and_reviewed_orders(
    spark, warehouse, as_if_large
):
    as_if_large()
    reviews = spark.range(0, ORDER_COUNT, 50).selectExpr(
        "id AS review_id", "id AS order_id"
    )
    batches = make_wide_orders(spark), make_wide_orders(
        spark, ORDER_COUNT - 40, "2.csv"
    )
    with shuffling_less_than(spark, TEXT_BYTES / 2):
        for batch in batches:
            feed_dfs = {ORDERS: batch, REVIEWS: with_landing_metadata(reviews, REVIEWS)}
            release = queries.common.load_to_gold(warehouse, feed_dfs)
    counts = release.written[ORDERS.silver]
    assert (counts["rows"], counts["updated"]) == (2 * ORDER_COUNT - 40, 40)


def test_large_file_list_is_applied_by_excluding_unlisted_files(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(
        "tiffin.operators.joins.fits_broadcast", lambda df, _: df.count() < 9
    )
    orders = make_wide_orders(spark).union(
        make_wide_orders(spark, file="unlisted.csv", count=5)
    )
    files = spark.range(20).selectExpr("concat(id, '.csv') AS file_path")
    with shuffling_less_than(spark, TEXT_BYTES / 10):
        result = RecordedZone({ORDERS: orders}).read(ORDERS, files).collect()
    assert [row.source_file for row in result] == ["1.csv"] * ORDER_COUNT


def test_replay_writes_gzip_files_that_round_trip(spark, zone):
    orders = make_wide_orders(spark, count=10)
    replay.land(zone, ORDERS, orders)
    files = list(Path(zone.root.removeprefix("file:")).rglob("part-*"))
    assert files and all(gzip.decompress(file.read_bytes()) for file in files)
    result_df = zone.read(ORDERS, zone.listing(ORDERS))
    assert_same_rows(rows_of(result_df.select(orders.columns)), rows_of(orders))


def test_audit_detects_stale_cuisine_without_shuffling_orders_by_restaurant(
    spark, warehouse, monkeypatch, settings
):
    restaurants = spark.range(500).selectExpr(
        "id AS restaurant_id", "'Soup' AS cuisine"
    )
    feed_dfs = {
        ORDERS: make_wide_orders(spark),
        RESTAURANTS: with_landing_metadata(restaurants, RESTAURANTS),
    }
    loads.increment(RecordedZone(feed_dfs), warehouse, list(feed_dfs))
    updates = with_landing_metadata(
        restaurants.filter("restaurant_id = 3").drop("cuisine"), RESTAURANTS, "2.csv"
    )
    loads.update_bronze(RecordedZone({RESTAURANTS: updates}), warehouse, [RESTAURANTS])

    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr(
        "tiffin.operators.joins.fits_broadcast", lambda df, _: df.count() < 99
    )
    with shuffling_less_than(spark, 3 * TEXT_BYTES):
        days = reconcile_fact_with_bronze(warehouse.current()).collect()
    assert sum(day.differing_orders for day in days) == len(range(3, ORDER_COUNT, 7))


def test_recleaning_does_not_shuffle_existing_orders(spark, warehouse, as_if_large):
    as_if_large()
    loads.increment(
        RecordedZone({ORDERS: make_wide_orders(spark)}), warehouse, [ORDERS]
    )
    late_orders = make_wide_orders(spark, ORDER_COUNT - 10, "2.csv", count=50)
    loads.update_bronze(RecordedZone({ORDERS: late_orders}), warehouse, [ORDERS])
    with shuffling_less_than(spark, TEXT_BYTES / 2), warehouse.next_release() as draft:
        silver.load(
            draft, {ORDERS: late_orders}, reclean_under=silver.current_fences(draft)
        )
    counts = draft.written[ORDERS.silver]
    assert (counts["inserted"], counts["updated"]) == (40, ORDER_COUNT)


@pytest.mark.parametrize("choose, from_resent", [(latest, 40), (earliest, 0)])
def test_deduplication_ranks_only_rows_with_duplicate_keys(
    spark, as_if_large, choose, from_resent
):
    as_if_large()
    orders = make_wide_orders(spark).union(
        make_wide_orders(spark, file="2.csv", count=40)
    )
    with shuffling_less_than(spark, TEXT_BYTES / 10):
        deduplicated = choose(orders, "order_id").collect()
    assert sorted(row.order_id for row in deduplicated) == list(range(ORDER_COUNT))
    assert sum(row.source_file == "2.csv" for row in deduplicated) == from_resent


def test_file_withdrawal_does_not_shuffle_other_orders(
    spark, warehouse, monkeypatch, settings
):
    monkeypatch.setattr("tiffin.operators.sieves.MANY_ROWS", 1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    orders = make_wide_orders(spark).union(
        make_wide_orders(spark, ORDER_COUNT - 10, "2.csv", count=50)
    )
    loads.increment(RecordedZone({ORDERS: orders}), warehouse, [ORDERS])
    with shuffling_less_than(spark, TEXT_BYTES / 2):
        withdraw_files(warehouse, spark.sql("SELECT '2.csv' AS file_path"))
    counts_by_file = warehouse.table(ORDERS.silver).groupBy("source_file").count()
    assert counts_by_file.collect() == [("1.csv", ORDER_COUNT)]


def test_task_count_scales_with_key_count(spark, as_if_large, monkeypatch):
    as_if_large()
    monkeypatch.setattr("tiffin.operators.sieves._KEYS_PER_TASK", 200, raising=False)
    orders = make_wide_orders(spark).union(
        make_wide_orders(spark, file="2.csv", count=40)
    )
    with recording_stages(spark) as stages:
        assert latest(orders, "order_id").count() == ORDER_COUNT
    assert (
        0
        < max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= 200
    )


def test_gold_refresh_aggregates_reviews_once_and_shuffles_only_rated_orders(
    spark, warehouse, as_if_large
):
    as_if_large()
    unlabelled = make_reviews(spark, range(40, ORDER_COUNT), "maybe")
    feed_dfs = {
        ORDERS: make_wide_orders(spark),
        REVIEWS: make_reviews(spark, range(40), "yes").union(unlabelled),
    }
    with warehouse.next_release(new_run=True) as draft:
        silver.load(draft, feed_dfs)
    with shuffling_fewer_rows_than(spark, 1.5 * ORDER_COUNT):
        loads.update_gold(warehouse)
    liked_counts = warehouse.table(gold.FACT_ORDERS).groupBy("liked").count()
    assert dict(liked_counts.collect()) == {1: 40, None: ORDER_COUNT - 40}


def test_initial_load_checks_for_duplicate_orders_once(spark, warehouse, as_if_large):
    as_if_large()
    orders = make_wide_orders(spark).union(
        make_wide_orders(spark, file="2.csv", count=40)
    )
    with shuffling_fewer_rows_than(
        spark, 1.5 * ORDER_COUNT
    ), warehouse.next_release() as draft:
        silver.rebuild(draft, {ORDERS: orders})
    counts_by_file = warehouse.table(ORDERS.silver).groupBy("source_file").count()
    assert dict(counts_by_file.collect()) == {"1.csv": ORDER_COUNT - 40, "2.csv": 40}


def test_late_reviews_resolve_dates_without_shuffling_other_orders(
    spark, warehouse, as_if_large
):
    feed_dfs = {
        ORDERS: make_wide_orders(spark),
        REVIEWS: make_reviews(spark, range(30), "yes"),
    }
    with warehouse.next_release(new_run=True) as draft:
        silver.load(draft, feed_dfs)
    as_if_large()
    late_reviews = make_reviews(spark, range(1, 60, 3), "no", "2.csv")
    with shuffling_fewer_rows_than(
        spark, ORDER_COUNT / 2
    ), warehouse.next_release() as draft:
        assert silver.load_reviews(draft, late_reviews) == {20240302}


def test_prefilter_is_built_with_one_key_only_shuffle(spark):
    key_count = 100_000
    with recording_stages(spark) as stages:
        Sieve.of(spark.range(key_count), key_count).blocks.collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) == key_count
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 8 * key_count
