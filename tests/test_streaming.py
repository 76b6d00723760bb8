"""Check that streaming results are independent of batch boundaries, arrival order and replays."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, select_columns, rows_of, run_sql
from tiffin.queries import common, streams
from tiffin.schemas import ORDERS, REVIEWS
from tiffin.sources.recorded import read_feed
from tiffin.sources.replay import stream_in_turn
from tiffin.streaming import live_tables


@pytest.fixture
def folder(data_sets) -> str:
    return data_sets["awkward"]


def stream_newest_first(spark, folder, feed):
    feed_df = read_feed(spark, folder, feed)
    is_recent = col("landed_at") >= "2024-03-01"
    return stream_in_turn([feed_df.filter(is_recent), feed_df.filter(~is_recent)])


def test_current_orders_with_out_of_order_batches(spark, folder, warehouse):
    orders_df, batches = stream_newest_first(spark, folder, ORDERS)
    for _ in batches:
        live_tables.maintain_current_orders(orders_df, warehouse).awaitTermination()
    expected = run_sql(folder, streams.STREAM_CURRENT_ORDERS_SQL)
    assert_same_rows(
        select_columns(rows_of(warehouse.table(ORDERS.silver)), expected[0]), expected
    )


def test_cuisine_counters_with_processing_time_trigger(spark, folder, warehouse):
    orders_df, batches = stream_newest_first(spark, folder, ORDERS)
    restaurants_df = common.read_current_restaurants(spark, folder)
    query = live_tables.maintain_cuisine_counters(
        orders_df, restaurants_df, warehouse, "100 milliseconds"
    )
    try:
        for _ in batches:
            query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(folder, streams.STREAM_CUISINE_COUNTERS_SQL)
    assert_same_rows(rows_of(warehouse.table(live_tables.CUISINE_COUNTERS)), expected)


@pytest.mark.parametrize("reviews_first", [True, False])
def test_joins_orders_to_reviews_when_one_stream_lags(
    spark, folder, warehouse, reviews_first
):
    orders_df, order_batches = stream_in_turn([read_feed(spark, folder, ORDERS)])
    reviews_df, review_batches = stream_newest_first(spark, folder, REVIEWS)
    batch_iterators = [order_batches, review_batches]
    for batches in reversed(batch_iterators) if reviews_first else batch_iterators:
        for _ in batches:
            live_tables.maintain_reviewed_orders(
                orders_df, reviews_df, warehouse
            ).awaitTermination()
    matches_df = warehouse.table(live_tables.REVIEWED_ORDERS).drop("date_key")
    assert_same_rows(
        rows_of(matches_df), run_sql(folder, streams.STREAM_ORDER_REVIEW_MATCH_SQL)
    )
