"""Test which data an upsert into a silver table reads, rewrites and preserves."""

import random

import pytest
from pyspark.sql.functions import lit

from tiffin.plans.upserts import read_pruned_by_keys, upsert
from tiffin.schemas import ORDERS
from tiffin.sources.warehouse import Draft

MONTHS = (20240115, 20240215, 20240315, 20240415)
JANUARY, FEBRUARY = MONTHS[:2]


def upsert_orders(warehouse, *rows: tuple[int, int | None, int]) -> set:
    """Upsert (order_id, date_key, line_no) rows, keeping the highest line_no per order."""
    updates_df = warehouse.spark.createDataFrame(
        rows, "order_id bigint, date_key int, line_no bigint"
    )
    lineage = {"landed_at": lit(0), "source_file": lit("orders.csv")}
    with warehouse.next_release(new_run=True) as draft:
        return upsert(draft, ORDERS, updates_df.withColumns(lineage))


def read_stored_orders(warehouse) -> list[tuple]:
    orders_df = warehouse.table(ORDERS.silver).select("order_id", "date_key", "line_no")
    return sorted(map(tuple, orders_df.collect()), key=lambda row: row[0])


def rows_written(warehouse) -> int:
    return warehouse.current().written[ORDERS.silver]["rows"]


def test_partition_with_only_inserts_is_not_rewritten(warehouse):
    upsert_orders(
        warehouse, (1, JANUARY, 1), (2, JANUARY, 2), (3, FEBRUARY, 3), (4, None, 4)
    )
    assert upsert_orders(warehouse, (3, JANUARY, 5), (5, JANUARY, 6)) == {
        JANUARY,
        FEBRUARY,
    }
    assert rows_written(warehouse) == 2
    assert warehouse.current().partitions(ORDERS.silver) == {JANUARY, None}


def test_partition_with_many_small_writes_is_compacted(warehouse, monkeypatch):
    monkeypatch.setattr("tiffin.sources.warehouse.MOST_SMALL_WRITES", 2)
    for order_id in range(3):
        upsert_orders(warehouse, (order_id, JANUARY, order_id))
    assert len(warehouse.current().tables[ORDERS.silver]["folders"]) == 1
    assert read_stored_orders(warehouse) == [
        (order_id, JANUARY, order_id) for order_id in range(3)
    ]


def test_pruned_read_pushes_down_key_range_filters(spark, warehouse, capsys):
    upsert_orders(
        warehouse, *((order_id, MONTHS[order_id // 100], 1) for order_id in range(400))
    )
    keys_df = spark.createDataFrame([(7,), (390,), (391,)], "order_id bigint")
    pruned_df = read_pruned_by_keys(
        warehouse.current(), ORDERS.silver, keys_df, "order_id"
    )

    assert sorted(row.order_id for row in pruned_df.collect()) == [7, 390, 391]
    pruned_df.explain("formatted")
    assert "GreaterThanOrEqual(order_id,390)" in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_random_out_of_order_batches_keep_latest_row_per_order(
    warehouse, settings, broadcast_threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rng = random.Random(5)
    line_numbers, input_rows = iter(rng.sample(range(1000), 1000)), []
    for _ in range(4):
        batch = [
            (n, rng.choice([*MONTHS, None]), next(line_numbers))
            for n in rng.sample(range(60), 25)
        ]
        upsert_orders(warehouse, *batch)
        input_rows += batch

    latest_rows = {row[0]: row for row in sorted(input_rows, key=lambda row: row[2])}
    assert read_stored_orders(warehouse) == [
        latest_rows[order_id] for order_id in sorted(latest_rows)
    ]


def test_upsert_recovers_from_lost_shuffle_and_cache_data(
    spark, warehouse, monkeypatch
):
    upsert_orders(warehouse, (1, JANUARY, 1), (2, JANUARY, 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = Draft._write

    def write_after_executor_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(*args)

    monkeypatch.setattr(Draft, "_write", write_after_executor_loss)
    upsert_orders(warehouse, (2, FEBRUARY, 3))
    assert read_stored_orders(warehouse) == [(1, JANUARY, 1), (2, FEBRUARY, 3)]
