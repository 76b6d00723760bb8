"""Tests for loads from landing files on disk. All data, including corrupt lines, is synthetic."""

import json
import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import as_csv, assert_same_rows, write_landing_file, order, rows_of
from tiffin.plans import gold, loads, uploads, upserts
from tiffin.plans.withdrawal import withdraw_files
from tiffin.reports.audit import reconcile_fact_with_bronze, layer_row_counts
from tiffin.schemas import ORDER_FIELDS, ORDERS, OUTLIER_FLAGS, RESTAURANTS, REVIEWS
from tiffin.sources.uploads import read_folder
from tiffin.sources.warehouse import Draft, Warehouse

GOLD_TABLES = (gold.FACT_ORDERS, gold.DAILY_SUMMARY, gold.DIM_DATE, gold.DIM_RESTAURANT)


def make_review(review_id: int, order_id: int, liked: str) -> dict:
    return {"review_id": review_id, "order_id": order_id, "liked": liked}


def make_catalogue_json(**cuisines: int) -> str:
    return json.dumps(
        [{"restaurant_id": n, "cuisine": name} for name, n in cuisines.items()]
    )


def orders_by_day(warehouse: Warehouse) -> dict:
    summary = warehouse.table(gold.DAILY_SUMMARY).collect()
    return {day.date_key and day.date_key % 100: day.total_orders for day in summary}


def test_incremental_loads_match_full_load_and_rewrite_only_changed_partitions(
    spark, zone, warehouse, tmp_path
):
    daily_orders = [order(n, day=n, restaurant_id=n) for n in range(1, 8)]
    write_landing_file(zone, ORDERS, "1.csv", daily_orders, hour=5)
    write_landing_file(
        zone, REVIEWS, "1.csv", [make_review(1, 2, "yes"), make_review(2, 9, "no")]
    )
    write_landing_file(zone, RESTAURANTS, "1.json", make_catalogue_json(Soup=4, Pie=6))
    loads.increment(zone, warehouse)
    before = warehouse.current()

    write_landing_file(
        zone, ORDERS, "moved.csv", [order(1, day=9), order(9, day=None)], hour=6
    )
    write_landing_file(
        zone, ORDERS, "older, but late.csv", [order(5, day=5, distance_km=99.0)], hour=4
    )
    write_landing_file(zone, REVIEWS, "moved.csv", [make_review(1, 3, "yes")], hour=1)
    write_landing_file(
        zone, RESTAURANTS, "2.json", make_catalogue_json(Stew=4, Pie=6), hour=1
    )
    metrics = loads.increment(zone, warehouse)

    assert (
        metrics["silver_orders"]["inserted"],
        metrics["silver_orders"]["updated"],
    ) == (1, 1)
    rewritten_partitions = warehouse.current().rewritten_since(before, gold.FACT_ORDERS)
    assert rewritten_partitions == {20240301, 20240302, 20240303, 20240309, -20240318}
    assert 1 not in orders_by_day(warehouse)

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    loads.full_load(zone, rebuilt)
    for table in GOLD_TABLES:
        incremental_df, full_df = (
            w.table(table).drop(*OUTLIER_FLAGS.values()) for w in (warehouse, rebuilt)
        )
        assert_same_rows(rows_of(incremental_df), rows_of(full_df))


def test_full_load_overwrites_tables_and_marks_all_files_processed(zone, warehouse):
    write_landing_file(
        zone, ORDERS, "1.csv", as_csv([order(1), order(None)], ORDER_FIELDS) + "2,abc\n"
    )
    write_landing_file(zone, ORDERS, "header only.csv", [])
    assert loads.full_load(zone, warehouse) == loads.full_load(zone, warehouse)

    assert warehouse.table(ORDERS.bronze).count() == 2
    assert orders_by_day(warehouse) == {1: 1}
    assert [row.reason for row in warehouse.table(ORDERS.rejected).collect()] == [
        "null_key"
    ]
    quarantined = warehouse.table(ORDERS.quarantine).select(
        "line_no", "reason", "raw_record"
    )
    assert quarantined.collect() == [(3, "too_few_fields", "2,abc")]
    null_rates = warehouse.table(loads.NULL_RATES).select("column_name", "null_rate")
    assert dict(null_rates.collect()) == dict.fromkeys(ORDER_FIELDS, 0) | {
        "order_id": 0.5
    }

    write_landing_file(zone, ORDERS, "1.csv", [order(7)], hour=9)
    release_number = warehouse.current().number
    assert loads.increment(zone, warehouse) == {} == loads.catch_up(zone, warehouse)
    assert warehouse.current().number == release_number


def test_header_only_file_is_recorded_and_skips_silver_and_gold(zone, warehouse):
    loads.increment(zone, warehouse, [ORDERS])
    write_landing_file(zone, ORDERS, "header only.csv", [])
    metrics = loads.increment(zone, warehouse, [ORDERS])
    assert metrics == {ORDERS.bronze: {"rows": 0}, ORDERS.ledger: {"rows": 1}}


def test_incremental_load_recovers_from_crash_after_any_write(
    zone, warehouse, monkeypatch
):
    write_landing_file(zone, ORDERS, "1.csv", [order(1, day=1), order(2, day=2)])
    loads.increment(zone, warehouse, [ORDERS])
    write_landing_file(zone, ORDERS, "2.csv", [order(1, day=3), order(None)], hour=1)

    crash_points = [ORDERS.bronze, ORDERS.silver, gold.FACT_ORDERS, gold.DAILY_SUMMARY]
    original_write = Draft._write

    def write_then_crash(draft, name, *args):
        original_write(draft, name, *args)
        if crash_points[:1] == [name]:
            raise ConnectionError(crash_points.pop(0))

    monkeypatch.setattr(Draft, "_write", write_then_crash)
    while crash_points:
        with pytest.raises(ConnectionError):
            loads.increment(zone, warehouse, [ORDERS])
        assert orders_by_day(warehouse) == {1: 1, 2: 1}

    loads.increment(zone, warehouse, [ORDERS])
    assert orders_by_day(warehouse) == {2: 1, 3: 1}
    counts = [
        warehouse.table(t).count()
        for t in (ORDERS.ledger, ORDERS.bronze, ORDERS.rejected)
    ]
    assert counts == [2, 4, 1]


def test_cuisine_update_is_visible_in_fact_table_without_rewrite(
    spark, zone, warehouse
):
    warehouse = Warehouse(spark, warehouse.root, namespace="cuisines")
    write_landing_file(
        zone, ORDERS, "1.csv", [order(1, day=1), order(2, day=2, restaurant_id=2)]
    )
    write_landing_file(zone, REVIEWS, "1.csv", [make_review(1, 2, "yes")])
    write_landing_file(zone, RESTAURANTS, "1.json", make_catalogue_json(Soup=1, Pie=2))
    loads.increment(zone, warehouse)
    write_landing_file(
        zone, RESTAURANTS, "2.json", make_catalogue_json(Soup=1, Tart=2), hour=1
    )

    metrics = loads.increment(zone, warehouse)
    assert gold.FACT_ORDERS not in metrics and gold.DAILY_SUMMARY not in metrics
    for fact_df in warehouse.table(gold.FACT_ORDERS), spark.table(
        f"cuisines.{gold.FACT_ORDERS}"
    ):
        result_df = fact_df.select("order_id", "cuisine", "liked")
        assert sorted(result_df.collect()) == [(1, "Soup", None), (2, "Tart", 1)]


def test_duplicate_and_stale_rows_rewrite_no_fact_partitions(zone, warehouse):
    write_landing_file(
        zone, ORDERS, "1.csv", [order(n, day=n) for n in (1, 2, 3, 4)], hour=5
    )
    write_landing_file(
        zone,
        REVIEWS,
        "1.csv",
        [make_review(1, 3, "yes"), make_review(2, 4, "no")],
        hour=5,
    )
    loads.increment(zone, warehouse)

    write_landing_file(zone, ORDERS, "sent again.csv", [order(1, day=1)], hour=6)
    write_landing_file(zone, ORDERS, "older.csv", [order(2, day=9)], hour=4)
    write_landing_file(
        zone, REVIEWS, "sent again.csv", [make_review(1, 3, "TRUE")], hour=6
    )
    write_landing_file(zone, REVIEWS, "older.csv", [make_review(2, 1, "yes")], hour=4)
    metrics = loads.increment(zone, warehouse)
    assert ORDERS.silver in metrics and not metrics.keys() & GOLD_TABLES


def test_undated_correction_rewrites_only_affected_weekly_partitions(zone, warehouse):
    for month in range(1, 7):
        mtime = datetime(2023, month, 15, 12).timestamp()
        os.utime(
            write_landing_file(zone, ORDERS, f"{month}.csv", [order(month, None)]),
            (mtime, mtime),
        )
    loads.increment(zone, warehouse, [ORDERS])
    before = warehouse.current()
    write_landing_file(zone, ORDERS, "correction.csv", [order(2, None, weather="Fog")])
    metrics = loads.increment(zone, warehouse, [ORDERS])

    for table in ORDERS.silver, gold.FACT_ORDERS:
        assert warehouse.current().rewritten_since(before, table) == {
            -20230213,
            -20240318,
        }
        assert metrics[table]["rows"] == 1
    assert orders_by_day(warehouse) == {None: 6}


def test_catch_up_after_incremental_load_normalises_all_rows(
    zone, warehouse, monkeypatch
):
    write_landing_file(
        zone, ORDERS, "1.csv", [order(1, distance_km=0.0), order(2, distance_km=3.0)]
    )
    loads.full_load(zone, warehouse)
    write_landing_file(zone, ORDERS, "2.csv", [order(3, distance_km=50.0)])
    loads.increment(zone, warehouse, [ORDERS])

    monkeypatch.setattr(
        upserts, "cached", lambda _: pytest.fail("A whole table was cached")
    )
    assert loads.catch_up(zone, warehouse, [])[ORDERS.silver]["updated"] == 3
    normalised_df = warehouse.table(ORDERS.silver).select(
        "order_id", "distance_km_norm"
    )
    assert dict(normalised_df.collect()) == {1: 0, 2: 0.06, 3: 1}
    assert loads.catch_up(zone, warehouse, []) == {}


def test_file_withdrawal_reverts_or_deletes_orders_in_every_layer(
    spark, zone, warehouse
):
    write_landing_file(zone, ORDERS, "good.csv", [order(1, day=1), order(4, day=4)])
    loads.increment(zone, warehouse, [ORDERS])
    write_landing_file(
        zone, ORDERS, "bad.csv", [order(1, day=2), order(2, day=3), order(None)], hour=1
    )
    write_landing_file(zone, ORDERS, "other.csv", [order(3, day=2)], hour=1)
    loads.increment(zone, warehouse, [ORDERS])
    before = warehouse.current()

    files = spark.createDataFrame(
        [("orders/bad.csv",), ("unknown.csv",)], "file_path string"
    )
    assert withdraw_files(warehouse, files)[ORDERS.bronze] == {"rows": 1}
    assert orders_by_day(warehouse) == {1: 1, 2: 1, 4: 1}
    assert 20240304 not in warehouse.current().rewritten_since(before, gold.FACT_ORDERS)
    tables = ORDERS.bronze, ORDERS.silver, gold.DIM_DATE, ORDERS.rejected
    assert [warehouse.table(table).count() for table in tables] == [3, 3, 3, 0]
    assert (
        withdraw_files(warehouse, files)
        == {}
        == loads.increment(zone, warehouse, [ORDERS])
    )


def test_layer_row_counts_reflect_missing_partition(zone, warehouse):
    write_landing_file(
        zone, ORDERS, "1.csv", [order(1, day=1), order(2, day=2), order(3, day=2)]
    )
    loads.full_load(zone, warehouse)
    (partition_dir,) = Path(
        warehouse.root.removeprefix("file:"), gold.FACT_ORDERS
    ).rglob("*=20240302")
    shutil.rmtree(partition_dir)
    counts = dict(layer_row_counts(warehouse.current()).drop("layer").collect())
    assert (counts[ORDERS.silver], counts[gold.FACT_ORDERS]) == (3, 1)


def test_repair_rewrites_only_partitions_with_stale_outlier_flags(zone, warehouse):
    def count_stale_flags() -> int:
        days = reconcile_fact_with_bronze(warehouse.current()).collect()
        return sum(day.stale_flag_orders for day in days)

    short_trips = [order(n, day=1, distance_km=2.0) for n in range(9)]
    write_landing_file(
        zone, ORDERS, "1.csv", [*short_trips, order(9, day=2, distance_km=9.0)]
    )
    loads.increment(zone, warehouse, [ORDERS])
    write_landing_file(
        zone, ORDERS, "2.csv", [order(n, day=3, distance_km=9.0) for n in range(10, 20)]
    )
    loads.increment(zone, warehouse, [ORDERS])
    before = warehouse.current()
    assert count_stale_flags() == 1

    loads.repair_flags(warehouse)
    assert count_stale_flags() == 0
    assert warehouse.current().rewritten_since(before, gold.FACT_ORDERS) == {20240302}
    assert loads.repair_flags(warehouse) == {}


def test_audit_detects_orders_not_yet_propagated_to_gold(zone, warehouse):
    write_landing_file(zone, ORDERS, "1.csv", [order(1, day=1), order(2, day=2)])
    loads.increment(zone, warehouse, [ORDERS])
    write_landing_file(
        zone,
        ORDERS,
        "2.csv",
        [order(2, day=2, distance_km=None), order(3, None)],
        hour=1,
    )
    loads.update_bronze(zone, warehouse, [ORDERS])

    days = reconcile_fact_with_bronze(warehouse.current()).collect()
    assert {day.date_key: day.differing_orders for day in days} == {
        20240301: 0,
        20240302: 1,
        None: 1,
    }


def test_catch_up_requires_prior_full_load(zone, warehouse):
    with pytest.raises(LookupError, match="no full load"):
        loads.catch_up(zone, warehouse)


def test_reuploaded_path_is_ignored_by_later_runs(spark, warehouse, tmp_path):
    upload = tmp_path / "uploads" / "mine.csv"
    upload.parent.mkdir()
    upload.write_bytes("weather,order_id\nGr\xeale,1\nFog,\nFog,x\n".encode("latin1"))
    uploads.load_order_uploads(read_folder(spark, str(upload.parent)), warehouse)

    assert [row.weather for row in warehouse.table(gold.FACT_ORDERS).collect()] == [
        "Grêle"
    ]
    (malformed_row,) = warehouse.table(uploads.QUARANTINED_RECORDS).collect()
    (null_key_row,) = warehouse.table(ORDERS.rejected).collect()
    assert (
        malformed_row.raw_record,
        null_key_row.line_no,
        null_key_row.source_file,
    ) == ("Fog,x", 2, malformed_row.file_path)

    upload.write_text("order_id\n2\n")
    assert (
        uploads.load_order_uploads(read_folder(spark, str(upload.parent)), warehouse)
        == {}
    )


def test_malformed_catalogues_are_quarantined(spark, warehouse, tmp_path):
    (tmp_path / "good.json").write_text(make_catalogue_json(Soup=1))
    (tmp_path / "cut.json").write_text(make_catalogue_json(Pie=2)[:-1])
    uploads.load_catalogues(read_folder(spark, str(tmp_path), "*.json"), warehouse)

    assert [row.cuisine for row in warehouse.table(gold.DIM_RESTAURANT).collect()] == [
        "Soup"
    ]
    (quarantined,) = warehouse.table(uploads.QUARANTINED_CATALOGUES).collect()
    assert quarantined.file_path.endswith("cut.json")
