"""Tests for landing file I/O on disk. All data, including corrupt lines, is synthetic."""

import json
import random
from datetime import datetime

import pytest
from tests.support import as_csv, write_landing_file, select_columns, order, rows_of
from tiffin.execution import pinned
from tiffin.schemas import ORDER_FIELDS, ORDERS, RESTAURANTS, REVIEWS


def read_all(zone, feed) -> list[dict]:
    rows = rows_of(zone.read(feed, zone.listing(feed)))
    return sorted(rows, key=lambda row: (row["source_file"], row["line_no"]))


def test_lineage_columns_come_from_file_metadata(zone):
    write_landing_file(zone, ORDERS, "a b+c%20[1].csv", [order(1), order(2)], hour=5)
    write_landing_file(
        zone, ORDERS, "deeper/z.csv", "﻿" + as_csv([order(3)], ORDER_FIELDS), hour=4
    )
    write_landing_file(zone, ORDERS, "notes.txt", "not a feed")

    rows = read_all(zone, ORDERS)
    assert select_columns(rows, ORDER_FIELDS) == [order(1), order(2), order(3)]
    assert [(row["source_file"], row["line_no"], row["landed_at"]) for row in rows] == [
        ("orders/a b+c%20[1].csv", 1, datetime(2024, 3, 20, 5)),
        ("orders/a b+c%20[1].csv", 2, datetime(2024, 3, 20, 5)),
        ("orders/deeper/z.csv", 1, datetime(2024, 3, 20, 4)),
    ]
    listed_paths = {file.file_path for file in zone.listing(ORDERS).collect()}
    assert {row["_source_file"] for row in rows} == listed_paths


@pytest.mark.parametrize("new_files", [500, 501])
def test_opens_only_selected_files_regardless_of_file_count(zone, new_files):
    excluded_path = write_landing_file(
        zone, ORDERS, "overwritten.csv", "wrong,header\n1,2\n", hour=3
    )
    for i in range(new_files):
        write_landing_file(zone, ORDERS, f"new {i}.csv", [order(i)], hour=2)
    selected_files_df = pinned(zone.listing(ORDERS).filter("hour(modified_at) = 2"))
    write_landing_file(
        zone, ORDERS, "landed since the listing.csv", [order(-1)], hour=5
    )

    orders_df = zone.read(ORDERS, selected_files_df)
    excluded_path.unlink()
    assert sorted(row.order_id for row in orders_df.collect()) == list(range(new_files))


def test_line_numbers_continue_across_arrow_batches(zone, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    for i in range(30):
        write_landing_file(
            zone, ORDERS, f"{i}.csv", [order(n, weather="a\nb") for n in range(1, 11)]
        )
    rows = read_all(zone, ORDERS)
    assert len(rows) == 300 and all(row["line_no"] == row["order_id"] for row in rows)


def test_large_file_is_split_into_partitions_with_contiguous_line_numbers(
    zone, settings, capsys
):
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_landing_file(
        zone, ORDERS, "large.csv", [order(order_id) for order_id in range(1, 1001)]
    )
    orders_df = zone.read(ORDERS, zone.listing(ORDERS))
    orders_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out
        and orders_df.rdd.getNumPartitions() > 5
    )
    assert sorted(orders_df.select("line_no", "order_id").collect()) == [
        (n, n) for n in range(1, 1001)
    ]


@pytest.mark.parametrize("split_bytes", ["37", "128MB"])
def test_quoted_fields_are_preserved_across_split_boundaries(
    zone, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(1)
    fragments = ['"', ",", "\n", "\r\n", "\r", "\n\n", " é", "\\", "1,2,no record,3\n"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 30]))) for _ in range(12)
    ]
    extra_column = "a note\nwhose name runs over\nmore than one split"
    reviews = [
        {
            "review_id": n,
            "order_id": n,
            "review_text": text,
            "liked": " Yes ",
            extra_column: "x",
        }
        for n, text in enumerate(texts, 1)
    ]
    write_landing_file(
        zone, REVIEWS, "crlf.csv", "\r\n" * 25 + as_csv(reviews, reviews[0]) + "\r\n"
    )
    write_landing_file(
        zone, REVIEWS, "lf.csv", 'review_id,review_text\n1,a 12" pie\n\n2,"a\r\nb"'
    )

    *rows, bare_quote_row, multiline_row = read_all(zone, REVIEWS)
    assert select_columns(rows, REVIEWS.fields) == select_columns(
        reviews, REVIEWS.fields
    )
    assert all(
        row["line_no"] == row["review_id"]
        for row in [*rows, bare_quote_row, multiline_row]
    )
    assert all(row["extra_columns"] == {extra_column: "x"} for row in rows)
    assert (bare_quote_row["review_text"], multiline_row["review_text"]) == (
        'a 12" pie',
        "a\r\nb",
    )


def test_unterminated_quote_yields_one_corrupt_record(zone, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    write_landing_file(
        zone, REVIEWS, "a.csv", 'review_id,liked\n1,yes\n2,"yes\n' + "3,no\n" * 100
    )
    assert [row["_fault"] for row in read_all(zone, REVIEWS)] == [
        None,
        "too_many_fields",
    ]


def test_schema_is_enforced_and_corrupt_records_keep_raw_text(zone):
    lines = ["1,2,,,,,,,,,", "2,abc,,,,,,,,,", "3", "4,1e999,,,,,,,,,"]
    write_landing_file(
        zone, ORDERS, "a.csv", "\n".join([",".join(ORDER_FIELDS), *lines])
    )
    rows = read_all(zone, ORDERS)
    assert [row["_corrupt_record"] for row in rows] == [None, *lines[1:]]
    assert [row["_fault"] for row in rows] == [
        None,
        "bad_number",
        "too_few_fields",
        "bad_number",
    ]
    assert isinstance(rows[0]["distance_km"], float)


def test_reordered_columns_are_resolved_by_name(zone):
    write_landing_file(
        zone, ORDERS, "shuffled.csv", as_csv([order(1)], reversed(ORDER_FIELDS))
    )
    assert select_columns(read_all(zone, ORDERS), ORDER_FIELDS) == [order(1)]


def test_invalid_file_yields_one_row_with_error_reason(zone):
    for i, content in enumerate(
        ["", "\n\r\n", "Order_ID\n" + "1\n" * 2000, "order_id\n"]
    ):
        write_landing_file(zone, ORDERS, f"{i}.csv", content)
    rows = select_columns(
        read_all(zone, ORDERS), ["source_file", "line_no", "_fault", "_corrupt_record"]
    )
    assert [list(row.values()) for row in rows] == [
        ["orders/0.csv", 0, "empty_file", None],
        ["orders/1.csv", 0, "empty_file", None],
        ["orders/2.csv", 0, "no_key_column", "Order_ID"],
    ]


def test_reads_restaurants_from_json_arrays(zone):
    records = [
        {"restaurant_id": 1, "cost_for_two": 40},
        {"restaurant_id": 2, "cost_for_two": 0.5},
    ]
    write_landing_file(
        zone, RESTAURANTS, "catalogue.json", json.dumps(records, indent=2)
    )
    assert select_columns(read_all(zone, RESTAURANTS), records[0]) == records


def test_type_mismatch_nulls_field_and_malformed_json_yields_one_corrupt_record(zone):
    records = [{"restaurant_id": 1, "votes": "many"}, {"restaurant_id": 2, "votes": 3}]
    write_landing_file(zone, RESTAURANTS, "a.json", json.dumps(records, indent=2))
    write_landing_file(zone, RESTAURANTS, "b.json", '[{"restaurant_id": 3},\n{')

    columns = ["source_file", "line_no", "restaurant_id", "votes", "_corrupt_record"]
    assert [
        list(row.values())
        for row in select_columns(read_all(zone, RESTAURANTS), columns)
    ] == [
        ["restaurants/a.json", 1, 1, None, None],
        ["restaurants/a.json", 2, 2, 3, None],
        ["restaurants/b.json", 1, None, None, '[{"restaurant_id": 3},\n{'],
    ]
