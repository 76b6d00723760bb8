"""Tests for randomised steps: any output is valid if it is unbiased, complete and reproducible."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import get_latest_rows, read_table_rows
from tiffin.queries.common import AS_OF
from tiffin.sources.recorded import read_table


def sort_by_file_and_line(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["source_file"], row["line_no"]))


def to_multiset(rows) -> Counter:
    return Counter(frozenset(row.items()) for row in rows)


@pytest.mark.parametrize(
    "name, limit", [("sample_restaurants", 1000), ("number_restaurants", math.inf)]
)
def test_restaurants_get_sequential_ids_and_first_cuisine(run, tables, name, limit):
    listings = read_table_rows(tables, "raw_restaurants")
    for listing in listings:
        cuisines = listing.pop("cuisines")
        listing["cuisine"] = cuisines and cuisines.split(",")[0].strip()
        listing["source_restaurant_id"] = listing.pop("restaurant_id")

    restaurants = [dict(row) for row in run(name, tables)]
    new_ids = sorted(restaurant.pop("restaurant_id") for restaurant in restaurants)
    assert new_ids == list(range(1, min(len(listings), limit) + 1))
    assert to_multiset(restaurants) <= to_multiset(listings)


def test_deliveries_are_assigned_uniformly_to_sampled_restaurants(run, tables):
    deliveries = read_table_rows(tables, "raw_deliveries")
    ids = range(1, min(len(read_table_rows(tables, "raw_restaurants")), 1000) + 1)
    linked = run("assign_restaurants", tables)
    assert [row["order_id"] for row in sort_by_file_and_line(linked)] == [
        row["order_id"] for row in sort_by_file_and_line(deliveries)
    ]
    counts = Counter(row["restaurant_id"] for row in linked)
    mean = len(linked) / max(len(ids), 1)
    assert set(counts) <= set(ids)
    assert all(
        abs(counts[restaurant_id] - mean) <= 6 * math.sqrt(mean) + 6
        for restaurant_id in ids
    )


def test_order_dates_are_round_robin_and_hours_match_time_of_day(run, tables):
    orders = sort_by_file_and_line(run("synthesize_order_times", tables))
    assert len(orders) == len(read_table_rows(tables, "raw_deliveries"))
    hours = {
        "Morning": (6, 11),
        "Afternoon": (12, 16),
        "Evening": (17, 20),
        "Night": (21, 23),
    }
    for index, row in enumerate(orders):
        assert (
            row["order_date"]
            == row["order_ts"].date()
            == AS_OF - timedelta(21 - index % 21)
        )
        assert (row["hour_from"], row["hour_to"]) == hours.get(
            row["time_of_day"], (8, 22)
        )
        assert row["hour_from"] <= row["order_ts"].hour <= row["hour_to"]
        assert row["order_ts"].second == 0


def test_reviews_are_linked_to_deliveries_without_replacement(run, tables):
    reviews = sort_by_file_and_line(read_table_rows(tables, "raw_reviews"))
    deliveries = sort_by_file_and_line(read_table_rows(tables, "raw_deliveries"))
    linked = sorted(
        run("link_reviews_to_orders", tables), key=lambda row: row["review_id"]
    )
    assert [
        (r["review_id"], r["review_text"], r["liked"], r["is_linked"]) for r in linked
    ] == [
        (review_id, review["review"], review["liked"], review_id <= len(deliveries))
        for review_id, review in enumerate(reviews, 1)
    ]
    assigned_ids = [review["order_id"] for review in linked if review["is_linked"]]
    available_ids = [delivery["order_id"] for delivery in deliveries]
    assert Counter(assigned_ids) <= Counter(available_ids)
    assert len(assigned_ids) < 20 or assigned_ids != available_ids[: len(assigned_ids)]
    assert all(row["order_id"] is None for row in linked if not row["is_linked"])


def test_sampled_reviews_are_distinct_current_reviews(run, tables):
    reviews = get_latest_rows(read_table_rows(tables, "landing_reviews"), "review_id")
    sample = run("sample_reviews", tables)
    assert [row["sample_no"] for row in sample] == list(
        range(1, min(len(reviews), 10) + 1)
    )
    sample_counts, current_counts = (
        Counter((row["review_id"], row["order_id"], row["review_text"]) for row in rows)
        for rows in (sample, reviews)
    )
    assert sample_counts <= current_counts


def test_manifest_describes_each_dataset(run, tables):
    entries = {entry["dataset"]: entry for entry in run("source_manifest", tables)}
    assert len(entries) == 3
    for dataset, entry in entries.items():
        rows = read_table_rows(tables, f"landing_{dataset.partition('_')[0]}")
        assert entry["row_count"] == len(rows)
        assert entry["file_count"] == len({row["source_file"] for row in rows})
        assert entry["last_landed_at"] == max(
            (row["landed_at"] for row in rows), default=None
        )
        assert (entry["adaptation"] is None) == (dataset == "restaurants")
