"""Tests comparing approximate and iterative queries against brute-force results."""

import math
from collections import defaultdict

import pytest

from tests.support import (
    assert_same_rows,
    iqr_fences,
    is_approx_quantile,
    get_latest_rows,
    parse_time,
    sorted_values,
    read_table_rows,
)
from tiffin.schemas import OUTLIER_FLAGS


def assert_valid_iqr_bounds(bounds: dict, rows: list[dict]) -> None:
    values = sorted_values(rows, bounds["column_name"])
    q1, q3, *fences = (
        bounds[name] for name in ("q1", "q3", "lower_fence", "upper_fence")
    )
    assert bounds["value_count"] == len(values)
    if values:
        assert is_approx_quantile(q1, values, 0.25) and is_approx_quantile(
            q3, values, 0.75
        )
        assert fences == pytest.approx(iqr_fences(q1, q3))
    else:
        assert [q1, q3, *fences] == [None] * 4


def test_iqr_bounds(run, tables):
    result = run("iqr_bounds", tables)
    assert sorted(bounds["column_name"] for bounds in result) == sorted(OUTLIER_FLAGS)
    for bounds in result:
        assert_valid_iqr_bounds(bounds, read_table_rows(tables, "landing_orders"))


def test_running_bounds_cover_all_rows_up_to_each_day(run, tables):
    rows = read_table_rows(tables, "landing_orders")
    result = run("running_iqr_bounds", tables)
    days = {row["landed_at"].date() for row in rows}
    assert sorted(
        (bounds["landed_date"], bounds["column_name"]) for bounds in result
    ) == sorted((day, measure) for day in days for measure in OUTLIER_FLAGS)
    for bounds in result:
        cumulative_rows = [
            row for row in rows if row["landed_at"].date() <= bounds["landed_date"]
        ]
        assert_valid_iqr_bounds(bounds, cumulative_rows)


def test_iterated_outlier_fences_match_brute_force(run, tables):
    expected = []
    for measure in OUTLIER_FLAGS:
        values, round_no = (
            sorted_values(read_table_rows(tables, "landing_orders"), measure),
            0,
        )
        while values:
            round_no += 1
            quartiles = (
                values[math.ceil(probability * len(values)) - 1]
                for probability in (0.25, 0.75)
            )
            lower, upper = iqr_fences(*quartiles)
            inliers = [value for value in values if lower <= value <= upper]
            expected.append(
                {
                    "column_name": measure,
                    "round_no": round_no,
                    "value_count": len(values),
                }
                | {"lower_fence": lower, "upper_fence": upper}
                | {"removed_count": len(values) - len(inliers)}
            )
            values = inliers if inliers != values else []
    assert_same_rows(run("iterated_outlier_fences", tables), expected)


def test_approx_distinct_restaurant_count_is_within_five_percent(run, tables):
    ids_by_group = defaultdict(list, {("all", None): []})
    for order in get_latest_rows(read_table_rows(tables, "landing_orders"), "order_id"):
        order_ts = parse_time(order["order_ts"])
        for group_key in ("all", None), (
            "day",
            order_ts and int(order_ts.strftime("%Y%m%d")),
        ):
            ids_by_group[group_key].append(order["restaurant_id"])

    result = run("approx_linked_restaurants", tables)
    assert len(result) == len(ids_by_group)
    for row in result:
        ids = ids_by_group[row["grain"], row["date_key"]]
        assert row["total_orders"] == len(ids)
        assert row["approx_restaurants"] == pytest.approx(
            len(set(ids) - {None}), rel=0.05, abs=2
        )


def test_delivery_percentiles_per_city(run, tables):
    restaurants = get_latest_rows(
        read_table_rows(tables, "landing_restaurants"), "restaurant_id"
    )
    city_by_restaurant = {row["restaurant_id"]: row["city"] for row in restaurants}
    orders_by_city = defaultdict(list)
    for order in get_latest_rows(read_table_rows(tables, "landing_orders"), "order_id"):
        if order["delivery_time_min"] is not None:
            orders_by_city[city_by_restaurant.get(order["restaurant_id"])].append(order)

    result = run("approx_delivery_percentiles", tables)
    assert len(result) == len(orders_by_city)
    for row in result:
        delivery_times = sorted_values(orders_by_city[row["city"]], "delivery_time_min")
        assert row["timed_orders"] == len(delivery_times)
        for column, probability in (
            ("median_min", 0.5),
            ("p90_min", 0.9),
            ("p95_min", 0.95),
        ):
            assert is_approx_quantile(row[column], delivery_times, probability)
