"""Check that every query with a reference SQL statement matches the DuckDB result."""

import inspect

import pytest

from tests.support import (
    assert_same_rows,
    iqr_fences,
    is_approx_quantile,
    rows_of,
    sorted_values,
    run_sql,
    read_table_rows,
    drop_columns,
)
from tiffin import queries
from tiffin.queries.common import RUN_CUTOFFS
from tiffin.schemas import OUTLIER_FLAGS


def get_sql_statements(suffix: str) -> dict[str, str]:
    statements = {
        name: getattr(inspect.getmodule(query), name.upper() + suffix, None)
        for name, query in queries.available().items()
    }
    return {name: statement for name, statement in statements.items() if statement}


EXACT_STATEMENTS = get_sql_statements("_SQL")
STATEMENTS_WITHOUT_FLAGS = get_sql_statements("_WITHOUT_FLAGS_SQL")


@pytest.mark.parametrize("name", EXACT_STATEMENTS)
def test_query_matches_sql(run, tables, name):
    assert_same_rows(run(name, tables), run_sql(tables, EXACT_STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS_WITHOUT_FLAGS)
def test_query_matches_sql_excluding_outlier_flags(run, tables, name):
    actual = drop_columns(run(name, tables), *OUTLIER_FLAGS.values())
    assert_same_rows(actual, run_sql(tables, STATEMENTS_WITHOUT_FLAGS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "incremental_equals_full",
        "dim_restaurant_refresh",
        "silver_upsert",
        "fact_orders_per_review",
    ],
)
def test_query_matches_sql_with_auto_broadcast_disabled(
    spark, data_sets, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = queries.available()[name](spark, data_sets["awkward"])
    assert_same_rows(
        rows_of(result_df), run_sql(data_sets["awkward"], EXACT_STATEMENTS[name])
    )


def assert_outlier_flags_match_quartiles(orders: list[dict], rows: list[dict]) -> None:
    """Assert that each measure's flags match some pair of quartiles within the rank error."""
    for measure, flag in OUTLIER_FLAGS.items():
        values = sorted_values(rows, measure)
        observed = {(order[measure], order[flag]) for order in orders}
        evaluable = {
            (value, flagged)
            for value, flagged in observed
            if values and value is not None
        }
        assert all(flagged is None for _, flagged in observed - evaluable)
        q1_values, q3_values = (
            {v for v in values if is_approx_quantile(v, values, p)}
            for p in (0.25, 0.75)
        )
        assert not evaluable or any(
            all(
                flagged == (not lower <= value <= upper) for value, flagged in evaluable
            )
            for lower, upper in (
                iqr_fences(q1, q3) for q1 in q1_values for q3 in q3_values
            )
        )


@pytest.mark.parametrize(
    "name", ["silver_orders", "gold_fact_orders", "outlier_flag_repair"]
)
def test_outlier_flags_use_all_rows(run, tables, name):
    assert_outlier_flags_match_quartiles(
        run(name, tables), read_table_rows(tables, "landing_orders")
    )


def test_incremental_outlier_flags_use_rows_landed_before_cutoff(run, tables):
    rows = read_table_rows(tables, "landing_orders")
    orders = run("incremental_load", tables)
    for run_no, cutoff in enumerate([*RUN_CUTOFFS, None], 1):
        landed_rows = [
            row for row in rows if cutoff is None or row["landed_at"].date() < cutoff
        ]
        assert_outlier_flags_match_quartiles(
            [o for o in orders if o["run_no"] == run_no], landed_rows
        )


def test_catch_up_outlier_flags_use_full_load_rows(run, tables):
    processed_paths = {
        entry["file_path"] for entry in read_table_rows(tables, "processed_files")
    }
    rows = [
        row
        for row in read_table_rows(tables, "landing_orders")
        if row["source_file"] in processed_paths
    ]
    assert_outlier_flags_match_quartiles(run("full_load_then_increment", tables), rows)


def test_orders_per_day_is_sorted_by_date(run, tables):
    days = [row["order_date"] for row in run("orders_per_day", tables)]
    assert days == sorted(days)
