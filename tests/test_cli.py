"""End-to-end CLI tests, from source files to the dashboard, using synthetic data."""

import pytest

from tests.support import as_csv, write_landing_file, order
from tiffin.cli import main
from tiffin.schemas import ORDER_FIELDS, ORDERS, REVIEWS
from tiffin.sources.warehouse import Warehouse


@pytest.fixture
def tiffin(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_prepare_full_load_incremental_load_and_time_travel(spark, tiffin, tmp_path):
    sources_dir = tmp_path / "sources"
    landing_dir = tmp_path / "landing"
    sources_dir.mkdir()
    (sources_dir / "a.csv").write_text(
        'Restaurant ID,Cuisines,Aggregate rating\n7,"Pie, Tea",4\n'
    )
    (sources_dir / "b.csv").write_text(
        "Order_ID,Distance_km,Delivery_Time_min\n1,2,30\n2,4,50\n"
    )
    (sources_dir / "c.csv").write_text("Review,Liked\nGood,1\n")
    warehouse_args = ("--warehouse", tmp_path / "warehouse")

    assert "Aggregate rating" in tiffin("inspect-sources", "--sources", sources_dir)
    assert "orders_deliveries" in tiffin(
        "prepare",
        "--sources",
        sources_dir,
        "--landing",
        landing_dir,
        "--as-of",
        "2024-01-22",
    )
    assert "gold_fact_orders" in tiffin(
        "full-load", "--landing", landing_dir, *warehouse_args
    )

    (landing_dir / "orders" / "new.csv").write_text(
        as_csv([order(2, day=9)], ORDER_FIELDS)
    )
    assert "new.csv" in tiffin("file-status", "--landing", landing_dir, *warehouse_args)
    increment_args = (
        "increment",
        "--landing",
        landing_dir,
        *warehouse_args,
        "--dashboard",
    )
    assert "1 updated" in tiffin(*increment_args)
    assert tiffin(*increment_args) == "Nothing to process.\n"

    assert "silver_orders" in tiffin("history", *warehouse_args)
    assert "differing_orders" in tiffin("audit", *warehouse_args)
    assert "Pie" in tiffin("show", "dashboard_cuisines", *warehouse_args)
    latest_output = tiffin("show", "gold_daily_summary", *warehouse_args)
    first_run_output = tiffin(
        "show", "gold_daily_summary", *warehouse_args, "--as-of-run", 1
    )
    assert (
        "20240309" in latest_output
        and "20240102" not in latest_output
        and "20240102" in first_run_output
    )
    assert "date_key=20240102" in tiffin(
        "unused-folders", *warehouse_args, "--keep-from-run", 2
    )

    tiffin("register-views", "from_the_command_line", *warehouse_args)
    assert spark.table("from_the_command_line.gold_fact_orders").count() == 2


def test_queries_run_by_name(tiffin, data_sets):
    assert "null_rate_report" in tiffin("queries")
    assert "order_ts" in tiffin(
        "query", "null_rate_report", "--tables", data_sets["awkward"]
    )
    with pytest.raises(SystemExit, match="null_rate_report"):
        tiffin("query", "no_such_query", "--tables", data_sets["awkward"])


def test_streaming_commands_load_monitor_and_alert(
    spark, tiffin, zone, warehouse, tmp_path
):
    write_landing_file(
        zone, ORDERS, "1.csv", [*map(order, range(9)), order(None, distance_km=80.0)]
    )
    write_landing_file(
        zone, REVIEWS, "1.csv", [{"review_id": 1, "order_id": 3, "liked": "yes"}]
    )
    landing_args = ("--landing", zone.root)
    warehouse_args = ("--warehouse", warehouse.root)
    quality_sink, alert_sink = (
        Warehouse(spark, str(tmp_path / name)) for name in ("faults", "alerts")
    )

    tiffin("watch", *landing_args, *warehouse_args)
    tiffin("monitor-quality", *landing_args, "--output", quality_sink.root)
    tiffin(
        "alert-on-outliers", *landing_args, *warehouse_args, "--output", alert_sink.root
    )

    assert warehouse.table("gold_daily_summary").first().pct_liked == 100
    assert quality_sink.table("daily_arrival_quality").first().null_key_rows == 1
    assert [
        alert.line_no for alert in alert_sink.table("outlier_alerts").collect()
    ] == [10]
