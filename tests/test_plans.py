"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tiffin import queries
from tiffin.execution import cached, session_setting
from tiffin.queries import common

REPORTS = [
    "kpi_counters",
    "orders_by_cuisine",
    "weather_traffic_matrix",
    "city_cuisine_totals",
    "fact_orders_per_review",
    "link_integrity",
    "upload_inferred_types",
]


@pytest.fixture
def folder(data_sets) -> str:
    return data_sets["recorded"]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, folder, plan_of, name
):
    plan = plan_of(queries.available()[name](spark, folder))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


def test_orders_are_partially_deduplicated_before_shuffle(spark, folder, plan_of):
    _, map_side_plan = plan_of(common.read_current_orders(spark, folder)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", map_side_plan)


def test_deduplicated_orders_join_reviews_without_extra_shuffle(
    spark, folder, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(common.read_orders_with_verdicts(spark, folder))
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert shuffle_keys == ["order_id", "order_id", "review_id"]


def test_kpi_counters_prune_unused_columns(spark, folder, plan_of):
    plan = plan_of(queries.available()["kpi_counters"](spark, folder), "formatted")
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert "distance_km" in read_schemas
    assert not re.search("review_text|weather|order_ts|restaurant_id", read_schemas)


def test_batch_time_filter_is_pushed_down_to_scan(spark, folder, plan_of):
    plan = plan_of(common.read_order_batches(spark, folder)[1], "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(landed_at.*LessThan\(landed_at", plan
    )


def test_small_cached_batch_coalesces_shuffle_partitions(spark, folder, settings):
    settings({"spark.sql.shuffle.partitions": "500"})
    with cached(common.read_current_orders(spark, folder)) as orders:
        assert orders.select(spark_partition_id()).distinct().count() <= 8


def test_session_setting_is_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(ZeroDivisionError), session_setting(spark, key, "77"):
        assert spark.conf.get(key) == "77"
        raise ZeroDivisionError
    assert spark.conf.get(key) == original_value
