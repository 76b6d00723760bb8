"""Reconciliation checks that incrementally loaded tables match a full load of the same rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from tiffin.execution import run_concurrently, create_literal_df, pinned
from tiffin.operators.joins import Lookup
from tiffin.operators.outliers import flag_outliers
from tiffin.plans import bronze, gold, silver
from tiffin.schemas import FEEDS, ORDERS, OUTLIER_FLAGS, RESTAURANTS, REVIEWS
from tiffin.sources.views import JoinedColumns
from tiffin.sources.warehouse import Release

_COUNT_FIELDS = {"table_name": "string", "layer": "string", "row_count": "bigint"}


def reconcile_fact_with_bronze(release: Release) -> DataFrame:
    """Compare the stored fact table with a full rebuild from bronze, counting mismatches per day.

    ``differing_orders`` counts missing, extra or mismatched orders, and must be 0 after a run.
    Outlier flags drift between runs, so they are counted separately as ``stale_flag_orders``.
    """
    orders_df = silver.current_orders(bronze.read_bronze_rows(release, ORDERS))
    flagged_df = flag_outliers(orders_df, silver.current_fences(release)).select(
        *silver.GOLD_ORDER_COLUMNS
    )
    reviews_df = silver.current_reviews(bronze.read_bronze_rows(release, REVIEWS))
    restaurants_df = silver.current_restaurants(
        bronze.read_bronze_rows(release, RESTAURANTS)
    )
    fact_df = release.own_columns(gold.FACT_ORDERS)
    if join_spec := release.tables[gold.FACT_ORDERS].get("shows"):
        expected_lookup, stored_lookup = _mismatched_dimension_lookups(
            restaurants_df, release.table(join_spec["table"]), join_spec
        )
        rebuilt_df = gold.with_restaurant(
            gold.with_verdicts(flagged_df, reviews_df), expected_lookup
        )
        fact_df = gold.with_restaurant(fact_df, stored_lookup)
    else:
        rebuilt_df = gold.fact_orders(flagged_df, reviews_df, restaurants_df)
    fact_df = fact_df.select(rebuilt_df.columns)
    comparison_df = _pack_fact_columns(rebuilt_df, "expected").join(
        _pack_fact_columns(fact_df, "stored"), "order_id", "full"
    )
    expected = col("expected")
    stored = col("stored")
    return comparison_df.groupBy(
        coalesce(expected, stored)["date_key"].alias("date_key")
    ).agg(
        F.count(expected).alias("expected_orders"),
        F.count(stored).alias("stored_orders"),
        count_if(~expected.eqNullSafe(stored)).alias("differing_orders"),
        count_if(col("expected_flags") != col("stored_flags")).alias(
            "stale_flag_orders"
        ),
    )


def layer_row_counts(release: Release) -> DataFrame:
    """Count the rows in the data files of each bronze, silver and gold table for reconciliation."""
    table_names = [name for feed in FEEDS for name in (feed.bronze, feed.silver)]
    table_names += [
        gold.DIM_RESTAURANT,
        gold.DIM_DATE,
        gold.FACT_ORDERS,
        gold.DAILY_SUMMARY,
    ]
    counts = run_concurrently(
        release.spark, *(partial(release.count_stored, name) for name in table_names)
    )
    rows = (
        dict(zip(_COUNT_FIELDS, (name, name.partition("_")[0], count)))
        for name, count in zip(table_names, counts)
    )
    return create_literal_df(release.spark, rows, _COUNT_FIELDS)


def _mismatched_dimension_lookups(
    expected_df: DataFrame, stored_df: DataFrame, join_spec: JoinedColumns
) -> list[Lookup]:
    """Return expected and stored dimension lookups, filtered to the keys where they differ.

    Other keys cannot cause a fact row mismatch, so skipping them avoids shuffling the fact table.
    """
    join_key = join_spec["key"]
    expected_dim_df, stored_dim_df = dim_dfs = [
        df.select(join_key, *join_spec["columns"]) for df in (expected_df, stored_df)
    ]
    signed_df = expected_dim_df.withColumn("_side", lit(1)).union(
        stored_dim_df.withColumn("_side", lit(-1))
    )
    count_diff_df = signed_df.groupBy(expected_dim_df.columns).agg(
        F.sum("_side").alias("_surplus")
    )
    mismatched_keys_df = pinned(count_diff_df.filter("_surplus != 0").select(join_key))
    return [
        Lookup.measured(df.join(mismatched_keys_df, join_key, "left_semi"), join_key)
        for df in dim_dfs
    ]


def _pack_fact_columns(fact_df: DataFrame, alias: str) -> DataFrame:
    flag_cols = list(OUTLIER_FLAGS.values())
    value_struct = struct(*fact_df.drop("order_id", *flag_cols).columns)
    return fact_df.select(
        "order_id",
        value_struct.alias(alias),
        struct(*flag_cols).alias(f"{alias}_flags"),
    )
