"""Data quality reports: nulls, duplicates, referential integrity and late-arriving rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from tiffin.functions.metrics import share_pct, total_orders
from tiffin.functions.text import clean_text, parse_liked
from tiffin.functions.times import parse_day, parse_time
from tiffin.operators.outliers import is_flagged
from tiffin.operators.versions import earliest, latest, find_duplicate_keys
from tiffin.schemas import (
    CATEGORIES,
    MEASURES,
    ORDER_FIELDS,
    ORDERS,
    ORIGIN,
    REVIEWS,
    Feed,
)

_OUTLIER_COUNTS = ("distance_outliers", "delivery_time_outliers", "outlier_orders")


def null_rates(bronze_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute the null rate of each given column in a single pass."""
    return null_rates_from_counts(bronze_df.agg(*null_counts(columns)))


def null_counts(columns: Iterable[str]) -> list[Column]:
    """Return aggregates for ``total_rows`` and each column's null count, aliased to its name."""
    return [
        count("*").alias("total_rows"),
        *(count_if(isnull(c)).alias(c) for c in columns),
    ]


def null_rates_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`null_rates` from a single row of :func:`null_counts` aggregates."""
    return counts.unpivot("total_rows", None, "column_name", "null_rows").select(
        "column_name",
        "total_rows",
        "null_rows",
        try_divide("null_rows", "total_rows").alias("null_rate"),
    )


def outlier_rate_daily(flagged_orders: DataFrame) -> DataFrame:
    """Compute the daily outlier rate, which indicates how reliable each day's averages are."""
    return outlier_rate_from_counts(
        flagged_orders.groupBy("date_key").agg(total_orders(), *outlier_counts())
    )


def outlier_counts() -> list[Column]:
    """Return aggregates that count the orders with each outlier flag, and with either flag."""
    flags = "is_distance_outlier", "is_delivery_time_outlier", is_flagged()
    return [count_if(flag).alias(name) for flag, name in zip(flags, _OUTLIER_COUNTS)]


def outlier_rate_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`outlier_rate_daily` from grouped order totals and :func:`outlier_counts`."""
    sums = (F.sum(name).alias(name) for name in ("total_orders", *_OUTLIER_COUNTS))
    daily_counts = counts.groupBy("date_key").agg(*sums)
    return daily_counts.withColumn(
        "outlier_rate", col("outlier_orders") / col("total_orders")
    )


def find_rule_violations(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per input row and violated rule, with its fields as JSON in ``record``."""
    violations = []
    for feed, df in dfs_by_feed.items():
        rules = _validation_rules(feed)
        reasons = array(
            *(when(is_violated, reason) for reason, is_violated in rules.items())
        )
        violations.append(
            df.filter(
                reduce(lambda acc, condition: acc | condition, rules.values())
            ).select(
                lit(f"landing_{feed.name}").alias("table_name"),
                *ORIGIN,
                explode(array_compact(reasons)).alias("reason"),
                "landed_at",
                to_json(struct(*feed.fields), {"ignoreNullFields": "false"}).alias(
                    "record"
                ),
            )
        )
    return reduce(DataFrame.unionByName, violations)


def _validation_rules(feed: Feed) -> dict[str, Column]:
    rules = {"null_key": isnull(feed.key)}
    if feed == REVIEWS:
        rules["null_reference"] = isnull("order_id")
    if feed == ORDERS:
        rules["null_reference"] = isnull("restaurant_id")
        rules["missing_time"] = isnull("order_ts")
        rules["bad_time"] = isnotnull("order_ts") & parse_time(col("order_ts")).isNull()
    return rules


def duplicate_orders(bronze_df: DataFrame) -> DataFrame:
    """Report orders that landed more than once; a ``version_count`` of 1 means exact duplicates.

    Most orders land once, so duplicate keys are found first and only their rows are compared.
    """
    duplicates = find_duplicate_keys(bronze_df, "order_id").join(
        bronze_df, "left_semi", spread_by=ORIGIN
    )
    return duplicates.groupBy("order_id").agg(
        count("*").alias("row_count"),
        count_distinct("source_file").alias("file_count"),
        count_distinct(struct(*ORDER_FIELDS)).alias("version_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def link_integrity(
    orders: DataFrame, reviews: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Run five referential integrity checks on the silver tables, scanning each table once."""
    review_counts = reviews.groupBy("order_id").agg(count("*").alias("reviews"))
    restaurant_keys = restaurants.select("restaurant_id", lit(1).alias("listed"))
    is_order = isnotnull("is_order")
    review_count = col("reviews")
    restaurant_counts = (
        orders.select("order_id", "restaurant_id", lit(True).alias("is_order"))
        .join(review_counts, "order_id", "full")
        .groupBy("restaurant_id")
        .agg(
            count_if(is_order).alias("orders"),
            F.sum(review_count).alias("reviews"),
            count_if(review_count.isNull()).alias("orders_without_review"),
            count_if(is_order & (review_count > 1)).alias("orders_with_many_reviews"),
            F.sum(when(~is_order, review_count)).alias("reviews_without_order"),
        )
        .join(restaurant_keys, "restaurant_id", "full")
        .fillna(0, ["orders", "listed"])
        .withColumn(
            "orders_without_restaurant", when(col("listed") == 0, col("orders"))
        )
        .withColumn(
            "restaurants_without_orders", when(col("orders") == 0, col("listed"))
        )
    )
    total_column_by_check = {
        "orders_without_restaurant": "orders",
        "orders_without_review": "orders",
        "orders_with_many_reviews": "orders",
        "reviews_without_order": "reviews",
        "restaurants_without_orders": "listed",
    }
    checks = (
        struct(
            lit(check_name).alias("check_name"),
            coalesce(F.sum(total_column), lit(0)).alias("checked_rows"),
            coalesce(F.sum(check_name), lit(0)).alias("failed_rows"),
        )
        for check_name, total_column in total_column_by_check.items()
    )
    return (
        restaurant_counts.agg(array(*checks).alias("checks"))
        .select(inline("checks"))
        .withColumn("failed_rate", try_divide("failed_rows", "checked_rows"))
    )


def label_spellings(bronze_df: DataFrame) -> DataFrame:
    """Count each raw ``liked`` label in the latest reviews and show its parsed value."""
    label_counts = (
        latest(bronze_df, "review_id")
        .groupBy(col("liked").alias("raw_liked"))
        .agg(count("*").alias("reviews"))
    )
    return label_counts.select(
        "raw_liked",
        parse_liked(col("raw_liked")).alias("liked"),
        "reviews",
        share_pct(label_counts, "reviews").alias("share_pct"),
    )


def category_variants(orders: DataFrame) -> DataFrame:
    """Find category values that differ from a more common one only in case or surrounding spaces.

    Reports compare strings exactly, so each variant splits some orders into a separate group.
    """
    spelling = col("spelling")
    frequency_window = Window.partitionBy("column_name", clean_text(spelling)).orderBy(
        desc("total_orders"), spelling
    )
    return (
        orders.unpivot([], CATEGORIES, "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(total_orders())
        .withColumn("usual_spelling", first(spelling).over(frequency_window))
        .filter(spelling != col("usual_spelling"))
    )


def find_null_or_constant_columns(bronze_df: DataFrame) -> DataFrame:
    """Find 'all_null' fields and 'constant' measures per order file, which suggest a broken export.

    Such a file barely affects the overall null rate, and its values need not be outliers. In a small
    file either can occur by chance, so check ``row_count`` and the column's ``value_count``.
    """

    def check_column(name: str) -> Column:
        issue = when(count(name) == 0, "all_null")
        if name in MEASURES:
            issue = issue.when(F.min(name) == F.max(name), "constant")
        return struct(issue.alias("fault"), count(name).alias("value_count")).alias(
            name
        )

    return (
        bronze_df.groupBy("source_file")
        .agg(count("*").alias("row_count"), *map(check_column, ORDER_FIELDS))
        .unpivot(["source_file", "row_count"], None, "column_name", "finding")
        .select("source_file", "row_count", "column_name", "finding.*")
        .filter(col("fault").isNotNull())
    )


def late_arrivals(bronze_df: DataFrame) -> DataFrame:
    """Count order rows by the lag in days between their order date and landing date."""
    landing_date = col("landed_at").cast("date")
    order_date = parse_day(col("order_ts"))
    lag_days = date_diff(landing_date, order_date).alias("lag_days")
    arrival_counts = (
        bronze_df.filter(col("order_id").isNotNull())
        .groupBy(lag_days)
        .agg(count("*").alias("rows"), count_distinct("source_file").alias("files"))
    )
    first_arrival_counts = (
        earliest(bronze_df, "order_id").groupBy(lag_days).agg(count("*").alias("first"))
    )
    return (
        arrival_counts.unionByName(first_arrival_counts, allowMissingColumns=True)
        .fillna(0, ["first"])
        .groupBy("lag_days")
        .agg(
            F.sum("first").alias("first_rows"),
            (F.sum("rows") - F.sum("first")).alias("repeat_rows"),
            F.sum("files").alias("file_count"),
        )
    )


def file_lineage(bronze_df: DataFrame) -> DataFrame:
    """Count the rejected, current and superseded rows of each order file."""
    bronze_counts = bronze_df.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        count("*").alias("bronze_rows"),
        count_if(isnull("order_id")).alias("rejected_rows"),
    )
    latest_orders = latest(bronze_df, "order_id")
    current_counts = latest_orders.groupBy("source_file").agg(
        count("*").alias("current_rows")
    )
    superseded_count = col("bronze_rows") - col("rejected_rows") - col("current_rows")
    return (
        bronze_counts.join(current_counts, "source_file", "left")
        .fillna(0, ["current_rows"])
        .withColumn("superseded_rows", superseded_count)
    )


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by file path, keeping the earliest ``processed_at``."""
    return ledger.groupBy("file_path").agg(F.min("processed_at").alias("processed_at"))


def file_status(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file as 'new', 'done', 'overwritten' (since ingestion) or 'gone' (removed)."""
    status = (
        when(isnull("processed_at"), "new")
        .when(isnull("modified_at"), "gone")
        .when(col("modified_at") > col("processed_at"), "overwritten")
        .otherwise("done")
    )
    to_ingest = isnull("processed_at").alias("to_ingest")
    return listing.join(deduplicate_ledger(ledger), "file_path", "full").select(
        "file_path", status.alias("status"), "processed_at", to_ingest
    )
