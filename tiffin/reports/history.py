"""Silver change history, reconstructed from bronze order rows and their ``run_no``.

Bronze retains every row, so a single scan replaces reading and comparing a silver snapshot per
run. The reports assume that later runs ingest later rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
)

from tiffin.execution import create_literal_df
from tiffin.operators.outliers import Fences, flag_outliers, is_flagged
from tiffin.operators.quantiles import RankedValues, histogram
from tiffin.operators.sieves import should_prefilter, build_duplicate_key_filter
from tiffin.operators.versions import latest
from tiffin.schemas import ORDER_FIELDS, OUTLIER_FLAGS

RunFences = dict[int, dict[str, Fences]]


def fences_by_run(bronze_df: DataFrame, last_run: int) -> RunFences:
    """Compute exact IQR fences over all rows landed up to and including each run."""
    applicable_runs = explode(sequence("run_no", lit(last_run)))
    cumulative_df = histogram(bronze_df, OUTLIER_FLAGS, "run_no").withColumn(
        "run_no", applicable_runs
    )
    ranked_values = RankedValues(cumulative_df, ["run_no", "column_name"])
    quartiles = ranked_values.quartiles(ranked_values.spans)
    return {
        run_no: {
            name: Fences(*quartiles.get((run_no, name), ())) for name in OUTLIER_FLAGS
        }
        for run_no in range(1, last_run + 1)
    }


def stale_outlier_flags(bronze_df: DataFrame, last_run: int) -> DataFrame:
    """Return outlier flags that differ between their ingestion run's fences and the last run's."""
    fences = fences_by_run(bronze_df, last_run)
    orders_df, row_fences = _with_run_fences(latest(bronze_df, "order_id"), fences)

    def build_flag_comparison(measure: str) -> Column:
        return struct(
            lit(measure).alias("column_name"),
            "run_no",
            col(measure).alias("measure_value"),
            row_fences[measure].exclude(col(measure)).alias("stored_flag"),
            fences[last_run][measure].exclude(col(measure)).alias("current_flag"),
        )

    flags_df = orders_df.select(
        "order_id", inline(array(*map(build_flag_comparison, OUTLIER_FLAGS)))
    )
    return flags_df.filter(col("stored_flag") != col("current_flag"))


def run_history(bronze_df: DataFrame, last_run: int) -> DataFrame:
    """Return ingestion counts, upsert counts, silver row count and outlier rate per run."""
    ingest_stats_df = bronze_df.groupBy("run_no").agg(
        count_distinct("source_file").alias("new_files"),
        count("*").alias("new_rows"),
        count_if(isnull("order_id")).alias("rejected_rows"),
    )
    fences = fences_by_run(bronze_df, last_run)
    upserts_df, row_fences = _with_run_fences(
        latest(bronze_df, "order_id", "run_no"), fences
    )
    upsert_stats_df = (
        flag_outliers(upserts_df, row_fences)
        .select("order_id", "run_no", is_flagged().alias("is_flagged"))
        .withColumn("is_new", lag("run_no").over(_order_run_window()).isNull())
        .groupBy("run_no")
        .agg(
            count_if("is_new").alias("inserted_orders"),
            count_if(~col("is_new")).alias("updated_orders"),
            (count_if("is_flagged") / count("*")).alias("outlier_rate"),
        )
    )
    runs_df = bronze_df.sparkSession.range(1, last_run + 1, numPartitions=1)
    count_cols = [
        "new_files",
        "new_rows",
        "rejected_rows",
        "inserted_orders",
        "updated_orders",
    ]
    silver_row_count = F.sum("inserted_orders").over(Window.orderBy("run_no"))
    return (
        runs_df.select(col("id").cast("int").alias("run_no"))
        .join(ingest_stats_df, "run_no", "left")
        .join(upsert_stats_df, "run_no", "left")
        .fillna(0, count_cols)
        .select(
            "run_no", *count_cols, silver_row_count.alias("silver_rows"), "outlier_rate"
        )
    )


def order_versions(bronze_df: DataFrame) -> DataFrame:
    """Return each order's SCD Type 2 versions, valid from ``from_run`` until ``until_run``.

    Unchanged duplicates and changes reverted within a run create no new version. For large inputs,
    single-row orders bypass the sort and shuffle, since they have only one version.
    """
    if not should_prefilter(row_count := bronze_df.count()):
        return _detect_version_changes(bronze_df)
    valid_df = bronze_df.filter(isnotnull("order_id"))
    duplicate_candidates_df, unique_df = build_duplicate_key_filter(
        valid_df.select("order_id"), row_count
    ).split(valid_df)
    single_version_df = unique_df.select(*ORDER_FIELDS, lit(1), "run_no", lit(None))
    return _detect_version_changes(duplicate_candidates_df).union(single_version_df)


def _detect_version_changes(bronze_df: DataFrame) -> DataFrame:
    order_state = struct(*ORDER_FIELDS)
    run_window = _order_run_window()
    return (
        latest(bronze_df, "order_id", "run_no")
        .withColumn(
            "is_change", ~order_state.eqNullSafe(lag(order_state).over(run_window))
        )
        .filter("is_change")
        .select(
            *ORDER_FIELDS,
            row_number().over(run_window).alias("version_no"),
            col("run_no").alias("from_run"),
            lead("run_no").over(run_window).alias("until_run"),
        )
    )


def _order_run_window():
    """Return a window over each order's runs; assumes deduplication to one row per order and run."""
    return Window.partitionBy("order_id").orderBy("run_no")


def _with_run_fences(
    orders_df: DataFrame, fences: RunFences
) -> tuple[DataFrame, dict[str, Fences]]:
    """Join each row to its run's quartiles, and return the result with its fence expressions."""
    fields_ddl = ", ".join(f"{measure} array<double>" for measure in OUTLIER_FLAGS)
    run_quartiles_df = create_literal_df(
        orders_df.sparkSession,
        (
            {"run_no": run_no, "quartiles": fences_by_measure}
            for run_no, fences_by_measure in fences.items()
        ),
        {"run_no": "int", "quartiles": f"struct<{fields_ddl}>"},
    )
    quartiles = col("quartiles")
    row_fences = {
        name: Fences(quartiles[name][0], quartiles[name][1]) for name in OUTLIER_FLAGS
    }
    return orders_df.join(broadcast(run_quartiles_df), "run_no"), row_fences
