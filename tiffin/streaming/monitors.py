"""Streaming data quality monitors for raw order rows, before cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tiffin.execution import session_setting
from tiffin.functions.times import parse_time
from tiffin.operators.outliers import Fences, flag_outliers, is_flagged
from tiffin.schemas import ORIGIN, OUTLIER_FLAGS
from tiffin.sources.warehouse import Draft, Warehouse
from tiffin.streaming import sinks

DAILY_QUALITY = "daily_arrival_quality"
OUTLIER_ALERTS = "outlier_alerts"

# Kept low: each task shuffles one row per day, and each state partition writes a file per batch.
_STATE_PARTITIONS = 2


def monitor_quality(
    order_stream: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count the rows that fail each quality check, per landing date.

    The state is only one row per day, so there is no watermark and late rows are never dropped.
    """
    failure_conditions = {
        "null_key_rows": isnull("order_id"),
        "undated_rows": parse_time(col("order_ts")).isNull(),
        "unknown_category_rows": isnull("weather") | isnull("traffic_level"),
        "missing_measure_rows": isnull("distance_km") | isnull("delivery_time_min"),
    }
    daily_df = order_stream.groupBy(
        col("landed_at").cast("date").alias("landed_date")
    ).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    writer = sinks.writer(
        daily_df, warehouse, DAILY_QUALITY, trigger_interval
    ).outputMode("complete")
    with session_setting(
        order_stream.sparkSession,
        "spark.sql.shuffle.partitions",
        str(_STATE_PARTITIONS),
    ):
        return sinks.start(writer, warehouse, _overwrite_daily_quality)


def alert_on_outliers(
    order_stream: DataFrame,
    fences: Mapping[str, Fences],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each row outside the given outlier fences to the alert table, exactly once."""
    alert_columns = [*ORIGIN, "order_id", *OUTLIER_FLAGS, *OUTLIER_FLAGS.values()]
    outliers_df = (
        flag_outliers(order_stream, fences).filter(is_flagged()).select(alert_columns)
    )
    writer = sinks.writer(outliers_df, warehouse, OUTLIER_ALERTS, trigger_interval)
    return sinks.start(
        writer, warehouse, lambda draft, batch: draft.append(OUTLIER_ALERTS, batch)
    )


def _overwrite_daily_quality(draft: Draft, days: DataFrame) -> None:
    draft.overwrite(DAILY_QUALITY, days)
