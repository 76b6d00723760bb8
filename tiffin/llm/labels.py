"""Select labelled rows for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, row_number, xxhash64

_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % _FOLDS == 0


def resolve_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    label = col(label_column).try_cast("int")
    valid_labels = labels.filter(label.isin(0, 1) & isnotnull("doc_id"))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample_labelled_rows(df: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Sample up to ``most`` rows by id hash, keeping one row per id and adding its ``label``."""
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(most)
    dedup_window = Window.partitionBy("doc_id").orderBy(xxhash64(*df.columns))
    return (
        df.join(broadcast(sampled_labels), "doc_id")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .drop("copy")
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
