"""Deduplicate rows by key, based on arrival order."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by, struct

from tiffin.execution import cached, pinned
from tiffin.operators.joins import Lookup
from tiffin.operators.sieves import should_prefilter, build_duplicate_key_filter
from tiffin.schemas import ARRIVAL_ORDER


def latest(rows: DataFrame, *key: str) -> DataFrame:
    """Return the latest row by arrival order for each non-null key, with all columns unchanged."""
    return _first_per_key(rows, key, "DESC")


@contextmanager
def reusing_latest(rows: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Yield :func:`latest`, caching the duplicate key filter for reuse by actions in the block."""
    with ExitStack() as cache_stack:
        yield _first_per_key(rows, key, "DESC", cache_stack)


def earliest(rows: DataFrame, *key: str) -> DataFrame:
    """Return the earliest row by arrival order for each non-null key, with all columns unchanged."""
    return _first_per_key(rows, key, "ASC")


def _first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    direction: str,
    cache_stack: ExitStack | None = None,
) -> DataFrame:
    """Keep the first row per non-null key. For large inputs, the key columns are shuffled first
    to find duplicates, so rows known to be unique skip both the sort and the shuffle.
    """
    keyed_df = rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
    if not should_prefilter(row_count := rows.count()):
        return _first_by_row_number(keyed_df, key, direction)
    duplicate_filter = build_duplicate_key_filter(keyed_df.select(*key), row_count)
    if cache_stack:
        cache_stack.enter_context(cached(duplicate_filter.blocks))
    possible_duplicates_df, unique_df = duplicate_filter.split(keyed_df)
    return unique_df.unionByName(
        _first_by_row_number(possible_duplicates_df, key, direction)
    )


def _first_by_row_number(
    rows: DataFrame, key: Sequence[str], direction: str
) -> DataFrame:
    """Deduplicate with ``row_number``. Spark plans this as a window group limit before the
    shuffle: each task emits one row per key, so a heavily retried key does not cause skew.
    """
    order_by = ", ".join(f"{column} {direction}" for column in ARRIVAL_ORDER)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_with_count(rows: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the :func:`latest` row and the row count per key, in one pre-aggregated shuffle."""
    value_cols = [column for column in rows.columns if column != key]
    latest_row = max_by(struct(*value_cols), struct(*ARRIVAL_ORDER))
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(latest_row.alias("last"), count("*").alias(count_col))
        .select(key, "last.*", count_col)
    )


def find_duplicate_keys(rows: DataFrame, key: str) -> Lookup:
    """Return the non-null keys that occur more than once. Only the key column is read."""
    counts_df = rows.filter(col(key).isNotNull()).groupBy(key).count()
    return Lookup.measured(pinned(counts_df.filter("count > 1").select(key)), key)
