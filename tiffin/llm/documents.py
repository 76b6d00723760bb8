"""Helpers for reading text from, and joining findings to, tables with arbitrary extra columns."""

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tiffin.operators.joins import fits_broadcast
from tiffin.shipping import ship_library

# Composite key that distinguishes rows even when an id is null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_hash() -> Column:
    """Return the hash of the text, used as the second column of ``ROW_KEY``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless it is already set.

    With Spark's default of 64 MB, every task holds several off-heap buffers of that size.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def apply_text_udf(
    spark: SparkSession, func: Callable[[bytes], Any], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using a batched Arrow UDF."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], return_type)

    return arrow_udf(process_batch, from_arrow_type(return_type))(
        text_or_empty().cast("binary")
    )


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield chunks split at whitespace, so a very large text is never tokenised all at once."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        yield text[start:end]
        start = end


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare_{suffix}") not in existing_names
    )


def with_findings(
    documents: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``findings`` to the documents and add the columns returned by ``build_columns``.

    ``build_columns`` receives each document's finding as a struct, or null if it has none.
    ``findings`` must be materialised and have at most one row per ``ROW_KEY``. No text is shuffled
    as long as it is small enough to broadcast.
    """
    struct_column = unused_column_name(documents)
    joined = _join_on_row_key(documents, findings, struct_column, "left")
    return joined.withColumns(dict(build_columns(col(struct_column)))).drop(
        struct_column
    )


def anti_join_documents(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``row_keys``."""
    return _join_on_row_key(
        documents, row_keys.select(*ROW_KEY), unused_column_name(documents), "left_anti"
    )


def semi_join_documents(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is in ``row_keys``."""
    return _join_on_row_key(
        documents, row_keys.select(*ROW_KEY), unused_column_name(documents), "left_semi"
    )


def _join_on_row_key(
    documents: DataFrame, findings: DataFrame, struct_column: str, how: str
) -> DataFrame:
    finding_structs = findings.select(struct("*").alias(struct_column))
    if fits_broadcast(findings):
        finding_structs = broadcast(finding_structs)
    finding = col(struct_column)
    join_condition = col("doc_id").eqNullSafe(finding.doc_id) & (
        text_hash() == finding.text_hash
    )
    return documents.join(finding_structs, join_condition, how)
