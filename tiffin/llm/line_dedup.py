"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and licences.

Lines are normalised by trimming ASCII whitespace and lowercasing A-Z. Only the 128-bit hashes of
the normalised lines are counted and shuffled. Implemented entirely with Spark expressions.
"""

import string
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    nvl2,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from tiffin import folders
from tiffin.execution import pinned
from tiffin.llm.documents import ROW_KEY, text_hash, text_or_empty, with_findings
from tiffin.llm.line_runs import LineRunStore
from tiffin.operators.joins import Lookup

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
BATCHES = 4


def drop_shared_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
    with_counts: bool = True,
) -> DataFrame:
    """Remove shared lines from ``text``, keeping every row.

    A normalised line of at least ``min_length`` code points that appears in at least
    ``min_documents`` documents is removed from all of them except the one with the largest
    ``doc_id``. The corpus is added to a :class:`LineRunStore` in about ``batches`` id ranges, in
    descending order. The number of batches does not affect the result.

    Null or empty text counts as one empty line and is left unchanged. Text becomes empty if all its
    lines are removed. Rows with the same id count as one document. Rows with a null id are not
    counted and have all their shared lines removed.

    An integer ``n_chars`` column is recomputed when the text changes. ``with_counts`` adds
    ``n_lines`` (the line count before removal) and ``n_dropped``.
    """
    spark = documents.sparkSession
    lines = _hash_lines(documents, min_length)
    with folders.temporary_folder(spark, "line-runs") as folder:
        run_store = LineRunStore(spark, folder)
        for batch_no, batch_filter in enumerate(_descending_id_ranges(lines, batches)):
            run_store.add_batch(batch_no, lines.filter(batch_filter))
        removals = _find_lines_to_drop(lines, run_store, min_documents)
    return _apply_line_removals(documents, removals, with_counts)


def drop_shared_lines_of_batch(
    documents: DataFrame,
    run_store: LineRunStore,
    batch_no: int,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Apply :func:`drop_shared_lines` incrementally, for example in ``foreachBatch``.

    Adds the batch to ``run_store`` and deduplicates it using the cumulative counts. Earlier batches
    are not reprocessed, and the document that retains a line is in the first batch containing it.
    """
    lines = _hash_lines(documents, min_length)
    run_store.add_batch(batch_no, lines)
    return _apply_line_removals(
        documents,
        _find_lines_to_drop(lines, run_store, min_documents),
        with_counts=True,
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return ``ROW_KEY``, zero-based ``line_no`` and ``line_hash`` for lines meeting ``min_length``."""
    trimmed_lines = transform(
        _split_lines(), lambda line: btrim(line, lit(string.whitespace))
    )
    line = col("line")
    # Both branches lowercase only A-Z, but ``lower`` is much faster, so use it for ASCII lines.
    normalised_line = when(length(line) == octet_length(line), F.lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return pinned(
        documents.select("doc_id", text_hash(), "text")
        .select(*ROW_KEY, posexplode(trimmed_lines).alias("line_no", "line"))
        .filter(length(line) >= min_length)
        .select(*ROW_KEY, "line_no", unhex(md5(normalised_line)).alias("line_hash"))
    )


def _descending_id_ranges(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split the ids into descending ranges with similar line counts."""
    doc_id = col("doc_id")
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        lines.agg(percentile_approx(doc_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [lit(True)]
    boundaries = sorted(set(boundaries), reverse=True)
    inner_ranges = (
        (doc_id <= upper) & (doc_id > lower) for upper, lower in pairwise(boundaries)
    )
    return [doc_id > boundaries[0], *inner_ranges, doc_id <= boundaries[-1]]


def _find_lines_to_drop(
    lines: DataFrame, run_store: LineRunStore, min_documents: int
) -> DataFrame:
    """Return the line numbers to remove, as ``dropped``, for each affected ``ROW_KEY``."""
    shared_lines = pinned(
        run_store.totals().filter(col("n_docs") >= min_documents).drop("n_docs")
    )
    return pinned(
        Lookup.measured(shared_lines, "line_hash")
        .join(lines, "inner", [*ROW_KEY, "line_no"])
        .filter("NOT doc_id <=> keeper")
        .groupBy(*ROW_KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )


def _apply_line_removals(
    documents: DataFrame, removals: DataFrame, with_counts: bool
) -> DataFrame:
    length_type = dict(documents.dtypes).get("n_chars")

    def build_columns(removal: Column) -> dict[str, Column]:
        updates = {"text": _text_without_lines(removal.dropped)}
        if length_type in ("int", "bigint"):
            updates["n_chars"] = length(updates["text"]).cast(length_type)
        columns = {
            name: nvl2(removal, value, col(name)) for name, value in updates.items()
        }
        if with_counts:
            columns["n_lines"] = size(_split_lines()).cast("bigint")
            columns["n_dropped"] = coalesce(array_size(removal.dropped), lit(0)).cast(
                "bigint"
            )
        return columns

    return with_findings(documents, removals, build_columns)


def _text_without_lines(dropped_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda argument so the text is split once, not once per remaining line.
    return transform(array(_split_lines()), join_remaining_lines)[0]


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")
