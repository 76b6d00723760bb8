"""Upsert source rows into a target table, where both sides have one row per key.

A full outer join would shuffle every target row, although a batch updates few of them. Instead,
matched keys are resolved first, using a few narrow columns. Each side is then filtered by those
merge decisions, and the merged table is the union of :func:`get_retained_rows` and
:func:`get_upserted_rows`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tiffin.operators.joins import Lookup
from tiffin.schemas import ARRIVAL_ORDER

SOURCE_WINS = "_offer_wins"

_TOTAL_PREFIX = "_total_"


def mark_as_inserts(source_df: DataFrame) -> DataFrame:
    """Add the two merge audit columns, initialised for newly inserted rows.

    ``upsert_action`` records whether the row was 'inserted' or 'updated' when it was written, and
    ``refused_offers`` counts the rejected source rows for its key.
    """
    return source_df.withColumns(
        {"upsert_action": lit("inserted"), "refused_offers": lit(0)}
    )


def resolve_matches(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    *,
    keep_newer: bool = True,
    add_up: Sequence[str] = (),
    details: Sequence[Column] = (),
) -> DataFrame:
    """Return one merge decision per matched key, with ``details`` selected from ``old`` and ``new``.

    A source row (``new``) replaces the entire target row (``old``). With ``keep_newer``, a source
    row that arrived no later than the target row is rejected, so batch order does not matter.
    ``add_up`` lists counter columns that are summed across both sides instead of overwritten.
    """
    source_wins = (
        _arrival_order("new") > _arrival_order("old") if keep_newer else lit(True)
    )
    totals = {
        counter: col(f"old.{counter}") + col(f"new.{counter}") for counter in add_up
    }
    totals["refused_offers"] = col("old.refused_offers") + (~source_wins).cast("int")
    return (
        target_df.alias("old")
        .join(source_df.alias("new"), key)
        .select(
            key,
            *details,
            source_wins.alias(SOURCE_WINS),
            *(
                total.alias(_TOTAL_PREFIX + counter)
                for counter, total in totals.items()
            ),
        )
    )


def get_retained_rows(target_df: DataFrame, decisions: Lookup) -> DataFrame:
    """Return the target rows that are not replaced by a source row."""
    return (
        _attach_decisions(target_df, decisions)
        .filter(f"{SOURCE_WINS} IS NOT TRUE")
        .select(target_df.columns)
    )


def get_upserted_rows(source_df: DataFrame, decisions: Lookup) -> DataFrame:
    """Return the rows from :func:`mark_as_inserts` that insert a new key or update a target row."""
    action = when(col(SOURCE_WINS), "updated").otherwise("inserted")
    upserted_df = _attach_decisions(source_df, decisions).filter(
        f"{SOURCE_WINS} IS NOT FALSE"
    )
    return upserted_df.withColumn("upsert_action", action).select(source_df.columns)


def _attach_decisions(df: DataFrame, decisions: Lookup) -> DataFrame:
    total_cols = (
        column for column in decisions.rows.columns if column.startswith(_TOTAL_PREFIX)
    )
    counters = {total.removeprefix(_TOTAL_PREFIX): total for total in total_cols}
    return decisions.attach(df).withColumns(
        {counter: coalesce(total, counter) for counter, total in counters.items()}
    )


def _arrival_order(table_alias: str) -> Column:
    return struct(*(f"{table_alias}.{column}" for column in ARRIVAL_ORDER))
