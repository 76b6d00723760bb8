"""Upserts into silver tables that rewrite only the partitions affected by a batch."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, struct, when

from tiffin.execution import cached, pinned
from tiffin.operators import merging
from tiffin.operators.joins import Lookup
from tiffin.operators.key_ranges import build_key_range_filter
from tiffin.operators.sieves import should_prefilter, build_duplicate_key_filter
from tiffin.schemas import Feed
from tiffin.sources.warehouse import (
    DayPartitions,
    Draft,
    Release,
    repartition_by_day,
    partition_value,
)

# Corrections arrive weeks late, so a table spanning this many calendar months has nothing to prune.
_RECENT_MONTHS = 2

_PARTITION = "_partition"
_INSERTED_INTO = "_inserted_into"


def upsert(
    draft: Draft,
    feed: Feed,
    offers: DataFrame,
    *,
    keep_newer: bool = True,
    add_up: Sequence[str] = (),
    watched: Sequence[str] = (),
    metrics: Iterable[Column] = (),
    most_offers: int | None = None,
) -> DayPartitions:
    """Merge one source row per key into the feed's silver table, setting ``run_no`` on upserted rows.

    Silver is partitioned by time because batches cluster in time; with hash partitioning, a batch
    would touch every partition. Insert-only partitions get new files, while those with a matched
    key are rewritten. For large inputs, only the keys and the candidate matches are shuffled.

    Returns the partitions in which a row is added, removed or replaced. If ``watched`` is given, a
    replacement counts only when one of those columns changes. ``keep_newer`` and ``add_up`` are
    passed to :func:`tiffin.operators.merging.resolve_matches`. The source, ``offers``, is read more
    than once if the table exists; see :func:`cache_upsert_source`. Pass ``most_offers``, an upper
    bound on its row count, to avoid counting it.
    """
    table = feed.silver
    partition_col = feed.partition_by
    inserts = _mark_as_inserts(draft, offers)
    max_source_rows = offers.count() if most_offers is None else most_offers
    if not draft.has(table):
        return _write_partitions(draft, feed, inserts, max_source_rows, metrics=metrics)

    target = read_pruned_by_keys(draft, table, offers, feed.key)
    if should_prefilter(max_keys := max_source_rows + draft.most_rows(table)):
        max_keys = max_source_rows + target.count()
    candidates, filter_cache = [target, offers], nullcontext()
    if is_large := should_prefilter(max_keys):
        keys = target.select(feed.key).union(offers.select(feed.key))
        key_filter = build_duplicate_key_filter(keys, max_keys, max_source_rows)
        candidates, filter_cache = [
            key_filter.split(rows)[0] for rows in candidates
        ], cached(key_filter.blocks)
    join_sides = (
        rows.withColumn(_PARTITION, partition_value(rows, partition_col))
        for rows in candidates
    )
    matches = merging.resolve_matches(
        *join_sides,
        feed.key,
        keep_newer=keep_newer,
        add_up=add_up,
        details=_change_columns(watched),
    )
    with filter_cache, cached(matches):
        change_cols = ["old_partition", "new_partition", "differs"]
        source_wins = col(merging.SOURCE_WINS).alias("wins")
        match_stats = matches.groupBy(*change_cols, source_wins).count().collect()
        match_count = sum(row["count"] for row in match_stats)
        decisions = Lookup.measured(matches.drop(*change_cols), feed.key, match_count)
        days_to_rewrite = {row.old_partition for row in match_stats} | draft.fragmented(
            table
        )

        retained = merging.get_retained_rows(
            draft.table(table, days_to_rewrite), decisions
        )
        upserted = merging.get_upserted_rows(inserts, decisions)
        if should_prefilter(max_source_rows):
            merged = retained.unionByName(upserted, allowMissingColumns=True)
        elif decisions.is_small or is_large:
            merged = retained.unionByName(
                repartition_by_day(upserted, partition_col), allowMissingColumns=True
            )
        else:
            merged = repartition_by_day(
                retained.unionByName(upserted, allowMissingColumns=True), partition_col
            )
        write_metrics = [*metrics, _partitions_of_inserts(draft, merged, partition_col)]
        draft.overwrite_days(
            table,
            merged,
            partition_col,
            days_to_rewrite,
            write_metrics,
            in_place=is_large,
        )

    updated_days = {
        day for row in match_stats if row.wins and row.differs for day in row[:2]
    }
    return updated_days | {
        day or None for day in draft.written[table].pop(_INSERTED_INTO)
    }


def replace_all(
    draft: Draft, feed: Feed, offers: DataFrame, metrics: Iterable[Column]
) -> DayPartitions:
    """Like :func:`upsert`, for a source that covers every target key and always takes precedence.

    New keys are found with a key-only anti join. Only source rows that may have one are shuffled.
    """
    target_keys = draft.table(feed.silver).select(feed.key)
    new_keys = pinned(offers.select(feed.key).join(target_keys, feed.key, "left_anti"))
    new_key_lookup = Lookup.measured(
        new_keys.withColumn("_is_new", lit(True)), feed.key, new_keys.count()
    )
    action = when(col("_is_new"), "inserted").otherwise("updated")
    merged = new_key_lookup.attach(_mark_as_inserts(draft, offers)).withColumn(
        "upsert_action", action
    )
    row_count = target_keys.count() + new_key_lookup.most_rows
    return _write_partitions(
        draft, feed, merged.drop("_is_new"), row_count, metrics=metrics
    )


def revert(
    draft: Draft, feed: Feed, withdrawn: DataFrame, replacements: DataFrame
) -> DayPartitions:
    """Delete the withdrawn rows from silver and insert any replacements for their keys."""
    days = distinct_days(withdrawn)
    target = draft.table(feed.silver, days)
    delete_markers = withdrawn.select(feed.key, lit(1).alias("_lost"))
    marked = Lookup.measured(delete_markers, feed.key, withdrawn.count()).attach(target)
    retained = marked.filter(isnull("_lost")).drop("_lost")
    restored = _mark_as_inserts(draft, replacements).withColumn(
        "upsert_action", lit("reverted")
    )
    merged = retained.unionByName(restored, allowMissingColumns=True)
    return _write_partitions(draft, feed, merged, target.count(), days)


def cache_upsert_source(
    draft: Draft, feed: Feed, offers: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Cache an :func:`upsert` source, except on the initial load, which may be the full history."""
    return cached(offers) if draft.has(feed.silver) else nullcontext(offers)


def read_pruned_by_keys(
    release: Release, table: str, lookup_keys: DataFrame, key: str
) -> DataFrame:
    """Read a subset of a day-partitioned table that includes every match for ``lookup_keys``.

    For tables with a long history, row groups outside the key ranges are neither read nor shuffled.
    """
    months = {abs(day) // 100 for day in release.partitions(table) - {None}}
    if len(months) <= _RECENT_MONTHS:
        return release.table(table)
    return release.table(table).filter(build_key_range_filter(lookup_keys, key))


def distinct_days(rows: DataFrame) -> DayPartitions:
    """Collect the distinct partitions of rows with a ``date_key``; the date range bounds the result."""
    return {day for (day,) in rows.select(partition_value(rows)).distinct().collect()}


def replace_days(draft: Draft, name: str, rows: DataFrame, days: DayPartitions) -> None:
    """Replace the given days in a daily aggregate table that is too small to partition.

    Any of those days with no data in ``rows`` is deleted.
    """
    if draft.has(name):
        day = partition_value(rows)
        is_replaced = when(day.isNull(), None in days).otherwise(
            day.isin(days - {None})
        )
        rows = rows.unionByName(draft.table(name).filter(~is_replaced))
    draft.overwrite(name, rows)


def _write_partitions(
    draft: Draft,
    feed: Feed,
    rows: DataFrame,
    row_count: int,
    days: DayPartitions | None = None,
    metrics: Iterable[Column] = (),
) -> DayPartitions:
    """Write to silver, repartitioning small inputs by day for fewer files. Large ones skip the shuffle."""
    partition_col = feed.partition_by
    in_place = should_prefilter(row_count)
    output_rows = rows if in_place else repartition_by_day(rows, partition_col)
    return draft.overwrite_days(
        feed.silver, output_rows, partition_col, days, metrics, in_place
    )


def _mark_as_inserts(draft: Draft, offers: DataFrame) -> DataFrame:
    return merging.mark_as_inserts(offers.withColumn("run_no", lit(draft.run_no)))


def _change_columns(watched: Sequence[str]) -> list[Column]:
    compared_cols = _PARTITION, *watched
    old, new = (
        struct(*(f"{side}.{name}" for name in compared_cols)) for side in ("old", "new")
    )
    return [
        old[_PARTITION].alias("old_partition"),
        new[_PARTITION].alias("new_partition"),
        (old != new if watched else lit(True)).alias("differs"),
    ]


def _partitions_of_inserts(draft: Draft, merged: DataFrame, day: str) -> Column:
    """Aggregate the partitions this run inserts into. Null becomes 0, as ``collect_set`` drops nulls."""
    is_insert = (col("run_no") == draft.run_no) & (col("upsert_action") == "inserted")
    partition = coalesce(partition_value(merged, day), lit(0))
    return collect_set(when(is_insert, partition)).alias(_INSERTED_INTO)
