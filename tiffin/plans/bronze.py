"""Bronze layer: all parseable raw rows with their lineage, and a ledger of processed files."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, isnotnull, lit, now, when

from tiffin.execution import (
    cached,
    run_concurrently,
    create_literal_df,
    create_empty_df,
    create_paths_df,
)
from tiffin.functions.times import to_utc_ntz
from tiffin.reports.quality import null_rates_from_counts, null_counts
from tiffin.schemas import (
    CORRUPT_RECORD,
    EXTRAS,
    FAULT,
    FEEDS,
    LINEAGE,
    SOURCE_FILE,
    Feed,
)
from tiffin.sources.landing import Zone
from tiffin.sources.warehouse import Draft, Release

_FIRST_PENDING_RUNS = "first_run_missing_from_silver"
_NULL_COUNTS = "nulls_in_last_batch"


def rebuild(draft: Draft, zone: Zone, feeds: Collection[Feed] = FEEDS) -> None:
    """Rebuild the feeds' bronze, quarantine and ledger tables from all files in the zone."""
    for feed in feeds:
        forget(draft, feed)
    ingest_new_files(draft, zone, feeds)


def ingest_new_files(draft: Draft, zone: Zone, feeds: Collection[Feed] = FEEDS) -> None:
    """Ingest unprocessed files, quarantine invalid records, and add the files to the ledger.

    Rows and ledger are published atomically, so each file is ingested exactly once. Files are
    identified by path only. With no new files nothing is written, except to create missing tables.
    """

    def ingest_feed(feed: Feed) -> None:
        ingest_files(draft, zone, feed, zone.listing(feed))

    run_concurrently(draft.spark, *(partial(ingest_feed, feed) for feed in feeds))


def ingest_files(draft: Draft, zone: Zone, feed: Feed, listing_df: DataFrame) -> None:
    """Ingest the given entries of one feed's file listing, as in :func:`ingest_new_files`."""
    with cached(find_new_files(draft, feed, listing_df)) as new_files:
        if not draft.has(feed.bronze) or not new_files.isEmpty():
            run_concurrently(
                draft.spark,
                partial(_load_files, draft, zone, feed, new_files),
                partial(record, draft, feed, new_files),
            )


def find_new_files(release: Release, feed: Feed, files: DataFrame) -> DataFrame:
    """Return the files whose ``file_path`` is not in the feed's ledger."""
    if not release.has(feed.ledger):
        return files
    return files.join(release.table(feed.ledger), "file_path", "left_anti")


def record(draft: Draft, feed: Feed, files: DataFrame) -> None:
    """Mark files as processed in the ledger, including files with no rows."""
    draft.append(
        feed.ledger, files.select("file_path", to_utc_ntz(now()).alias("processed_at"))
    )


def append(draft: Draft, feed: Feed, rows: DataFrame) -> None:
    """Append rows with their ingestion timestamp and source file, and queue them for silver."""
    defaults = {name: lit(None).cast(dtype) for name, dtype in EXTRAS.items()}
    defaults[SOURCE_FILE] = col("source_file")
    optional_cols = (
        name if name in rows.columns else defaults[name].alias(name)
        for name in defaults
    )
    ingested_at = to_utc_ntz(now()).alias("_ingested_at")
    bronze_df = rows.select(*feed.fields, *LINEAGE, *optional_cols, ingested_at)
    observation = Observation()
    draft.append(feed.bronze, bronze_df.observe(observation, *null_counts(feed.fields)))
    draft.notes.setdefault(_NULL_COUNTS, {})[feed.name] = observation.get
    if draft.written[feed.bronze]["rows"] or not draft.has(feed.silver):
        draft.notes.setdefault(_FIRST_PENDING_RUNS, {}).setdefault(
            feed.name, draft.run_no
        )


def last_null_rates(release: Release, feed: Feed) -> DataFrame:
    """Return each field's null rate in the latest batch, from counts observed during the write."""
    counts = release.notes[_NULL_COUNTS][feed.name]
    schema = dict.fromkeys(counts, "bigint")
    return null_rates_from_counts(create_literal_df(release.spark, [counts], schema))


def forget(draft: Draft, feed: Feed) -> None:
    """Reset the feed's bronze, ledger and quarantine tables so the next append replaces them."""
    draft.forget(feed.bronze, feed.ledger, feed.quarantine)


def pop_pending_rows(draft: Draft) -> dict[Feed, DataFrame]:
    """Return each feed's pending rows. They are dequeued only if the draft is published."""
    first_runs = draft.notes.pop(_FIRST_PENDING_RUNS, {})
    pending_feeds = (feed for feed in FEEDS if feed.name in first_runs)
    return {
        feed: draft.appended_since(feed.bronze, first_runs[feed.name])
        for feed in pending_feeds
    }


def read_bronze_rows(release: Release, feed: Feed) -> DataFrame:
    """Return the feed's bronze table, or an empty DataFrame if it was never loaded."""
    if release.has(feed.bronze):
        return release.table(feed.bronze)
    return create_empty_df(release.spark, feed.fields | LINEAGE)


def _load_files(draft: Draft, zone: Zone, feed: Feed, files: DataFrame) -> None:
    """Append valid records, then quarantine invalid ones by rereading only the affected files."""
    raw_df = zone.read(feed, files)
    if FAULT not in raw_df.columns:
        return append(draft, feed, raw_df)

    is_invalid = isnotnull(FAULT)
    observation = Observation()
    affected_paths = collect_set(when(is_invalid, col(SOURCE_FILE))).alias("paths")
    append(draft, feed, raw_df.observe(observation, affected_paths).filter(~is_invalid))
    if paths := observation.get["paths"]:
        affected_files = files.join(
            create_paths_df(draft.spark, paths, "file_path"), "file_path", "left_semi"
        )
        invalid_df = zone.read(feed, affected_files).filter(is_invalid)
        quarantine_df = invalid_df.withColumnsRenamed(
            {FAULT: "reason", CORRUPT_RECORD: "raw_record"}
        )
        draft.append(feed.quarantine, quarantine_df.hint("rebalance"))
