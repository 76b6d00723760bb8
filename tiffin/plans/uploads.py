"""Load manually prepared files, which may not match the expected schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, now

from tiffin.execution import cached, run_concurrently
from tiffin.functions.times import to_utc_ntz
from tiffin.plans import bronze, loads
from tiffin.reports.uploads import schema_drift
from tiffin.schemas import CORRUPT_RECORD, ORDERS, RESTAURANTS, Feed
from tiffin.sources.catalogue import broken_catalogues, landed_records, parse_catalogues
from tiffin.sources.uploads import LINEAGE_RENAMES, UPLOAD_KEY, read_order_uploads
from tiffin.sources.warehouse import Draft, Warehouse, WriteCounts

HEADER_CHECKS = "upload_header_checks"
QUARANTINED_RECORDS = "quarantined_order_records"
QUARANTINED_CATALOGUES = "quarantined_catalogues"


def load_order_uploads(uploads: DataFrame, warehouse: Warehouse) -> WriteCounts:
    """Load order CSV files through to gold, mapping columns by name and quarantining bad records.

    Only the first upload to each path is ingested, in this run or any later one. Valid records
    without an order id reach bronze and are rejected by silver.
    """
    with warehouse.next_release(new_run=True) as draft:
        new_uploads = _register_new_uploads(draft, ORDERS, uploads)
        if new_uploads is not None:
            run_concurrently(
                draft.spark,
                partial(ingest_order_uploads, draft, new_uploads),
                partial(draft.append, HEADER_CHECKS, schema_drift(new_uploads)),
            )
    return draft.written | loads.process_pending(warehouse)


def load_catalogues(uploads: DataFrame, warehouse: Warehouse) -> WriteCounts:
    """Load restaurant JSON files through to gold, once per path, quarantining malformed files."""
    with warehouse.next_release(new_run=True) as draft:
        new_uploads = _register_new_uploads(draft, RESTAURANTS, uploads)
        if new_uploads is not None:
            ingest_catalogues(draft, new_uploads)
    return draft.written | loads.process_pending(warehouse)


def ingest_order_uploads(draft: Draft, uploads: DataFrame) -> None:
    """Append the valid records from all uploads to bronze and quarantine the invalid ones."""
    with cached(read_order_uploads(uploads)) as records:
        valid_records = records.filter(col("reason").isNull()).withColumnsRenamed(
            LINEAGE_RENAMES
        )
        run_concurrently(
            draft.spark,
            partial(bronze.append, draft, ORDERS, valid_records),
            partial(quarantine_records, draft, records),
        )


def quarantine_records(draft: Draft, records: DataFrame) -> None:
    """Append invalid order records to the quarantine table, with their reason and raw text."""
    detail_columns = ["record_no", "reason", "bad_column", "field_count", "raw_record"]
    invalid_records = records.filter(col("reason").isNotNull()).select(
        *UPLOAD_KEY, *detail_columns
    )
    draft.append(QUARANTINED_RECORDS, invalid_records)


def rebuild_catalogues(draft: Draft, files: DataFrame) -> None:
    """Rebuild bronze restaurants and the catalogue quarantine table from the given files."""
    bronze.forget(draft, RESTAURANTS)
    draft.forget(QUARANTINED_CATALOGUES)
    ingest_catalogues(draft, files)


def ingest_catalogues(draft: Draft, files: DataFrame) -> None:
    """Append restaurants from valid catalogues to bronze and quarantine the malformed files.

    If the ``landed_at`` column is missing, it defaults to the current time.
    """
    if "landed_at" not in files.columns:
        files = files.withColumn("landed_at", to_utc_ntz(now()))
    with cached(parse_catalogues(files)) as catalogues:
        records = landed_records(catalogues).withColumnsRenamed(LINEAGE_RENAMES)
        run_concurrently(
            draft.spark,
            partial(
                bronze.append,
                draft,
                RESTAURANTS,
                records.filter(isnull(CORRUPT_RECORD)),
            ),
            partial(
                draft.append, QUARANTINED_CATALOGUES, broken_catalogues(catalogues)
            ),
        )


def _register_new_uploads(
    draft: Draft, feed: Feed, uploads: DataFrame
) -> DataFrame | None:
    """Record the new paths and return their earliest uploads, or None if there is nothing to do."""
    earliest_uploads = uploads.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at")
    )
    new_files = bronze.find_new_files(draft, feed, earliest_uploads)
    if draft.has(feed.bronze) and new_files.isEmpty():
        return None
    bronze.record(draft, feed, new_files)
    return uploads.join(new_files, list(UPLOAD_KEY), "left_semi")
