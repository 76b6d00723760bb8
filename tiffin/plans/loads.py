"""Full and incremental loads from landing files to gold.

A load has three stages. Each reads a work queue that the previous stage published together with
its tables, so a run can stop at any point and the next one resumes it. Every job returns its
write metrics per table: the row count, plus additional counts for silver orders.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tiffin.execution import run_concurrently
from tiffin.operators.outliers import Fences
from tiffin.plans import bronze, gold, preparation, silver
from tiffin.plans.linking import DEFAULT_SEED
from tiffin.schemas import FEEDS, ORDERS, Feed
from tiffin.sources.landing import LandingZone, Zone
from tiffin.sources.warehouse import Warehouse, WriteCounts

log = logging.getLogger(__name__)

NULL_RATES = "order_null_rates"

_FULL_LOAD_FENCES = "full_load_fences"


def full_load(zone: Zone, warehouse: Warehouse) -> WriteCounts:
    """Rebuild all layers from every file in the zone and publish them atomically.

    The ledger is rebuilt too, so the next incremental load does not reprocess these files.
    """
    with warehouse.next_release(new_run=True) as draft:
        bronze.rebuild(draft, zone)
        bronze.pop_pending_rows(draft)
        bronze_tables = {feed: draft.table(feed.bronze) for feed in FEEDS}
        run_concurrently(
            draft.spark,
            lambda: silver.rebuild(draft, bronze_tables),
            lambda: draft.overwrite(NULL_RATES, bronze.last_null_rates(draft, ORDERS)),
        )
        draft.notes[_FULL_LOAD_FENCES] = silver.current_fences(draft)
        gold.rebuild(draft)
    return _log_written("Full load", draft.written)


def prepare_and_load(
    files: DataFrame,
    zone: LandingZone,
    warehouse: Warehouse,
    as_of: date,
    seed: int = DEFAULT_SEED,
) -> WriteCounts:
    """Prepare the downloaded source files, then run a full load through to gold."""
    preparation.prepare(files, zone, as_of, seed)
    return full_load(zone, warehouse)


def increment(
    zone: Zone, warehouse: Warehouse, feeds: Collection[Feed] = FEEDS
) -> WriteCounts:
    """Run the scheduled load: ingest new files, upsert into silver and refresh the changed days.

    Any batch left unfinished by an earlier run is processed first. If there is no such batch and
    there are no new files, nothing is written.
    """
    write_counts = update_silver(warehouse)
    write_counts |= update_bronze(zone, warehouse, feeds)
    write_counts |= process_pending(warehouse)
    return _log_written("Increment", write_counts)


def catch_up(
    zone: Zone, warehouse: Warehouse, feeds: Collection[Feed] = FEEDS
) -> WriteCounts:
    """Ingest new files, then reprocess all orders using the last full load's outlier fences.

    This requires a full scan of bronze, but makes outlier flags and normalised measures
    comparable across the whole table.
    """
    saved_quartiles = warehouse.current().notes.get(_FULL_LOAD_FENCES)
    if saved_quartiles is None:
        raise LookupError(
            f"{warehouse.root} has had no full load to take the fences from"
        )
    write_counts = update_bronze(zone, warehouse, feeds)
    with warehouse.next_release() as draft:
        fences = {
            measure: Fences(*quartiles)
            for measure, quartiles in saved_quartiles.items()
        }
        silver.load(draft, bronze.pop_pending_rows(draft), reclean_under=fences)
    return _log_written(
        "Catch-up", write_counts | draft.written | update_gold(warehouse)
    )


def repair_flags(warehouse: Warehouse) -> WriteCounts:
    """Recompute the outlier flags of silver and gold orders using the current fences."""
    with warehouse.next_release() as draft:
        silver.repair_flags(draft)
        gold.refresh(draft)
    return _log_written("Flag repair", draft.written)


def update_bronze(
    zone: Zone, warehouse: Warehouse, feeds: Collection[Feed] = FEEDS
) -> WriteCounts:
    """First stage: start a new run and ingest the files not yet in the ledger."""
    with warehouse.next_release(new_run=True) as draft:
        bronze.ingest_new_files(draft, zone, feeds)
    return draft.written


def update_silver(warehouse: Warehouse) -> WriteCounts:
    """Second stage: clean the pending bronze rows and upsert them into silver."""
    with warehouse.next_release() as draft:
        silver.load(draft, bronze.pop_pending_rows(draft))
    return draft.written


def update_gold(warehouse: Warehouse) -> WriteCounts:
    """Third stage: propagate silver changes to gold."""
    with warehouse.next_release() as draft:
        gold.refresh(draft)
    return draft.written


def process_pending(warehouse: Warehouse) -> WriteCounts:
    """Process pending bronze rows through the silver and gold stages."""
    return update_silver(warehouse) | update_gold(warehouse)


def _log_written(job_name: str, write_counts: WriteCounts) -> WriteCounts:
    if write_counts:
        log.info("%s wrote %s", job_name, write_counts)
    else:
        log.info("%s found nothing new; nothing was processed", job_name)
    return write_counts
