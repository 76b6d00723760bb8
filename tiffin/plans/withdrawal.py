"""Roll back ingested order files from the warehouse using row-level lineage."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.execution import run_concurrently, pinned
from tiffin.operators.joins import Lookup
from tiffin.plans import gold, loads, silver
from tiffin.schemas import ORDERS, ORIGIN
from tiffin.sources.warehouse import Warehouse, WriteCounts


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> WriteCounts:
    """Delete order rows whose ``source_file`` matches a ``file_path`` in ``files``, in one release.

    Each affected order reverts to its latest remaining row, or is deleted if none remains. Only the
    bronze folders and day partitions that contained those rows are rewritten. The paths stay in the
    ledger, so the files are not re-ingested. Withdrawing them again is a no-op.
    """
    write_counts = loads.process_pending(warehouse)
    paths = pinned(files.select(col("file_path").alias("source_file")).distinct())
    join_paths = partial(Lookup.measured(paths, "source_file").join, spread_by=ORIGIN)
    with warehouse.next_release(new_run=True) as draft:
        tables = filter(draft.has, (ORDERS.bronze, ORDERS.rejected, ORDERS.quarantine))
        run_concurrently(
            draft.spark, *(partial(draft.take_out, name, join_paths) for name in tables)
        )
        if ORDERS.bronze in draft.written:
            silver.revert_orders(
                draft, join_paths(draft.table(ORDERS.silver), "left_semi")
            )
            gold.refresh(draft)
    return write_counts | draft.written
