"""An LSM-style store of previously seen line hashes, organised as levels of sorted runs.

Each batch adds one run to level 0. When a level is full, its runs are compacted into a single run
on the next level, so the run count grows logarithmically with the batch count. All runs are Parquet
tables with identical bucketing, sorted by hash, so Spark can sort-merge join them with a batch
without shuffling or re-sorting them.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tiffin import folders
from tiffin.execution import create_empty_df, session_setting
from tiffin.schemas import to_ddl

RUNS_PER_LEVEL = 3

# ``keeper`` is set only in the run where a line first appeared. Later runs only add to ``n_docs``.
_ENTRY_FIELDS = {"line_hash": "binary", "n_docs": "bigint", "keeper": "bigint"}
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class LineRunStore:
    """Sorted runs of line hashes in a shared folder. Supports only one writer at a time.

    Runs are immutable. A batch is committed once a manifest file lists its run, so an interrupted
    job can safely retry the batch. ``buckets`` is fixed by the first batch and defaults to the
    session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs_per_level: int = RUNS_PER_LEVEL,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        self._spark = spark
        self._folder = folders.qualify_path(spark, folder)
        self._runs_per_level = runs_per_level
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.last_batch = -1
        self.levels: list[list[str]] = []
        if latest_manifest := folders.get_last_name(
            spark, self._folder, "batch-*.json"
        ):
            state = json.loads(
                folders.read_text(spark, f"{self._folder}/{latest_manifest}")
            )
            self._buckets = state["buckets"]
            self.last_batch = state["batch"]
            self.levels = state["levels"]

    def add_batch(self, batch_no: int, lines: DataFrame) -> None:
        """Commit a batch of ``line_hash`` and ``doc_id`` rows. A document must not span batches.

        For a previously unseen line, ``keeper`` is the largest ``doc_id`` in the batch containing
        it. Rows with a null id are ignored. Batch numbers increase from 0, and replaying a batch is
        a no-op.
        """
        if batch_no <= self.last_batch:
            return
        line_doc_pairs = (
            lines.select("line_hash", col("doc_id").cast("bigint")).dropna().distinct()
        )
        line_counts = line_doc_pairs.groupBy("line_hash").agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
        )
        new_lines = self.unseen(line_counts.drop("n_docs"))
        run = self._write(
            line_counts.drop("keeper").join(
                new_lines.hint("merge"), "line_hash", "left"
            )
        )

        levels = self._with_run(self.levels, run)
        state = json.dumps(
            {"buckets": self._buckets, "batch": batch_no, "levels": levels}
        )
        folders.create_text(
            self._spark, f"{self._folder}/batch-{batch_no:012}.json", state
        )
        self.last_batch, self.levels = batch_no, levels

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return rows whose ``line_hash`` is not stored, using one sort-merge anti join per run."""
        for run in self._runs():
            lines = lines.join(self._read(run).hint("merge"), "line_hash", "left_anti")
        return lines

    def totals(self) -> DataFrame:
        """Return the document count and retaining document id (``keeper``) per ``line_hash``."""
        return self._merged(self._runs())

    def _runs(self) -> list[str]:
        return [run for level in reversed(self.levels) for run in level]

    def _with_run(self, levels: list[list[str]], run: str) -> list[list[str]]:
        """Add a run to the lowest level, recursively compacting each full level into the next."""
        lowest_level, *higher_levels = levels or [[]]
        lowest_level = [*lowest_level, run]
        if len(lowest_level) < self._runs_per_level:
            return [lowest_level, *higher_levels]
        return [
            [],
            *self._with_run(higher_levels, self._write(self._merged(lowest_level))),
        ]

    def _merged(self, runs: list[str]) -> DataFrame:
        if not runs:
            return create_empty_df(self._spark, _ENTRY_FIELDS)
        return reduce(_merge_runs, map(self._read, reversed(runs)))

    def _write(self, entries: DataFrame) -> str:
        run = f"run-{folders.unique_name()}"
        one_file_per_bucket = entries.repartition(self._buckets, "line_hash")
        writer = one_file_per_bucket.write.bucketBy(self._buckets, "line_hash").sortBy(
            "line_hash"
        )
        bucket_ordering_enabled = session_setting(
            self._spark, _BUCKET_ORDERING_SETTING, "true"
        )
        with bucket_ordering_enabled, self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=f"{self._folder}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} ({to_ddl(_ENTRY_FIELDS)}) USING parquet
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS
                LOCATION :path""",
                {"path": f"{self._folder}/{run}"},
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucketing metadata from the catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        table = f"tiffin_line_run_{folders.unique_name()}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Avoid union + groupBy: Spark 4.1 incorrectly treats a union of bucketed scans as bucketed.
    joined = newer.alias("newer").join(
        older.alias("older").hint("merge"), "line_hash", "full"
    )
    return joined.selectExpr(
        "line_hash",
        "zeroifnull(newer.n_docs) + zeroifnull(older.n_docs) AS n_docs",
        "coalesce(newer.keeper, older.keeper) AS keeper",
    )
