"""Replay recorded rows as files that arrive over time, to backfill or simulate a load."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from tiffin import folders
from tiffin.execution import run_concurrently
from tiffin.functions.times import midnight
from tiffin.schemas import Feed
from tiffin.sources.landing import LandingZone

_LINES_PER_BLOCK = 1_000


def landed_before(day: date) -> Column:
    """Check whether a row landed before the start of ``day``."""
    return col("landed_at") < midnight(day)


def with_run_no(rows: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Assign each row a 1-based ``run_no``, assuming one run at each cutoff plus a final run."""
    past_cutoff_flags = ((~landed_before(cutoff)).cast("int") for cutoff in cutoffs)
    return rows.withColumn("run_no", sum(past_cutoff_flags, lit(1)))


def split_by_run(rows: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows into the runs of :func:`with_run_no`, using filters that allow predicate pushdown."""
    before_cutoff = [lit(False), *map(landed_before, cutoffs), lit(True)]
    return [
        rows.filter(~before_start & before_end)
        for before_start, before_end in zip(before_cutoff, before_cutoff[1:])
    ]


def land(zone: LandingZone, feed: Feed, rows: DataFrame, name: str = "replay") -> None:
    """Write recorded rows as a bundle with at least one file per core, for parallel reads."""
    zone.deliver(feed, _repartition_if_small(rows), name, gzip=True)


def land_in_turn(
    zone: LandingZone, feed: Feed, batches: Sequence[DataFrame]
) -> Iterator[int]:
    """Stage all batches and return an iterator that moves one into the landing zone per step."""
    staging_zone = LandingZone(
        zone.spark, f"{zone.root}/_waiting-{folders.unique_name()}"
    )
    names = [f"replay-{folders.unique_name()}" for _ in batches]
    run_concurrently(
        zone.spark,
        *(partial(land, staging_zone, feed, *args) for args in zip(batches, names)),
    )
    return _move_sequentially(
        zone.spark, names, staging_zone.bundle_folder(feed), zone.bundle_folder(feed)
    )


def stream_in_turn(batches: Sequence[DataFrame]) -> tuple[DataFrame, Iterator[int]]:
    """Return a Parquet file stream and an iterator that adds one batch to it per step."""
    spark = batches[0].sparkSession
    staging_path, input_path = (
        folders.create_scratch_folder(spark, label) for label in ("waiting", "arrived")
    )
    names = [f"batch-{index}" for index in range(len(batches))]

    def write_batch(batch: DataFrame, name: str) -> None:
        batch.write.parquet(f"{staging_path}/{name}")

    run_concurrently(
        spark, *(partial(write_batch, *args) for args in zip(batches, names))
    )
    reader = spark.readStream.schema(batches[0].schema).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(folders.unglobbed(input_path)), _move_sequentially(
        spark, names, staging_path, input_path
    )


def _move_sequentially(
    spark: SparkSession, names: list[str], source: str, target: str
) -> Iterator[int]:
    for batch_no, name in enumerate(names, 1):
        folders.move(spark, f"{source}/{name}", f"{target}/{name}")
        yield batch_no


def _repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores.

    A small, well-compressed table is read by a single task; large ones already have enough partitions.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(
        cores, "source_file", floor(col("line_no") / _LINES_PER_BLOCK)
    )
