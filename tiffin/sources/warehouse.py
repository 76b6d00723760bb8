"""Versioned Parquet tables with staged writes and atomic publishing.

Plain Parquet cannot replace files atomically, so each write goes to a new folder. A small JSON
manifest, the release, lists the folders that make up each table::

    <root>/silver_orders/write_id=w3f9c.../date_key=20240219/part-....parquet
    <root>/_releases/0000000007.json

Data becomes visible only when its release is published. This hides failed writes from readers,
lets a job overwrite individual day partitions, and keeps earlier snapshots readable. Only one job
may write at a time.
"""

import bisect
import copy
import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NotRequired, TypedDict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tiffin import folders
from tiffin.execution import run_concurrently, create_empty_df, with_settings
from tiffin.schemas import Fields, to_ddl
from tiffin.sources import views

log = logging.getLogger(__name__)

# Partition values: dates as yyyyMMdd integers, or None for undated rows. Tables with an
# UNDATED_WEEK column partition undated rows by it and use the negated week as the partition value.
DayPartitions = set[int | None]
UNDATED_WEEK = "undated_week"

# Per table, the number of ``rows`` written and any other metrics observed during the write.
WriteCounts = dict[str, dict[str, int]]

# Number of appends to a partition or table that triggers compaction.
MOST_SMALL_WRITES = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# _SUCCESS files are unnecessary because the manifest records which writes succeeded.
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Earlier releases retain their files, so every partition rewrite increases storage use.
_COMPRESSION = "zstd"

# One open writer per partition lets a task skip sorting. Past this limit, Spark sorts the rest.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


class Table(TypedDict):
    """Table metadata: the schema and the data folders under ``<root>/<table>``.

    ``most_rows`` is an upper bound on the row count, derived from write metrics.
    """

    fields: Fields
    folders: list[str]
    most_rows: int
    shows: NotRequired[views.JoinedColumns]


class Release:
    """A consistent snapshot of all tables.

    ``run_no`` counts the batches ingested so far, ``notes`` holds job state persisted between
    runs, and ``written`` holds the row counts of this release's writes.
    """

    def __init__(self, warehouse: "Warehouse", number: int, state: dict):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.number = number
        self.run_no: int = state.get("run_no", 0)
        self.notes: dict = state.get("notes", {})
        self.tables: dict[str, Table] = state.get("tables", {})
        self.written: WriteCounts = state.get("written", {})

    def state(self) -> dict:
        """Return the contents of the release manifest."""
        return {
            attr: getattr(self, attr)
            for attr in ("run_no", "notes", "tables", "written")
        }

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def table(
        self, name: str, partitions: Iterable[int | None] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions without listing the others."""
        df = self.own_columns(name, partitions)
        if join_spec := self.tables[name].get("shows"):
            lookup_df = self.table(join_spec["table"]).select(
                join_spec["key"], *join_spec["columns"]
            )
            joined_df = df.join(lookup_df, join_spec["key"], "left")
            return joined_df.selectExpr(*df.columns, *join_spec["columns"])
        return df

    def own_columns(
        self, name: str, partitions: Iterable[int | None] | None = None
    ) -> DataFrame:
        """Read a table like :meth:`table`, but without its joined lookup columns."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name}")
        return self._read(name, self._folders(name, partitions))

    def appended_since(self, name: str, run_no: int) -> DataFrame:
        """Return the rows appended in run ``run_no`` or later."""
        recent_partitions = (
            last_run for last_run in self.partitions(name) if last_run >= run_no
        )
        return self.table(name, recent_partitions).filter(col("run_no") >= run_no)

    def most_rows(self, name: str) -> int:
        """Return an upper bound on the table's row count without scanning it."""
        return self.tables[name]["most_rows"] if self.has(name) else 0

    def count_stored(self, name: str) -> int:
        """Count the rows currently in the table's files, treating missing folders as empty."""
        base_path = f"{self.root}/{name}"
        existing_dirs = {
            d
            for d in self._folders(name)
            if folders.exists(self.spark, f"{base_path}/{d}")
        }
        return self._read(name, existing_dirs).count() if existing_dirs else 0

    def partitions(self, name: str) -> DayPartitions:
        """Return the values of a partitioned table's non-empty partitions."""
        return set(map(_parse_partition_value, self._folders(name)))

    def fragmented(self, name: str) -> DayPartitions:
        """Return the partitions that have accumulated enough writes to need compaction."""
        write_counts = Counter(map(_parse_partition_value, self._folders(name)))
        return {
            day for day, count in write_counts.items() if count >= MOST_SMALL_WRITES
        }

    def rewritten_since(self, baseline: "Release", name: str) -> DayPartitions:
        """Return the partitions added, changed or emptied since the ``baseline`` release."""
        return set(
            map(_parse_partition_value, self._folders(name) ^ baseline._folders(name))
        )

    def _read(self, name: str, subdirs: set[str], *extra_columns: str) -> DataFrame:
        schema = self.tables[name]["fields"]
        base_path = f"{self.root}/{name}"
        read_schema = schema | {"write_id": "string"}
        paths = [
            folders.unglobbed(f"{base_path}/{subdir}") for subdir in sorted(subdirs)
        ]
        if paths:
            df = (
                self.spark.read.schema(to_ddl(read_schema))
                .option("basePath", base_path)
                .parquet(*paths)
            )
        else:
            df = create_empty_df(self.spark, read_schema)
        return df.selectExpr(*schema, *extra_columns)

    def _folders(
        self, name: str, partitions: Iterable[int | None] | None = None
    ) -> set[str]:
        subdirs = set(self.tables[name]["folders"]) if self.has(name) else set()
        if partitions is None:
            return subdirs
        selected_partitions = set(partitions)
        return {d for d in subdirs if _parse_partition_value(d) in selected_partitions}


class Draft(Release):
    """An unpublished release that reads its own writes. ``previous`` is its base snapshot.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: "Warehouse", previous: Release):
        state = copy.deepcopy(previous.state() | {"written": {}})
        super().__init__(warehouse, previous.number + 1, state)
        self.previous = previous

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite an unpartitioned table."""
        write_dir = _generate_write_id()
        self._write(name, df, write_dir)
        self._define(name, df, {write_dir})

    def overwrite_days(
        self,
        name: str,
        df: DataFrame,
        day_column: str,
        days: DayPartitions | None = None,
        metrics: Iterable[Column] = (),
        in_place: bool = False,
    ) -> DayPartitions:
        """Overwrite the given day partitions (all by default). Rows for other days are appended.

        Each task writes one file per day it holds, so apply :func:`repartition_by_day` first
        unless ``df`` comes directly from a table with the same partitioning. If each task has
        enough rows to fill its files anyway, prefer ``in_place``, which needs no shuffle or sort;
        ``df`` must then have no ``Observation`` attached. ``metrics`` are aggregates to observe
        during the write. Returns the partitions that changed.
        """
        if in_place:
            df = with_settings(df, _UNSORTED_WRITE)
        write_dir = _generate_write_id()
        self._write(name, df, write_dir, _partition_columns(df, day_column), metrics)
        added_dirs = set(
            _list_partition_folders(self.spark, f"{self.root}/{name}", write_dir)
        )
        replaced_dirs = self._folders(name, days)
        self._define(name, df, (self._folders(name) - replaced_dirs) | added_dirs)
        return set(map(_parse_partition_value, added_dirs | replaced_dirs))

    def show_from(self, name: str, join_spec: views.JoinedColumns) -> None:
        """Register a read-time join, so lookup changes do not require rewriting this table."""
        self.tables[name]["shows"] = join_spec

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows as the current run's partition, creating the table if needed."""
        self.gather(name)
        self._rewrite(name, set(), df.withColumn("run_no", lit(self.run_no)))

    def gather(
        self, name: str, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the smaller half of a table's folders once there are ``MOST_SMALL_WRITES``.

        This bounds manifest size and the folders opened per read without rewriting large folders.
        If ``reduce_fn`` is given, it is applied to the whole table and its result replaces it.
        """
        base_path = f"{self.root}/{name}"
        subdirs = self._folders(name)
        if len(subdirs) < MOST_SMALL_WRITES:
            return
        if reduce_fn:
            return self._rewrite(name, subdirs, reduce_fn(self.table(name)))
        dirs_by_size = sorted(
            subdirs, key=lambda d: folders.size_bytes(self.spark, f"{base_path}/{d}")
        )
        small_dirs = set(dirs_by_size[: len(subdirs) // 2 + 1])
        self._rewrite(name, small_dirs, self._read(name, small_dirs).hint("rebalance"))

    def take_out(
        self, name: str, join_deletes: Callable[[DataFrame, str], DataFrame]
    ) -> None:
        """Delete matching rows by rewriting only the appended folders that contain them.

        ``join_deletes`` joins a DataFrame to the keys to delete, using the given join type.
        """
        deletes_df = join_deletes(
            self._read(name, self._folders(name), "write_id"), "left_semi"
        )
        affected_writes = deletes_df.select("write_id").distinct().collect()
        write_dirs = {f"write_id={write_id}" for (write_id,) in affected_writes}
        if subdirs := {
            d for d in self._folders(name) if d.partition("/")[0] in write_dirs
        }:
            df = self._read(name, subdirs)
            self._rewrite(
                name, subdirs, join_deletes(df, "left_anti").select(df.columns)
            )

    def forget(self, *names: str) -> None:
        """Drop tables from the draft and its in-memory base. Published releases are unaffected."""
        for name in names:
            self.tables.pop(name, None)
            self.previous.tables.pop(name, None)

    def _rewrite(self, name: str, subdirs: set[str], df: DataFrame) -> None:
        """Replace the given appended folders with ``df``, in a folder named for its latest run."""
        write_dir = f"{_generate_write_id()}/run={max(map(_parse_partition_value, subdirs), default=self.run_no)}"
        self._write(name, df, write_dir)
        added_dirs = {write_dir} if self.written[name]["rows"] else set()
        self._define(name, df, (self._folders(name) - subdirs) | added_dirs)

    def _define(self, name: str, df: DataFrame, subdirs: set[str]) -> None:
        max_retained_rows = self.most_rows(name) if subdirs & self._folders(name) else 0
        self.tables[name] = Table(
            fields=dict(df.dtypes),
            folders=sorted(subdirs),
            most_rows=max_retained_rows + self.written[name]["rows"],
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        write_dir: str,
        partition_by: Iterable[str] = (),
        metrics: Iterable[Column] = (),
    ) -> None:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"), *metrics)
        writer = observed_df.write.option(_SUCCESS_MARKER, False).partitionBy(
            *partition_by
        )
        writer.parquet(f"{self.root}/{name}/{write_dir}", compression=_COMPRESSION)
        self.written[name] = observation.get
        log.info("Wrote %s: %s", name, self.written[name])


class Warehouse:
    """The tables under one root folder. All state is persisted, so any process can resume work.

    If ``namespace`` is set, published tables are also registered as views in the Spark catalog.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.namespace = namespace
        self._releases = f"{self.root}/_releases"
        self._seen = 0

    def release(self, number: int) -> Release:
        """Load a release by number. Release 0 is the empty warehouse."""
        state = (
            json.loads(folders.read_text(self.spark, self._path(number)))
            if number
            else {}
        )
        return Release(self, number, state)

    def current(self) -> Release:
        """Return the latest release. Numbers are contiguous, so no directory listing is needed."""
        latest, step = self._seen, 1
        while step:
            if folders.exists(self.spark, self._path(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        self._seen = latest
        return self.release(latest)

    def table(self, name: str) -> DataFrame:
        """Read the latest published version of a table.

        For a consistent snapshot of several tables, read them from one :meth:`current` release.
        """
        return self.current().table(name)

    def as_of(self, run_no: int) -> Release:
        """Return the snapshot as of the end of the given run."""
        numbers = range(1, self.current().number + 1)
        return self.release(
            bisect.bisect(numbers, run_no, key=lambda n: self.release(n).run_no)
        )

    @contextmanager
    def next_release(self, new_run: bool = False) -> Iterator[Draft]:
        """Yield a draft and publish it atomically, unless the block raises or writes nothing."""
        draft = Draft(self, self.current())
        if new_run:
            draft.run_no += 1
        yield draft
        if draft.written:
            folders.create_text(
                self.spark, self._path(draft.number), json.dumps(draft.state())
            )
            if self.namespace:
                self._point_views(draft, draft.written)

    def register_views(self) -> None:
        """Register a view for every published table. Required once for a new catalog."""
        if not self.namespace:
            raise ValueError("Views need a namespace")
        release = self.current()
        self._point_views(release, release.tables)

    def unused_folders(self, keep_from_run: int) -> list[str]:
        """List folders not referenced by the last release of ``keep_from_run`` or any later one.

        The library does not delete them. Remove them with the storage system's own tools while no
        job is writing.
        """
        numbers = range(self.as_of(keep_from_run).number, self.current().number + 1)
        referenced_dirs = {
            f"{name}/{subdir}"
            for number in numbers
            for name, table in self.release(number).tables.items()
            for subdir in table["folders"]
        }
        stored_dirs = []
        for name in folders.list_names(self.spark, self.root, "[!_]*"):
            for write_dir in folders.list_names(
                self.spark, f"{self.root}/{name}", "write_id=*"
            ):
                subdirs = _list_partition_folders(
                    self.spark, f"{self.root}/{name}", write_dir
                ) or [write_dir]
                stored_dirs += [f"{name}/{subdir}" for subdir in subdirs]
        return [
            f"{self.root}/{subdir}"
            for subdir in stored_dirs
            if subdir not in referenced_dirs
        ]

    def _path(self, number: int) -> str:
        return f"{self._releases}/{number:010}.json"

    def _point_views(self, release: Release, names: Collection[str]) -> None:
        def build_query(name: str) -> str:
            table = release.tables[name]
            sql = views.build_parquet_sql(
                table["fields"], f"{self.root}/{name}", table["folders"]
            )
            join_spec = table.get("shows")
            return (
                views.build_join_sql(sql, build_query(join_spec["table"]), join_spec)
                if join_spec
                else sql
            )

        def refresh_view(name: str) -> None:
            views.create_or_replace_view(
                self.spark, f"{self.namespace}.{name}", build_query(name)
            )

        affected_tables = (
            name
            for name, table in release.tables.items()
            if name in names or table.get("shows", {}).get("table") in names
        )
        views.create_namespace(self.spark, self.namespace, f"{self.root}/_namespace")
        run_concurrently(
            self.spark, *(partial(refresh_view, name) for name in affected_tables)
        )


def repartition_by_day(df: DataFrame, day_column: str) -> DataFrame:
    """Rebalance by day so small partitions write one file and large ones are split across tasks."""
    return df.hint("rebalance", *_partition_columns(df, day_column))


def partition_value(df: DataFrame, day_column: str = "date_key") -> Column:
    """Return each row's partition value, encoded as in ``DayPartitions``."""
    day = col(day_column)
    return coalesce(day, -col(UNDATED_WEEK)) if UNDATED_WEEK in df.columns else day


def _partition_columns(df: DataFrame, day_column: str) -> list[str]:
    return [UNDATED_WEEK, day_column] if UNDATED_WEEK in df.columns else [day_column]


def _list_partition_folders(
    spark: SparkSession, base_path: str, write_dir: str
) -> list[str]:
    weeks = folders.list_names(spark, f"{base_path}/{write_dir}", f"{UNDATED_WEEK}=*")
    parents = [f"{write_dir}/{week}" for week in weeks] or [write_dir]
    return [
        f"{parent}/{day}"
        for parent in parents
        for day in folders.list_names(spark, f"{base_path}/{parent}", "*=*")
    ]


def _generate_write_id() -> str:
    """Generate a unique ``write_id=`` folder name.

    The ``w`` prefix stops Spark from inferring an ID such as 12e345678 to be a huge number.
    """
    return f"write_id=w{folders.unique_name()}"


def _parse_partition_value(part: str) -> int | None:
    partition_spec = dict(segment.split("=") for segment in part.split("/"))
    *_, leaf_value = partition_spec.values()
    if leaf_value != _NULL_PARTITION:
        return int(leaf_value)
    week = partition_spec.get(UNDATED_WEEK, _NULL_PARTITION)
    return None if week == _NULL_PARTITION else -int(week)
