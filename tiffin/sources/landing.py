"""The landing zone: the folders in which order, review and restaurant files arrive.

::

    <root>/orders/**/*.csv          external files from other systems or users, read by column name
    <root>/reviews/**/*.csv
    <root>/restaurants/**/*.json    one JSON array per file
    <root>/bundles/<feed>/<name>/   written by this library

A bundle combines records from many files, so it stores their lineage in three additional columns.
For external files, lineage is derived from the file itself.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    now,
    timestamp_micros,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tiffin import folders
from tiffin.execution import (
    input_paths,
    create_empty_df,
    clone_session,
    session_setting,
    min_split_bytes,
)
from tiffin.functions import csv_text
from tiffin.functions.times import to_utc_ntz
from tiffin.schemas import (
    CORRUPT_RECORD,
    EXTRA_COLUMNS,
    EXTRAS,
    FAULT,
    LINEAGE,
    SOURCE_FILE,
    Feed,
    to_ddl,
)
from tiffin.sources import csv_files, exports, lineage, uploads
from tiffin.sources.catalogue import landed_records, parse_catalogues

# By default a stream skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# By default Spark starts one listing task per explicitly specified file path.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark estimates the cost of opening a file at 4 MB, so it would start a task per 32 tiny files.
_SMALL_FILES_PER_TASK = 4_000
_SMALL_BYTES_PER_TASK = 64 * 1024 * 1024
_LISTING_TASKS_PER_CORE = 2

_METADATA_FIELDS = (
    LINEAGE | EXTRAS | dict.fromkeys((SOURCE_FILE, CORRUPT_RECORD, FAULT), "string")
)

Reader = DataFrameReader | DataStreamReader
Paths = str | list[str]


class Zone(Protocol):
    """Interface for listing and reading the input files of a load."""

    def listing(self, feed: Feed) -> DataFrame:
        """Return one row per file of the feed, with its ``file_path``."""

    def read(self, feed: Feed, files: DataFrame) -> DataFrame:
        """Read a subset of the listed files, returning their fields, lineage and ``_source_file``."""


class LandingZone:
    """A filesystem-backed landing zone in which a corrupt file never blocks reading the others.

    External CSV files may have any size, line endings and column order. Missing fields are null,
    and unknown ones go to ``extra_columns``. A record that does not match its header or the feed's
    types has the error reason in ``_fault`` and its raw text in ``_corrupt_record``. An entirely
    unusable file produces a single error row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)

    def drop_folder(self, feed: Feed) -> str:
        """Return the folder where external systems write the feed's files."""
        return f"{self.root}/{feed.name}/"

    def bundle_folder(self, feed: Feed, name: str = "") -> str:
        """Return the named bundle's folder, or by default the parent of all the feed's bundles."""
        return f"{self.root}/bundles/{feed.name}/{name}"

    def deliver(
        self,
        feed: Feed,
        df: DataFrame,
        name: str,
        by_day: bool = False,
        gzip: bool = False,
    ) -> None:
        """Write rows and their lineage as a bundle, overwriting any bundle with the same name.

        ``extra_columns`` is serialised as one JSON column to avoid name collisions with the fields.
        Lineage values repeat across rows, so ``gzip`` greatly reduces the bundle's size.
        """
        write_csv = exports.write_daily_csv if by_day else exports.write_csv
        write = exports.write_json if feed.file_format == "json" else write_csv
        extras_json = (
            to_json(EXTRA_COLUMNS) if EXTRA_COLUMNS in df.columns else lit(None)
        )
        columns = [
            *feed.fields,
            *LINEAGE,
            extras_json.cast("string").alias(EXTRA_COLUMNS),
        ]
        write(df.select(columns), self.bundle_folder(feed, name), gzip)

    def read_bundle(self, feed: Feed, name: str) -> DataFrame:
        """Read a bundle written by :meth:`deliver`, with the same columns as :meth:`read`."""
        folder = folders.unglobbed(self.bundle_folder(feed, name))
        return self._bundled(self.spark.read, feed, folder)

    def listing(self, feed: Feed) -> DataFrame:
        """List the path, modification time and size of the feed's files without opening them.

        Empty files have a null modification time.
        """
        exports.finish_swaps(self.spark, self.bundle_folder(feed))
        drop_path, bundle_path = self._watched(feed)
        external_files = _list_files(self.spark.read, feed, drop_path)
        bundle_files = _list_files(self.spark.read, feed, bundle_path, or_gzip=True)
        # A scan skips empty files, but they still need to be recorded and quarantined.
        all_external_paths = input_paths(external_files).select(
            lineage.plain_path("path").alias("file_path")
        )
        return (
            all_external_paths.join(external_files, "file_path", "left")
            .fillna(0)
            .unionByName(bundle_files)
        )

    def arriving(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Stream the rows of :meth:`listing`. An empty file triggers a batch but yields no row."""
        drop_path, bundle_path = self._watched(feed)
        external_files = _list_files(
            self._stream_reader(files_per_batch, in_bulk=True), feed, drop_path
        )
        bundle_files = _list_files(
            self._stream_reader(files_per_batch), feed, bundle_path, or_gzip=True
        )
        # A join inherits its left side's session, which keeps the stream in the caller's session.
        single_row_df = self.spark.range(0, 1, numPartitions=1).select()
        return broadcast(single_row_df).crossJoin(
            external_files.unionByName(bundle_files)
        )

    def read(self, feed: Feed, files: DataFrame) -> DataFrame:
        """Read any number of files from :meth:`listing` without opening any others.

        Their paths are collected to the driver, as they are for every scan that Spark plans.
        """
        split_threshold = min_split_bytes(self.spark)
        selected_files = files.select("file_path", "size_bytes").collect()
        num_tasks = self._tasks_for(
            [size for _, size in selected_files if size <= split_threshold]
        )
        load_small_csv = partial(self._dropped_csv, whole_file_tasks=num_tasks)
        load_large_csv = self._dropped_csv
        paths_by_loader = {}
        for path, size in selected_files:
            if not path.startswith(self.drop_folder(feed)):
                load = self._bundled
            elif size == 0:
                load = self._empty
            elif feed.file_format == "json":
                load = self._dropped_whole
            else:
                load = load_small_csv if size <= split_threshold else load_large_csv
            paths_by_loader.setdefault(load, []).append(folders.unglobbed(path))

        cores = str(self.spark.sparkContext.defaultParallelism)
        with session_setting(self.spark, _LISTING_PARALLELISM_KEY, cores):
            dfs = [
                load(self.spark.read, feed, paths)
                for load, paths in paths_by_loader.items()
            ]
        return _union_by_name(
            [create_empty_df(self.spark, feed.fields | _METADATA_FIELDS), *dfs]
        )

    def read_stream(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """Stream the records of :meth:`read`. Each external file is read in full by one task."""
        loaders = zip((self._dropped_whole, self._bundled), self._watched(feed))
        streams = [
            load(self._stream_reader(files_per_batch), feed, path)
            for load, path in loaders
        ]
        return _union_by_name(streams)

    def _tasks_for(self, file_sizes: Sequence[int]) -> int:
        """Return a task count, in multiples of the core count, that bounds files and bytes per task."""
        cores = self.spark.sparkContext.defaultParallelism
        min_tasks = max(
            len(file_sizes) // _SMALL_FILES_PER_TASK,
            sum(file_sizes) // _SMALL_BYTES_PER_TASK,
        )
        return cores * (min_tasks // cores + 1)

    def _stream_reader(
        self, files_per_batch: int | None, in_bulk: bool = False
    ) -> DataStreamReader:
        """Create a stream reader; ``in_bulk`` caps listing parallelism in a cloned session.

        A streaming source lists each batch's files using the config of the session that created it.
        """
        cores = str(self.spark.sparkContext.defaultParallelism)
        spark = (
            clone_session(self.spark, {_LISTING_PARALLELISM_KEY: cores})
            if in_bulk
            else self.spark
        )
        reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _watched(self, feed: Feed) -> list[str]:
        paths = self.drop_folder(feed), self.bundle_folder(feed)
        for path in paths:
            folders.make_folder(self.spark, path)
        return list(map(folders.unglobbed, paths))

    def _bundled(self, reader: Reader, feed: Feed, paths: Paths) -> DataFrame:
        schema = to_ddl(
            feed.fields | LINEAGE | {EXTRA_COLUMNS: "string", CORRUPT_RECORD: "string"}
        )
        options = {"multiLine": feed.file_format == "csv", "enforceSchema": False}
        reader = _with_feed_options(reader, feed, or_gzip=True).options(
            **exports.TEXT_OPTIONS, **options
        )
        df = reader.format(feed.file_format).schema(schema).load(paths)
        return df.withColumns(
            {
                EXTRA_COLUMNS: from_json(EXTRA_COLUMNS, EXTRAS[EXTRA_COLUMNS]),
                SOURCE_FILE: lineage.plain_path(),
                FAULT: when(isnotnull(CORRUPT_RECORD), "malformed_record"),
            }
        )

    def _dropped_csv(
        self,
        reader: Reader,
        feed: Feed,
        paths: Paths,
        whole_file_tasks: int | None = None,
    ) -> DataFrame:
        lines = _with_feed_options(reader, feed).text(paths, lineSep="\n")
        modified_at = timestamp_micros("modified")
        lineage_columns = lineage.of_file(
            self.root, lineage.plain_path("path"), modified_at
        )
        return _parse_csv_chunks(
            csv_files.record_chunks(lines, whole_file_tasks).withColumns(
                lineage_columns
            ),
            feed,
        )

    def _dropped_whole(self, reader: Reader, feed: Feed, paths: Paths) -> DataFrame:
        lineage_columns = lineage.of_file(
            self.root, lineage.plain_path(), col("modificationTime")
        )
        files = (
            _read_binary_files(reader, feed, paths)
            .withColumns(lineage_columns)
            .select(*lineage_columns, "content")
        )
        if feed.file_format == "json":
            # On a single type mismatch, Spark's JSON reader would mark every array element as
            # corrupt and give each a copy of the whole file.
            error_reason = when(isnotnull(CORRUPT_RECORD), "not_an_array_of_objects")
            return landed_records(parse_catalogues(files)).withColumn(
                FAULT, error_reason
            )
        file_records = files.select(
            *lineage_columns, csv_text.records(uploads.decode_content()).alias("all")
        )
        chunk_columns = {
            "first_record": get("all", 0),
            "records_before": lit(0).cast("bigint"),
            "records": F.slice("all", 2, F.size("all")),
        }
        return _parse_csv_chunks(file_records.withColumns(chunk_columns), feed)

    def _empty(self, reader: Reader, feed: Feed, paths: Paths) -> DataFrame:
        lineage_columns = lineage.of_file(self.root, lineage.plain_path("path"), now())
        error_columns = {"line_no": lit(0).cast("bigint"), FAULT: lit("empty_file")}
        return (
            input_paths(_read_binary_files(reader, feed, paths))
            .withColumns(lineage_columns | error_columns)
            .drop("path")
        )


def _parse_csv_chunks(chunks: DataFrame, feed: Feed) -> DataFrame:
    """Parse chunks of CSV records into typed rows.

    A file without the key column yields only its header, as an error row at line 0.
    """
    has_key_column = array_contains("header", feed.key)
    record_offset = col("records_before")
    header_only = when(record_offset == 0, array("first_record"))
    file_error = when(isnull("first_record"), "empty_file").when(
        ~has_key_column, "no_key_column"
    )
    validated_chunks = uploads.with_header_names(
        chunks, col("first_record")
    ).withColumns(
        {
            "records": when(has_key_column, col("records")).otherwise(header_only),
            "records_before": when(has_key_column, record_offset).otherwise(-1),
            "file_fault": file_error,
        }
    )
    passthrough_columns = [*lineage.FILE_COLUMNS, "file_fault", *uploads.LAYOUT_COLUMNS]
    records = uploads.explode_chunks(
        uploads.with_layout(validated_chunks, feed.fields), passthrough_columns
    )
    error_reason = coalesce("file_fault", "reason")
    return uploads.parse_records(records, feed.fields).select(
        *feed.fields,
        *lineage.FILE_COLUMNS,
        col("record_no").alias("line_no"),
        EXTRA_COLUMNS,
        when(error_reason.isNotNull(), col("raw_record")).alias(CORRUPT_RECORD),
        error_reason.alias(FAULT),
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _with_feed_options(reader: Reader, feed: Feed, or_gzip: bool = False) -> Reader:
    base_pattern = f"*.{feed.file_format}"
    pattern = f"{{{base_pattern},{base_pattern}.gz}}" if or_gzip else base_pattern
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern)


def _read_binary_files(
    reader: Reader, feed: Feed, paths: Paths, or_gzip: bool = False
) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        _with_feed_options(reader, feed, or_gzip)
        .format("binaryFile")
        .schema(schema)
        .load(paths)
    )


def _list_files(
    reader: Reader, feed: Feed, folder: str, or_gzip: bool = False
) -> DataFrame:
    files = _read_binary_files(reader, feed, folder, or_gzip).select(
        lineage.plain_path().alias("file_path"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
        col("length").alias("size_bytes"),
    )
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(cores * _LISTING_TASKS_PER_CORE)
