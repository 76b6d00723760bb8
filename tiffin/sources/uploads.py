"""Parse CSV files stored one per row, resolving each file's encoding and columns by header name."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    inline,
    least,
    lit,
    map_filter,
    map_from_arrays,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from tiffin import folders
from tiffin.functions import csv_text
from tiffin.functions.planning import with_pushdown_barrier
from tiffin.functions.text import strip, parse_typed_value
from tiffin.functions.times import to_utc_ntz
from tiffin.schemas import EXTRA_COLUMNS, ORDER_FIELDS, Fields

UPLOAD_KEY = ("file_path", "landed_at")

# Maps a record's file path and position to the lineage column names used downstream.
LINEAGE_RENAMES = {"file_path": "source_file", "record_no": "line_no"}

LAYOUT_COLUMNS = ("width", "places", "extra_places")

_RECORDS_PER_CHUNK = 2_000


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read matching files as ``file_path``, ``landed_at`` and binary ``content``."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return (
        reader.format("binaryFile")
        .load(folders.unglobbed(folder))
        .select(
            col("path").alias("file_path"),
            to_utc_ntz(col("modificationTime")).alias("landed_at"),
            "content",
        )
    )


def decode_content() -> Column:
    """Decode the ``content`` column, which may be binary or string."""
    return csv_text.decode(col("content").cast("binary"))


def with_header(files_df: DataFrame) -> DataFrame:
    """Add the decoded ``text`` and parse its first record with :func:`with_header_names`."""
    decoded_df = files_df.withColumn("text", decode_content())
    return with_header_names(decoded_df, csv_text.first_record(col("text")))


def with_header_names(df: DataFrame, header_record: Column) -> DataFrame:
    """Add the header's column names, both as written (``raw_names``) and stripped (``header``).

    Both arrays are empty if the file is unreadable or has no records.
    """
    return (
        df.withColumn("_first", with_pushdown_barrier(header_record))
        .withColumn("raw_names", coalesce(csv_text.fields(col("_first")), array()))
        .withColumn("header", transform("raw_names", strip))
        .drop("_first")
    )


def with_layout(df: DataFrame, expected_columns: Collection[str]) -> DataFrame:
    """Add ``LAYOUT_COLUMNS``: the column count and the positions of expected and extra columns."""

    def is_extra(name: Column) -> Column:
        return (name != "") & ~name.isin(*expected_columns)

    def get_position(name: Column) -> Column:
        return array_position("header", name).cast("int")

    extra_names = F.filter(array_distinct("header"), is_extra)
    layout_exprs = (
        size("header"),
        struct(*(get_position(lit(name)).alias(name) for name in expected_columns)),
        map_from_arrays(extra_names, transform(extra_names, get_position)),
    )
    return df.withColumns(dict(zip(LAYOUT_COLUMNS, layout_exprs)))


def split_records(files_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per record after the header, in the format of :func:`explode_chunks`.

    ``files_df`` is the output of :func:`with_header`. The task reading a file only finds record
    boundaries. Records are then repartitioned in chunks so a large file is parsed in parallel.
    """
    first_pos, last_pos = lit(2), size("_records")
    starts = when(
        last_pos >= first_pos, sequence(first_pos, last_pos, lit(_RECORDS_PER_CHUNK))
    )
    slices = transform(
        starts, lambda start: F.slice("_records", start, _RECORDS_PER_CHUNK)
    )
    chunks_df = (
        files_df.select(*keep_columns, csv_text.records(col("text")).alias("_records"))
        .select(*keep_columns, posexplode(slices).alias("_chunk_no", "records"))
        .repartition("file_path", "_chunk_no", get("records", 0))
        .withColumn(
            "records_before", col("_chunk_no").cast("bigint") * _RECORDS_PER_CHUNK
        )
    )
    return explode_chunks(chunks_df, keep_columns)


def explode_chunks(chunks_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``records`` into rows with ``record_no``, ``raw_record`` and ``fields``."""
    parsed_records = transform(
        "records",
        lambda record, index: struct(
            (col("records_before") + index + 1).alias("record_no"),
            record.alias("raw_record"),
            csv_text.fields(record).alias("fields"),
        ),
    )
    return chunks_df.select(*keep_columns, inline(parsed_records))


def split_records_with_layout(
    files_df: DataFrame, keep_columns: Sequence[str], expected_columns: Collection[str]
) -> DataFrame:
    """Apply :func:`split_records`, adding each file's ``LAYOUT_COLUMNS`` to its records."""
    return split_records(
        with_layout(files_df, expected_columns), [*keep_columns, *LAYOUT_COLUMNS]
    )


def get_field_by_name(name: str) -> Column:
    """Return the raw value of the first column with this name, or null if the header lacks it."""
    return get("fields", col("places")[name] - 1)


def get_extra_fields() -> Column:
    """Return a map of the non-empty values in extra columns, or null if there are none."""
    extras = transform_values("extra_places", lambda _, pos: get("fields", pos - 1))
    non_empty_extras = map_filter(extras, lambda _, value: value != "")
    return when(size(non_empty_extras) > 0, non_empty_extras).alias(EXTRA_COLUMNS)


def read_order_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse every record of manually created order files with :func:`parse_records`."""
    records_df = split_records_with_layout(
        with_header(uploads_df), UPLOAD_KEY, ORDER_FIELDS
    )
    return parse_records(records_df, ORDER_FIELDS)


def parse_records(records_df: DataFrame, schema: Fields) -> DataFrame:
    """Add typed columns, matched by header name, and ``extra_columns``.

    ``records_df`` must include ``LAYOUT_COLUMNS``. ``reason`` is null for a valid record, and
    otherwise 'too_few_fields', 'too_many_fields' or 'bad_number'. For 'bad_number',
    ``bad_column`` names the leftmost column that failed to parse.
    """
    records_df = records_df.select("*", get_extra_fields()).withColumns(
        {
            name: parse_typed_value(get_field_by_name(name), dtype)
            for name, dtype in schema.items()
        }
    )
    parse_errors = [
        when(
            col(name).isNull() & (get_field_by_name(name) != ""),
            struct(col("places")[name].alias("place"), lit(name).alias("name")),
        )
        for name, dtype in schema.items()
        if dtype != "string"
    ]
    field_count = col("field_count")
    width = col("width")
    reason = (
        when(field_count < width, "too_few_fields")
        .when(field_count > width, "too_many_fields")
        .when(col("bad_column").isNotNull(), "bad_number")
    )
    return (
        records_df.withColumn("field_count", size("fields"))
        .withColumn(
            "bad_column", when(field_count == width, least(*parse_errors)["name"])
        )
        .withColumn("reason", with_pushdown_barrier(reason))
        .drop(*LAYOUT_COLUMNS, "fields")
    )
