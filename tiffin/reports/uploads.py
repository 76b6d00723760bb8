"""Reports that profile downloaded and uploaded files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
    zeroifnull,
)

from tiffin.execution import create_literal_df, pinned
from tiffin.functions import csv_text
from tiffin.functions.text import strip
from tiffin.functions.times import parse_time
from tiffin.schemas import ORDER_FIELDS
from tiffin.sources.downloads import SOURCES, get_csv_files
from tiffin.sources.uploads import (
    UPLOAD_KEY,
    decode_content,
    split_records,
    with_header,
)

# One bit per type, narrowest first. A value clears the bits of the types it is incompatible with.
_TYPE_BITS = {"integer": 1, "decimal": 2, "timestamp": 4}


def header_profile(downloads: DataFrame) -> DataFrame:
    """List the columns of each CSV file. An unreadable or empty file has ``column_no`` 0."""
    header_columns = get_csv_files(downloads).select(
        "file_path", posexplode_outer("raw_names")
    )
    return header_columns.select(
        "file_path",
        coalesce(col("pos") + 1, lit(0)).alias("column_no"),
        strip(col("col")).alias("column_name"),
        (~col("col").eqNullSafe(strip(col("col")))).alias("was_padded"),
    )


def signature_matches(downloads: DataFrame) -> DataFrame:
    """Match files to sources by header signature. An unmatched source has a null ``file_path``."""
    matched_datasets = array(
        *(when(source.matches(col("header")), source.dataset) for source in SOURCES)
    )
    matches = pinned(
        get_csv_files(downloads).select(
            explode(array_compact(matched_datasets)).alias("dataset"), "file_path"
        )
    )
    first_paths = dict(matches.groupBy("dataset").agg(F.min("file_path")).collect())
    is_first = lit(False)
    for dataset, path in first_paths.items():
        is_first |= (col("dataset") == dataset) & (col("file_path") == path)
    matched_files = matches.withColumn("is_first", is_first)
    missing_sources = (
        {"dataset": source.dataset, "is_first": False}
        for source in SOURCES
        if source.dataset not in first_paths
    )
    return matched_files.union(
        create_literal_df(
            downloads.sparkSession, missing_sources, dict(matched_files.dtypes)
        )
    )


def encoding_report(downloads: DataFrame) -> DataFrame:
    """Report each file's encoding (UTF-8 or the Latin-1 fallback) and non-ASCII character count."""
    content = col("content")
    encoding = when(csv_text.is_utf8(content), "utf-8").when(
        content.isNotNull(), "latin1"
    )
    non_ascii = regexp_replace(decode_content(), r"\p{ASCII}++", "")
    return downloads.select(
        "file_path",
        encoding.alias("encoding"),
        csv_text.has_byte_order_mark(content).alias("has_bom"),
        length(content).cast("bigint").alias("byte_count"),
        length(non_ascii).cast("bigint").alias("non_ascii_chars"),
    )


def schema_drift(uploads: DataFrame) -> DataFrame:
    """Report each upload's missing, extra and reordered columns relative to the order schema."""
    expected_columns = lit(list(ORDER_FIELDS))
    header = col("header")
    extra_columns = F.filter(
        header,
        lambda name, index: ~(
            array_contains(expected_columns, name) & _is_first_occurrence(name, index)
        ),
    )
    is_reordered = array_intersect(header, expected_columns) != array_intersect(
        expected_columns, header
    )
    return with_header(uploads).select(
        *UPLOAD_KEY,
        array_join(array_except(expected_columns, header), ",").alias(
            "missing_columns"
        ),
        array_join(extra_columns, ",").alias("extra_columns"),
        is_reordered.alias("is_reordered"),
    )


def inferred_types(uploads: DataFrame) -> DataFrame:
    """Infer column types separately for each upload, then count uploads by column name and type."""
    files = with_header(uploads)
    column_stats = (
        split_records(files.withColumn("width", size("header")), [*UPLOAD_KEY, "width"])
        .filter(size("fields") == col("width"))
        .select(*UPLOAD_KEY, posexplode("fields").alias("place", "field"))
        .filter(col("field") != "")
        .groupBy(*UPLOAD_KEY, "place")
        .agg(
            bit_and(_compatible_type_mask(col("field"))).alias("fits"),
            count("*").alias("filled"),
        )
    )
    deduplicated_header = transform(
        "header", lambda name, index: when(_is_first_occurrence(name, index), name)
    )
    type_mask = col("fits")
    inferred_type = coalesce(
        when(type_mask.isNull(), "empty"),
        *(
            when(type_mask.bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        lit("string"),
    )
    return (
        files.select(
            *UPLOAD_KEY, posexplode(deduplicated_header).alias("place", "column_name")
        )
        .filter(col("column_name").isNotNull())
        .join(column_stats, [*UPLOAD_KEY, "place"], "left")
        .groupBy("column_name", inferred_type.alias("inferred_type"))
        .agg(
            count("*").alias("uploads"),
            zeroifnull(F.sum("filled")).alias("filled_fields"),
        )
    )


def _compatible_type_mask(field: Column) -> Column:
    return (
        when(field.rlike(r"\A-?\d++\z"), _TYPE_BITS["integer"] | _TYPE_BITS["decimal"])
        .when(field.rlike(r"\A-?\d++\.\d++\z"), _TYPE_BITS["decimal"])
        .when(parse_time(field).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def _is_first_occurrence(name: Column, index: Column) -> Column:
    """Check whether ``index`` is the first position of ``name`` in the header."""
    return array_position("header", name) == index + 1
