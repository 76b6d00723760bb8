"""Queries on raw files: downloaded sources, manual order uploads and restaurant catalogues."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import gold, uploads
from tiffin.queries.common import create_scratch_warehouse
from tiffin.reports import uploads as reports
from tiffin.schemas import ORDER_FIELDS, ORDERS, RESTAURANT_FIELDS, RESTAURANTS
from tiffin.sources.downloads import DELIVERY_SOURCE, REVIEW_SOURCE, read_source
from tiffin.sources.recorded import read_table
from tiffin.sources.uploads import read_order_uploads

_AS_UPLOADED = {"source_file": "file_path", "line_no": "record_no"}


def upload_header_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the columns of each downloaded CSV file, reporting unreadable files as column 0."""
    return reports.header_profile(read_table(spark, sf_dir, "source_uploads"))


def upload_signature_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the source of each downloaded file from its header alone."""
    return reports.signature_matches(read_table(spark, sf_dir, "source_uploads"))


def upload_encoding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each downloaded file decodes as UTF-8 or needs the Latin-1 fallback."""
    return reports.encoding_report(read_table(spark, sf_dir, "source_uploads"))


def read_delivery_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all downloaded delivery files into one typed DataFrame with landing column names."""
    return read_source(read_table(spark, sf_dir, "source_uploads"), DELIVERY_SOURCE)


def read_review_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all downloaded review files into one DataFrame, preserving their free text."""
    return read_source(read_table(spark, sf_dir, "source_uploads"), REVIEW_SOURCE)


def upload_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each manually uploaded order file."""
    return reports.schema_drift(read_table(spark, sf_dir, "order_uploads"))


def upload_inferred_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report type conflicts that per-file schema inference would cause across order uploads."""
    return reports.inferred_types(read_table(spark, sf_dir, "order_uploads"))


def upload_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine malformed records from order uploads, and list them with the rejection reason."""
    records_df = read_order_uploads(read_table(spark, sf_dir, "order_uploads"))
    with create_scratch_warehouse(spark).next_release(new_run=True) as draft:
        uploads.quarantine_records(draft, records_df)
    return draft.table(uploads.QUARANTINED_RECORDS).drop("raw_record", "run_no")


def bronze_uploaded_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every order upload into bronze by column name, and return the bronze table."""
    with create_scratch_warehouse(spark).next_release(new_run=True) as draft:
        uploads.ingest_order_uploads(draft, read_table(spark, sf_dir, "order_uploads"))
    bronze_df = draft.table(ORDERS.bronze).withColumnsRenamed(_AS_UPLOADED)
    return bronze_df.select("file_path", "landed_at", "record_no", *ORDER_FIELDS)


def bronze_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild bronze restaurants from JSON catalogues, quarantining malformed files."""
    with create_scratch_warehouse(spark).next_release(new_run=True) as draft:
        uploads.rebuild_catalogues(
            draft, read_table(spark, sf_dir, "restaurant_uploads")
        )
    bronze_df = draft.table(RESTAURANTS.bronze).withColumnsRenamed(_AS_UPLOADED)
    return bronze_df.select("file_path", "record_no", *RESTAURANT_FIELDS)


def manual_upload_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the first upload of each path through to gold, and return the daily summary.

    Headers are validated and columns are resolved by name. Malformed records are quarantined and
    records without an ID go to the rejected-rows table, each with its source file and reason.
    """
    warehouse = create_scratch_warehouse(spark)
    uploads.load_order_uploads(read_table(spark, sf_dir, "order_uploads"), warehouse)
    return warehouse.table(gold.DAILY_SUMMARY).drop("pct_liked")
