"""Readers for the three downloaded sources, identified by header signature rather than file name."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, count_if, lit, size

from tiffin.functions.text import parse_typed_value
from tiffin.schemas import EXTRA_COLUMNS, ORDERS, RESTAURANTS, REVIEWS
from tiffin.sources.uploads import (
    get_extra_fields,
    get_field_by_name,
    split_records_with_layout,
    with_header,
)


@dataclass(frozen=True, eq=False)
class Source:
    """A source dataset. ``columns`` maps each header name to its target column name and type."""

    dataset: str
    signature: tuple[str, ...]
    columns: dict[str, tuple[str, str]]

    def matches(self, header: Column) -> Column:
        """Check whether the header contains every column in the signature."""
        return size(array_except(lit(list(self.signature)), header)) == 0


# Column mappings, keyed by the header names in the downloaded files.
RESTAURANT_SOURCE = Source(
    "restaurants",
    ("Restaurant ID", "Cuisines", "Aggregate rating"),
    {
        "Restaurant ID": ("restaurant_id", "bigint"),
        "Restaurant Name": ("name", "string"),
        "City": ("city", "string"),
        "Cuisines": ("cuisines", "string"),
        "Average Cost for two": ("cost_for_two", "double"),
        "Has Online delivery": ("has_online_delivery", "string"),
        "Price range": ("price_range", "int"),
        "Aggregate rating": ("aggregate_rating", "double"),
        "Votes": ("votes", "bigint"),
    },
)
DELIVERY_SOURCE = Source(
    "orders_deliveries",
    ("Order_ID", "Distance_km", "Delivery_Time_min"),
    {
        "Order_ID": ("order_id", "bigint"),
        "Distance_km": ("distance_km", "double"),
        "Weather": ("weather", "string"),
        "Traffic_Level": ("traffic_level", "string"),
        "Time_of_Day": ("time_of_day", "string"),
        "Vehicle_Type": ("vehicle_type", "string"),
        "Preparation_Time_min": ("prep_time_min", "double"),
        "Courier_Experience_yrs": ("courier_experience_yrs", "double"),
        "Delivery_Time_min": ("delivery_time_min", "double"),
    },
)
REVIEW_SOURCE = Source(
    "reviews",
    ("Review", "Liked"),
    {"Review": ("review_text", "string"), "Liked": ("liked", "string")},
)
SOURCES_BY_FEED = {
    RESTAURANTS: RESTAURANT_SOURCE,
    ORDERS: DELIVERY_SOURCE,
    REVIEWS: REVIEW_SOURCE,
}
SOURCES = tuple(SOURCES_BY_FEED.values())


class MissingSourceError(FileNotFoundError):
    """Raised when no downloaded file matches a source's header signature."""

    def __init__(self, source: Source):
        signature = ", ".join(source.signature)
        super().__init__(
            f"The {source.dataset} source is missing: no header includes {signature}"
        )


def get_csv_files(downloads: DataFrame) -> DataFrame:
    """Return the downloads whose name ends in '.csv', decoded and with their header parsed."""
    return with_header(downloads.filter(col("file_path").endswith(".csv")))


def source_files(downloads: DataFrame, source: Source) -> DataFrame:
    """Return the CSV files whose header matches the source's signature."""
    return get_csv_files(downloads).filter(source.matches(col("header")))


def count_source_files(downloads: DataFrame) -> dict[Source, int]:
    """Count the files of each source. Raises :class:`MissingSourceError` if any source has none."""
    count_exprs = (count_if(source.matches(col("header"))) for source in SOURCES)
    counts = dict(zip(SOURCES, get_csv_files(downloads).agg(*count_exprs).first()))
    for source, count in counts.items():
        if not count:
            raise MissingSourceError(source)
    return counts


def parse_source_records(downloads: DataFrame, source: Source) -> DataFrame:
    """Parse a source into typed records; ``is_whole`` means the field count matches the header."""
    typed_columns = (
        parse_typed_value(get_field_by_name(header_name), data_type).alias(column_name)
        for header_name, (column_name, data_type) in source.columns.items()
    )
    field_count_matches = (size("fields") == col("width")).alias("is_whole")
    records = split_records_with_layout(
        source_files(downloads, source), ["file_path"], source.columns
    )
    return records.select(
        "file_path",
        "record_no",
        *typed_columns,
        get_extra_fields(),
        field_count_matches,
    )


def read_source(downloads: DataFrame, source: Source) -> DataFrame:
    """Read a source, dropping records whose field count differs from the header's.

    Raises :class:`MissingSourceError` if no file matches the source.
    """
    if source_files(downloads, source).isEmpty():
        raise MissingSourceError(source)
    return (
        parse_source_records(downloads, source)
        .filter("is_whole")
        .drop("is_whole", EXTRA_COLUMNS)
    )
