"""Schemas of the three feeds, as mappings of column name to Spark type in file order."""

from dataclasses import dataclass, field

Fields = dict[str, str]

DELIVERY_FIELDS: Fields = {
    "order_id": "bigint",
    "distance_km": "double",
    "weather": "string",
    "traffic_level": "string",
    "time_of_day": "string",
    "vehicle_type": "string",
    "prep_time_min": "double",
    "courier_experience_yrs": "double",
    "delivery_time_min": "double",
}
ORDER_FIELDS: Fields = DELIVERY_FIELDS | {
    "restaurant_id": "bigint",
    "order_ts": "string",
}
REVIEW_FIELDS: Fields = {
    "review_id": "bigint",
    "order_id": "bigint",
    "review_text": "string",
    "liked": "string",
}
RESTAURANT_FIELDS: Fields = {
    "restaurant_id": "bigint",
    "name": "string",
    "city": "string",
    "cuisine": "string",
    "cost_for_two": "double",
    "has_online_delivery": "string",
    "price_range": "int",
    "aggregate_rating": "double",
    "votes": "bigint",
}

# Source file and line number uniquely identify a record. Lineage adds the file's arrival time.
ORIGIN: Fields = {"source_file": "string", "line_no": "bigint"}
LINEAGE: Fields = ORIGIN | {"landed_at": "timestamp_ntz"}

# Non-empty values of columns outside the schema, keyed by name. Retained through the silver layer.
EXTRA_COLUMNS = "extra_columns"
EXTRAS: Fields = {EXTRA_COLUMNS: "map<string,string>"}

# Metadata added on read: the full file path and, for a corrupt record, its raw text and error reason.
SOURCE_FILE = "_source_file"
CORRUPT_RECORD = "_corrupt_record"
FAULT = "_fault"

# Deduplication order: the last row per key is current. It depends on the files rather than the
# ingestion run, so the same row is selected however the files are batched.
ARRIVAL_ORDER = ("landed_at", "source_file", "line_no")

CATEGORIES = ("weather", "traffic_level", "time_of_day", "vehicle_type")
MEASURES = (
    "distance_km",
    "delivery_time_min",
    "prep_time_min",
    "courier_experience_yrs",
)
NORMALISED_MEASURES = tuple(f"{measure}_norm" for measure in MEASURES)
OUTLIER_FLAGS = {
    "distance_km": "is_distance_outlier",
    "delivery_time_min": "is_delivery_time_outlier",
}


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


@dataclass(frozen=True)
class Feed:
    """A file-based input feed and the names of its tables.

    ``partition_by`` is the silver table's partition column, a date in yyyyMMdd format.
    """

    name: str
    key: str
    file_format: str
    partition_by: str
    fields: Fields = field(compare=False)

    @property
    def ledger(self) -> str:
        """Name of the table that tracks processed files."""
        return f"ledger_{self.name}"

    @property
    def bronze(self) -> str:
        """Name of the table that stores every parseable record as it landed."""
        return f"bronze_{self.name}"

    @property
    def quarantine(self) -> str:
        """Name of the table that stores unparseable records and files."""
        return f"quarantine_{self.name}"

    @property
    def silver(self) -> str:
        """Name of the table that stores the latest cleaned row for each key."""
        return f"silver_{self.name}"

    @property
    def rejected(self) -> str:
        """Name of the table that stores records rejected from the silver layer."""
        return f"rejected_{self.name}"


ORDERS = Feed("orders", "order_id", "csv", "date_key", ORDER_FIELDS)
REVIEWS = Feed("reviews", "review_id", "csv", "landed_week", REVIEW_FIELDS)
RESTAURANTS = Feed(
    "restaurants", "restaurant_id", "json", "landed_week", RESTAURANT_FIELDS
)
FEEDS = (ORDERS, REVIEWS, RESTAURANTS)
