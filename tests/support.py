"""Helpers for building test inputs and comparing results."""

import csv
import io
import math
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tiffin.schemas import ARRIVAL_ORDER, ORDER_FIELDS, Feed
from tiffin.sources.landing import LandingZone
from tiffin.sources.recorded import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every table in TABLE_SCHEMAS as Parquet; omitted tables are written empty."""
    for name, fields in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def rows_of(frame: DataFrame) -> list[dict]:
    return [row.asDict() for row in frame.collect()]


def select_columns(rows: Iterable[dict], columns: Iterable[str]) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows match in any order, tolerating floating-point summation error."""

    def sort_key(row: dict) -> tuple:
        values = (value for _, value in sorted(row.items()))
        return tuple(
            f"{v + 0:.6g}" if isinstance(v, float) else repr(v) for v in values
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        rows_match = row.keys() == expected_row.keys() and all(
            values_match(row[name], expected_row[name]) for name in row
        )
        assert rows_match, f"{row} differs from {expected_row}"


def get_latest_rows(rows: Iterable[dict], key: str) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: [row[column] for column in ARRIVAL_ORDER]
    )
    return list({row[key]: row for row in sorted_rows if row[key] is not None}.values())


def sorted_values(rows: Iterable[dict], column: str) -> list[float]:
    return sorted(row[column] for row in rows if row[column] is not None)


def parse_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if timestamp.isoformat(" ") == text else None


def iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def is_approx_quantile(value: float, values: list[float], probability: float) -> bool:
    """Return whether the value occurs in the sorted values within 1% (plus one) of the target rank."""
    first_rank = bisect_left(values, value) + 1
    last_rank = bisect_right(values, value)
    target_rank = probability * len(values)
    tolerance = 0.01 * len(values) + 1
    return (
        first_rank <= last_rank
        and first_rank - tolerance <= target_rank <= last_rank + tolerance
    )


def order(order_id: int | None, day: int | None = 1, **fields) -> dict:
    """Build an order record for the given day of March 2024, with optional field overrides."""
    defaults = (
        order_id,
        5.0,
        "Clear",
        "Low",
        "Morning",
        "Bike",
        10.0,
        2.0,
        30.0,
        1,
        None,
    )
    timestamp_field = {"order_ts": f"2024-03-{day:02} 09:00:00"} if day else {}
    return dict(zip(ORDER_FIELDS, defaults)) | timestamp_field | fields


def as_csv(rows: Iterable[dict], columns: Iterable[str]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(columns))
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_landing_file(
    zone: LandingZone, feed: Feed, file_name: str, content: str | list, hour: int = 0
) -> Path:
    """Write text, or rows as CSV, to the landing zone with an mtime of `hour` UTC on 2024-03-20."""
    path = Path(zone.drop_folder(feed).removeprefix("file:")) / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    text = content if isinstance(content, str) else as_csv(content, feed.fields)
    path.write_bytes(text.encode())
    landed_at = datetime(2024, 3, 20, hour, tzinfo=timezone.utc).timestamp()
    os.utime(path, (landed_at, landed_at))
    return path
