"""Test the whole-file readers against Python's built-in CSV and JSON parsers."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform

from tests.support import (
    assert_same_rows,
    select_columns,
    parse_time,
    read_table_rows,
    drop_columns,
)
from tiffin import queries
from tiffin.functions import csv_text
from tiffin.queries.common import AS_OF
from tiffin.schemas import ORDER_FIELDS, RESTAURANT_FIELDS
from tiffin.sources.downloads import (
    DELIVERY_SOURCE,
    REVIEW_SOURCE,
    SOURCES,
    MissingSourceError,
)


def decode(content: bytes) -> tuple[str, str]:
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin1"), "latin1"


def parse_csv(content: bytes | str | None) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into its raw header and data records."""
    text = decode(content if isinstance(content, bytes) else (content or "").encode())[
        0
    ]
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return (records[0], records[1:]) if records else ([], [])


def strip_header(header: list[str]) -> list[str]:
    return [name.strip() for name in header]


def record_to_dict(header: list[str], record: list[str]) -> dict[str, str]:
    return dict(reversed(list(zip(strip_header(header), record))))


def parse_value(text: str | None, data_type: str):
    if not text or data_type == "string":
        return text or None
    if data_type == "double":
        return float(text) if re.fullmatch(r"-?\d*\.?\d+", text) else None
    return (
        int(text)
        if re.fullmatch(r"-?\d+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def read_downloads(folder: str) -> dict[str, tuple]:
    files = sorted(
        read_table_rows(folder, "source_uploads"), key=lambda file: file["file_path"]
    )
    return {
        f["file_path"]: parse_csv(f["content"])
        for f in files
        if f["file_path"].endswith(".csv")
    }


def read_source_files(folder: str, source) -> dict[str, tuple]:
    return {
        path: (header, records)
        for path, (header, records) in read_downloads(folder).items()
        if set(source.signature) <= set(strip_header(header))
    }


def read_source_records(folder: str, source) -> list[dict]:
    return [
        {"file_path": path, "record_no": record_no}
        | {
            f: parse_value(record_to_dict(header, record).get(n), t)
            for n, (f, t) in source.columns.items()
        }
        for path, (header, records) in read_source_files(folder, source).items()
        for record_no, record in enumerate(records, 1)
        if len(record) == len(header)
    ]


def read_order_records(folder: str) -> list[dict]:
    parsed = []
    for upload in read_table_rows(folder, "order_uploads"):
        header, records = parse_csv(upload.pop("content"))
        for record_no, record in enumerate(records, 1):
            raw_values = record_to_dict(header, record)
            values = {
                name: parse_value(raw_values.get(name), dtype)
                for name, dtype in ORDER_FIELDS.items()
            }
            bad_columns = [
                n
                for n in strip_header(header)
                if raw_values.get(n) and values.get(n, "") is None
            ]
            if len(record) != len(header):
                error = (
                    "too_few_fields" if len(record) < len(header) else "too_many_fields"
                ), None
            else:
                error = ("bad_number", bad_columns[0]) if bad_columns else (None, None)
            metadata = {"record_no": record_no, "field_count": len(record)}
            parsed.append(
                upload | metadata | values | dict(zip(("reason", "bad_column"), error))
            )
    return parsed


def daily_means(orders) -> list[dict]:
    def mean(rows: list[dict], measure: str) -> float | None:
        values = [
            Decimal(repr(row[measure])) for row in rows if row[measure] is not None
        ]
        if not values:
            return None
        return float(
            (sum(values) / len(values)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )

    rows_by_date = defaultdict(list)
    for day, row in orders:
        rows_by_date[day and int(day.strftime("%Y%m%d"))].append(row)
    return [
        {"date_key": date_key, "total_orders": len(rows)}
        | {
            f"avg_{name}": mean(rows, name)
            for name in ("delivery_time_min", "distance_km")
        }
        for date_key, rows in rows_by_date.items()
    ]


FIELDS = st.text(st.sampled_from('ab ,"\n\r\\é🍜'), max_size=6)
FILES = st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=5)
DIALECTS = st.fixed_dictionaries(
    {"quoting": st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])}
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(FILES, DIALECTS), min_size=20, max_size=20))
def test_csv_fields_round_trip(spark, files):
    contents = []
    for records, dialect in files:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(records)
        contents.append(buffer.getvalue())
    parsed_col = transform(
        lit(contents), lambda t: transform(csv_text.records(t), csv_text.fields)
    )
    assert spark.range(1).select(parsed_col).first()[0] == [
        records for records, _ in files
    ]


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    field = 'a",\n' * 100_000
    record = lit('x,"' + field.replace('"', '""') + '"')
    parsed_col = csv_text.fields(csv_text.first_record(record))
    assert spark.range(1).select(parsed_col).first()[0] == ["x", field]


def test_header_profile(run, tables):
    expected = [
        {
            "file_path": path,
            "column_no": column_no,
            "column_name": name and name.strip(),
        }
        | {"was_padded": name != (name and name.strip())}
        for path, (header, _) in read_downloads(tables).items()
        for column_no, name in list(enumerate(header, 1)) or [(0, None)]
    ]
    assert_same_rows(run("upload_header_profile", tables), expected)


def test_signature_match(run, tables):
    expected = [
        {
            "dataset": source.dataset,
            "file_path": path,
            "is_first": index == 0 and path is not None,
        }
        for source in SOURCES
        for index, path in enumerate(read_source_files(tables, source) or [None])
    ]
    assert_same_rows(run("upload_signature_match", tables), expected)


def test_encoding_report(run, tables):
    def profile_encoding(content: bytes | None) -> tuple:
        if content is None:
            return None, None, None, None
        text, encoding = decode(content)
        return (
            encoding,
            content[:3] == b"\xef\xbb\xbf",
            len(content),
            sum(c > "\x7f" for c in text),
        )

    columns = ("file_path", "encoding", "has_bom", "byte_count", "non_ascii_chars")
    expected = [
        dict(zip(columns, (file["file_path"], *profile_encoding(file["content"]))))
        for file in read_table_rows(tables, "source_uploads")
    ]
    assert_same_rows(run("upload_encoding_report", tables), expected)


@pytest.mark.parametrize(
    "name, source",
    [
        ("read_delivery_uploads", DELIVERY_SOURCE),
        ("read_review_uploads", REVIEW_SOURCE),
    ],
)
def test_sources_are_read_by_column_name(run, filled_tables, name, source):
    assert_same_rows(
        run(name, filled_tables), read_source_records(filled_tables, source)
    )


@pytest.mark.parametrize(
    "name, signature",
    [
        ("read_delivery_uploads", "Order_ID, Distance_km, Delivery_Time_min"),
        ("read_review_uploads", "Review, Liked"),
        ("prepare_landing", "Restaurant ID, Cuisines, Aggregate rating"),
    ],
)
def test_missing_source_error_lists_signature_columns(
    spark, data_sets, name, signature
):
    with pytest.raises(MissingSourceError, match=signature):
        queries.available()[name](spark, data_sets["empty"])


def test_schema_drift(run, tables):
    expected = []
    for upload in read_table_rows(tables, "order_uploads"):
        names = strip_header(parse_csv(upload.pop("content"))[0])
        known_columns = [name for name in dict.fromkeys(names) if name in ORDER_FIELDS]
        extra_columns = [
            n
            for i, n in enumerate(names)
            if n not in known_columns or names.index(n) != i
        ]
        drift = {
            "missing_columns": ",".join(
                name for name in ORDER_FIELDS if name not in known_columns
            ),
            "extra_columns": ",".join(extra_columns),
            "is_reordered": known_columns
            != [name for name in ORDER_FIELDS if name in known_columns],
        }
        expected.append(upload | drift)
    assert_same_rows(run("upload_schema_drift", tables), expected)


def test_inferred_types(run, tables):
    type_checks = {
        "empty": lambda text: False,
        "integer": re.compile(r"-?[0-9]+").fullmatch,
        "decimal": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "timestamp": parse_time,
        "string": lambda text: True,
    }
    upload_counts = Counter()
    non_empty_counts = Counter()
    for upload in read_table_rows(tables, "order_uploads"):
        header, records = parse_csv(upload["content"])
        valid_records = [
            record_to_dict(header, record)
            for record in records
            if len(record) == len(header)
        ]
        for name in set(strip_header(header)):
            values = [record[name] for record in valid_records if record[name]]
            inferred_type = next(
                dtype for dtype, check in type_checks.items() if all(map(check, values))
            )
            upload_counts[name, inferred_type] += 1
            non_empty_counts[name, inferred_type] += len(values)
    columns = ("column_name", "inferred_type", "uploads", "filled_fields")
    expected = [
        dict(zip(columns, (*key, upload_counts[key], non_empty_counts[key])))
        for key in upload_counts
    ]
    assert_same_rows(run("upload_inferred_types", tables), expected)


def test_invalid_records_are_quarantined(run, tables):
    invalid_records = [
        record for record in read_order_records(tables) if record["reason"]
    ]
    columns = (
        "file_path",
        "landed_at",
        "record_no",
        "reason",
        "bad_column",
        "field_count",
    )
    assert_same_rows(
        run("upload_quarantine", tables), select_columns(invalid_records, columns)
    )


def test_valid_records_are_loaded_to_bronze(run, tables):
    valid_records = [
        record for record in read_order_records(tables) if not record["reason"]
    ]
    expected = drop_columns(valid_records, "reason", "bad_column", "field_count")
    assert_same_rows(run("bronze_uploaded_orders", tables), expected)


def test_only_first_upload_per_path_is_loaded_to_gold(run, tables):
    uploads = read_table_rows(tables, "order_uploads")
    uploads.sort(key=lambda upload: upload["landed_at"], reverse=True)
    first_landed_at = {upload["file_path"]: upload["landed_at"] for upload in uploads}
    records = sorted(
        read_order_records(tables), key=lambda r: (r["landed_at"], r["file_path"])
    )
    orders = {
        record["order_id"]: (parse_time(record["order_ts"]), record)
        for record in records
        if first_landed_at[record["file_path"]] == record["landed_at"]
        if not record["reason"] and record["order_id"] is not None
    }
    assert_same_rows(run("manual_upload_load", tables), daily_means(orders.values()))


def test_catalogue_parsing_is_all_or_nothing(run, tables):
    def parse_entries(content: str | None) -> list[dict]:
        try:
            parsed = json.loads(content or "")
        except ValueError:
            return []
        return (
            parsed
            if type(parsed) is list and all(type(e) is dict for e in parsed)
            else []
        )

    def cast_value(value, data_type: str):
        if data_type == "double":
            return float(value) if type(value) in (int, float) else None
        bits = {"int": 32, "bigint": 64}.get(data_type)
        return (
            value
            if not bits or type(value) is int and value.bit_length() < bits
            else None
        )

    expected = [
        {"file_path": file["file_path"], "record_no": record_no}
        | {
            name: cast_value(entry.get(name), dtype)
            for name, dtype in RESTAURANT_FIELDS.items()
        }
        for file in read_table_rows(tables, "restaurant_uploads")
        for record_no, entry in enumerate(parse_entries(file["content"]), 1)
    ]
    assert_same_rows(run("bronze_restaurants", tables), expected)


def test_preparation_counts_reconcile_with_sources(run, filled_tables):
    expected = []
    for source in SOURCES:
        files, valid_count = read_source_files(filled_tables, source), len(
            read_source_records(filled_tables, source)
        )
        counts = {
            "source_files": len(files),
            "source_rows": valid_count,
            "rejected_rows": sum(len(records) for _, records in files.values())
            - valid_count,
            "landed_rows": (
                min(valid_count, 1000)
                if source.dataset == "restaurants"
                else valid_count
            ),
            "landed_days": min(valid_count, 21) if source is DELIVERY_SOURCE else 0,
        }
        expected.append({"dataset": source.dataset} | counts)
    assert_same_rows(run("prepare_landing", filled_tables), expected)


def test_downloads_are_aggregated_into_daily_summary(run, filled_tables):
    dated_records = [
        (AS_OF - timedelta(21 - index % 21), record)
        for index, record in enumerate(
            read_source_records(filled_tables, DELIVERY_SOURCE)
        )
    ]
    latest_orders = {
        pair[1]["order_id"]: pair
        for pair in sorted(dated_records, key=lambda pair: pair[0])
    }
    latest_orders.pop(None, None)
    summary = run("uploads_to_gold", filled_tables)
    assert_same_rows(
        drop_columns(summary, "pct_liked"), daily_means(latest_orders.values())
    )
    assert all(0 <= (day["pct_liked"] or 0) <= 100 for day in summary)


def test_extra_columns_of_deduplicated_records_are_loaded_to_silver(run, tables):
    deliveries = [
        record_to_dict(header, record)
        for header, records in read_source_files(tables, DELIVERY_SOURCE).values()
        for record in records
        if len(record) == len(header)
    ]
    sorted_deliveries = sorted(enumerate(deliveries), key=lambda pair: pair[0] % 21)
    latest_orders = {
        parse_value(row["Order_ID"], "bigint"): (i % 21, row)
        for i, row in sorted_deliveries
    }
    expected = [
        (order_id, AS_OF + timedelta(day - 21), name, value)
        for order_id, (day, row) in latest_orders.items()
        for name, value in row.items()
        if order_id is not None
        and name
        and value
        and name not in DELIVERY_SOURCE.columns
    ]
    actual = [tuple(row.values()) for row in run("extra_columns_to_silver", tables)]
    assert sorted(actual) == sorted(expected)
