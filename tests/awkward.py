"""Small input tables of edge-case rows. All data, including the corrupt text, is synthetic."""

from datetime import datetime

from tests.support import order
from tiffin.schemas import DELIVERY_FIELDS, FEEDS, ORDER_FIELDS

EARLY_TIMESTAMP = datetime(2024, 2, 26, 23, 59, 59, 999_999)
MIDDLE_TIMESTAMP = datetime(2024, 2, 27)
LATE_TIMESTAMP = datetime(2024, 3, 5)
MAX_ID = 2**63 - 1

LONG_TEXT = 'Line one\r\nline "two", back\\slash\\\n\ttab   ÄÖ 🍜 ' * 500


def _with_lineage(path: str, landed_at: datetime | None, *rows: dict) -> list[dict]:
    lineage = {"source_file": path, "landed_at": landed_at}
    return [row | lineage | {"line_no": line_no} for line_no, row in enumerate(rows, 1)]


def _review(review_id, order_id, liked, text="Fine.") -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_text": text,
        "liked": liked,
    }


def _restaurant(restaurant_id, **overrides) -> dict:
    defaults = {
        "name": "Inn",
        "city": "Port",
        "cuisine": "Soup",
        "aggregate_rating": 4.0,
        "votes": 3,
    }
    return {"restaurant_id": restaurant_id, **defaults, **overrides}


_ORDERS = [
    *_with_lineage(
        "orders/a 1.csv",
        EARLY_TIMESTAMP,
        *(
            order(n, 1 + n % 3, distance_km=n / 4, delivery_time_min=20.0 + n)
            for n in range(1, 13)
        ),
        order(20, 7, delivery_time_min=47.0),
        order(
            21, weather=None, traffic_level=None, vehicle_type=None, time_of_day=None
        ),
        order(22, distance_km=None, delivery_time_min=900.0),
        order(23, distance_km=9.0, delivery_time_min=None, restaurant_id=None),
        order(None, 9),
        dict.fromkeys(ORDER_FIELDS),
    ),
    *_with_lineage(
        "orders/B.csv",
        EARLY_TIMESTAMP,
        order(1, weather="tie, smaller path"),
        order(30, 2),
    ),
    *_with_lineage(
        "orders/é+%20.csv", EARLY_TIMESTAMP, order(2, weather="tie, greater path")
    ),
    *_with_lineage(
        "orders/times.csv",
        MIDDLE_TIMESTAMP,
        *(
            order(40 + n, order_ts=raw_ts, courier_experience_yrs=None, restaurant_id=2)
            for n, raw_ts in enumerate(
                [
                    "2024-03-10 02:30:00",
                    "2024-02-29 23:59:59",
                    "2024-02-30 12:00:00",
                    "2024-03-01 24:00:00",
                    "2024-03-01 23:59:60",
                    "0000-01-01 00:00:00",
                    "1500-01-01 00:00:00",
                    "2024-3-1 9:00:00",
                    "2024-03-01T09:00:00",
                    "2024-03-01 09:00:00\n",
                    " 2024-03-01 09:00:00",
                    "2024-03-01 09:00:00.5",
                    "2024-03-01",
                    "",
                    None,
                ]
            )
        ),
        order(21, weather="Unknown", traffic_level=None, courier_experience_yrs=None),
        order(30, 3, courier_experience_yrs=None),
    ),
    *_with_lineage(
        "orders/fixes.csv",
        LATE_TIMESTAMP,
        order(20, 8, restaurant_id=3, delivery_time_min=-1.0),
        order(3, None),
        order(4, distance_km=None),
        order(4, 2, distance_km=1.0, delivery_time_min=24.0),
        order(30, 3, restaurant_id=99),
        order(
            MAX_ID,
            weather=LONG_TEXT,
            traffic_level=" ",
            vehicle_type="",
            distance_km=0.0,
        ),
        order(
            -1,
            weather="Rainy",
            traffic_level="High",
            vehicle_type="Car",
            prep_time_min=0.5,
        ),
        *(
            order(60, distance_km=8.0 + n, delivery_time_min=40.0 + n)
            for n in range(25)
        ),
        order(None),
    ),
    # Rows with the same source file can have different landing timestamps.
    order(70, 2)
    | {"source_file": "orders/a 1.csv", "line_no": 10**12, "landed_at": LATE_TIMESTAMP},
]

_REVIEWS = [
    *_with_lineage(
        "reviews/1.csv",
        EARLY_TIMESTAMP,
        _review(1, 1, " Yes ", "  GOOD Ünï  "),
        _review(2, 1, "maybe", None),
        _review(3, 2, "Not Liked", "   "),
        _review(4, 5, "1", LONG_TEXT),
        _review(5, 6, "\tyes", ""),
        _review(6, 60, "TRUE", '"'),
        _review(7, None, "1.0"),
        _review(8, 404, "0"),
        _review(9, 54, "liked"),
        _review(None, 7, "1"),
    ),
    *_with_lineage(
        "reviews/2.csv",
        LATE_TIMESTAMP,
        _review(2, 7, "no"),
        _review(4, 5, "false", "\\N"),
        _review(9, None, ""),
        _review(10, 8, None),
        _review(MAX_ID, MAX_ID, "yes"),
    ),
]

_RESTAURANTS = [
    *_with_lineage(
        "restaurants/1.json",
        EARLY_TIMESTAMP,
        _restaurant(1),
        _restaurant(2, city=None, cuisine=None, aggregate_rating=0.0),
        _restaurant(4, name=LONG_TEXT, cost_for_two=1e21, price_range=4),
        _restaurant(5, aggregate_rating=5.0),
        {},
    ),
    *_with_lineage(
        "restaurants/2.json",
        MIDDLE_TIMESTAMP,
        _restaurant(1, cuisine="soup "),
        _restaurant(2, city=None, cuisine=None, aggregate_rating=0.0),
        _restaurant(3, city=""),
        _restaurant(5, aggregate_rating=None),
        _restaurant(MAX_ID),
    ),
]

_HEADER = ",".join(ORDER_FIELDS)
_VALID_CSV_ROW = "1,2.5,Clear,Low,Night,Car,7,1,30,5,2024-03-01 21:00:00"

_ORDER_UPLOADS = [
    (
        "twice.csv",
        EARLY_TIMESTAMP,
        f"﻿{_HEADER}\r\n{_VALID_CSV_ROW}\r\n\r\n{_VALID_CSV_ROW},extra\r\n2,3\r\n{_VALID_CSV_ROW}",
    ),
    (
        "twice.csv",
        LATE_TIMESTAMP,
        f"{_HEADER}\n{_VALID_CSV_ROW.replace('2.5', '99')}\n",
    ),
    (
        "drift.csv",
        MIDDLE_TIMESTAMP,
        '\n order_ts ,Weather,"tip, cash",delivery_time_min,order_id,order_id,\n'
        '2024-03-02 10:00:00,x,"1\n2","-3",7,y,\n'
        'never,,,"12,5",A-1,,\n'
        ",,,7 km,8,,\n"
        ",,,4,9223372036854775808,,\n"
        ",,,4,1.0,,\n"
        ",,,NaN,9,,\n"
        ",,,7d,9,,\n"
        '"","","","","","",""\n'
        ",,,.5,-9223372036854775808,,\n",
    ),
    ("header only.csv", EARLY_TIMESTAMP, _HEADER),
    ("one column.csv", EARLY_TIMESTAMP, 'order_id\n""\n \n3'),
    ("blank.csv", EARLY_TIMESTAMP, "\n\r\n"),
    ("unreadable.csv", EARLY_TIMESTAMP, None),
]

_DOWNLOADS = {
    "b.csv": b'\xef\xbb\xbfCuisines,Restaurant ID, Aggregate rating\t\n" Tea , Cake",1,4.5\n,x\n',
    "latin.csv": 'Liked,Review,Review\n1,"caf\xe9, ""good""\r\nreally",x\n,"",\n'.encode(
        "latin1"
    ),
    "replacement.csv": "Review,Liked\n� 🍜 back\\slash,0\n".encode(),
    "two sources.csv": (
        b"Order_ID,Distance_km,Delivery_Time_min,Review,Liked\n"
        + b"".join(
            b"%d,%d.25,x,text %d,1\n" % (n % 21 * (n % 2), n, n) for n in range(4500)
        )
        + b"1.5,,7,,\n1,2\n"
    ),
    "header only.csv": b"Order_ID,Distance_km,Delivery_Time_min",
    "lower case.csv": b"order_id,distance_km,delivery_time_min\n1,2,3\n",
    "surrogate.csv": b"a,\xed\xa0\x80\n",
    "other suffix.CSV": b"Review,Liked\nx,1\n",
    "only a mark.csv": b"\xef\xbb\xbf",
    "empty.csv": b"",
    "unreadable.csv": None,
}

_CATALOGUES = {
    "good.json": """[
        {"votes": 9223372036854775807, "name": "Caf\\u00e9 \\"X\\"",
         "cost_for_two": 45, "seats": {}},
        {"restaurant_id": 1.5, "aggregate_rating": "4.5", "price_range": 3000000000, "city": ""},
        {"restaurant_id": "2", "aggregate_rating": "NaN", "Name": "wrong case", "votes": [1]},
        {"restaurant_id": 3, "cost_for_two": 1e2, "votes": true, "cuisine": null},
        {}, {}
    ]\n""",
    "no entries.json": "[]",
    "cut.json": '[{"restaurant_id": 1}, {"restaurant_id"',
    "unclosed.json": '[{"restaurant_id": 1}',
    "trailing.json": '[{"restaurant_id": 1}] x',
    "trailing brace.json": '[{"restaurant_id": 1}]}',
    "trailing key.json": '[{"restaurant_id": 1}], "more": 1',
    "object.json": '{"restaurant_id": 1}',
    "mixed.json": '[{"restaurant_id": 1}, 2]',
    "with null.json": '[{"restaurant_id": 1}, null]',
    "single quotes.json": "[{'restaurant_id': 1}]",
    "empty.json": "",
    "unreadable.json": None,
}

TABLES = {
    "landing_orders": _ORDERS,
    "landing_reviews": _REVIEWS,
    "landing_restaurants": _RESTAURANTS,
    "landing_files": [
        {"file_path": f"orders/{name}.csv", "modified_at": modified_at, "size_bytes": 1}
        for name, modified_at in [
            ("a 1", LATE_TIMESTAMP),
            ("B", EARLY_TIMESTAMP),
            ("fixes", LATE_TIMESTAMP),
            ("header", EARLY_TIMESTAMP),
        ]
    ],
    "processed_files": [
        {"file_path": f"orders/{name}.csv", "processed_at": processed_at}
        for name, processed_at in [
            ("a 1", EARLY_TIMESTAMP),
            ("a 1", EARLY_TIMESTAMP),
            ("a 1", LATE_TIMESTAMP),
            ("b", MIDDLE_TIMESTAMP),
        ]
    ],
    "raw_restaurants": [
        *[_restaurant(7, cuisines="\t Tea , Cake")] * 3,
        _restaurant(7, cuisines=" ,Cake"),
        _restaurant(None, cuisines="Pie"),
        {},
        {},
    ],
    "raw_deliveries": [
        *_with_lineage(
            "z.csv", None, *(order(n // 2, time_of_day="Night") for n in range(4))
        ),
        *_with_lineage(
            "Z.csv", None, order(9, time_of_day="night"), dict.fromkeys(DELIVERY_FIELDS)
        ),
    ],
    "raw_reviews": _with_lineage(
        "r.csv", None, *[{"review": "Same", "liked": "1"}] * 7, {}
    ),
    "source_uploads": [
        {"file_path": path, "content": data} for path, data in _DOWNLOADS.items()
    ],
    "order_uploads": [
        dict(zip(("file_path", "landed_at", "content"), u)) for u in _ORDER_UPLOADS
    ],
    "restaurant_uploads": [
        {"file_path": p, "content": text} for p, text in _CATALOGUES.items()
    ],
}
TABLES |= {f"history_{feed.name}": TABLES[f"landing_{feed.name}"] for feed in FEEDS}
