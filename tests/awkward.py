"""Edge-case extract for the tests. All rows and corrupted files are synthetic.

The first load predates every snapshot and a third of the orders are duplicates of one row. Ids
include null, duplicate, negative and very large values, and text fields include empty strings,
whitespace padding and CSV special characters.
"""

from __future__ import annotations

import csv
import datetime
import io
import json
import random

LOADS = [
    "2024-12-30",
    "2025-01-10",
    "2025-01-11",
    "2025-03-11",
    "2025-03-12",
    "2025-07-09",
]

_LARGE_ID = 2**53 + 1
_IDS = [None, -1, 0, *range(1, 12), _LARGE_ID]
_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    ' "Zé", \\',
    "two\nlines",
    "two\r\nlines",
    "#1",
    "e\N{COMBINING ACUTE ACCENT}",
    "é",
    "\N{HERB}",
    "\N{FULLWIDTH TILDE}",
]
_STATES = [None, "", " ", "SP", "SP", "SP", "sp", "SP ", "NA", "NA"]
_CATEGORIES = [
    None,
    "",
    "Décor",
    "Décor",
    "décor",
    "Bed, Bath",
    "Bed, Bath",
    " Toys",
    "UNKNOWN",
]
_PRICES = [None, 0.0, 0.05, 0.25, 1.15, -3.1, 19.99, 4.35, 9200.0, 123456789.01]
_QUANTITIES = [None, -1, 0, 1, 1, 2, 3, 7, 10**12]
_ORDER_DATES = [
    None,
    "",
    "2025-02-30",
    "0000-01-01",
    "2025-1-5",
    " 2025-01-05",
    "2025-01-05\n",
    "2025-01-05 10:00:00",
    "1999-12-31",
    "2024-02-29",
    "2025-01-03",
    "2025-01-04",
    "2025-01-09",
    "2025-01-10",
    "2025-03-11",
    "2099-01-01",
]

_HEADER = "order_id,customer_id,product_id,quantity,order_date"
_ORDER_FILES = [
    "",
    "\n\r\n",
    "\N{BYTE ORDER MARK}",
    _HEADER,
    f"\N{BYTE ORDER MARK}\r\n{_HEADER}\r\n\r\n1,1,1,1,2025-01-01\r\n,,,,\r\n2,99,1,0,x",
    f"{_HEADER}\n{_HEADER}\n1,1,1,two,d\n1,1,1,1.0,d\n1,1,1,+1,d\n1,1,1, 1,d\n1,1,1,-,d\n \n",
    f"{_HEADER}\n1,1,1\n1,1,1,1,d,e\n{'9' * 18},1,1,-007,d\n{'1' * 19},1,1,1,d\n",
    f'{_HEADER}\n"1","2","","4",""\n1,2,3,4,"a,b"\n1,2,3,4,"\n1,2,3,4,""x""\n"1,2,3,4,d\n',
    '"quantity",note,order_date,product_id,customer_id,order_id\n5,,d,99,2,1\n-5,1.5,d,3,2,1\n',
    f"{_HEADER},quantity\n1,1,1,1,d,1\n",
    "order_id,customer_id,product_id,qty,order_date\n1,1,1,1,d\n",
    "Order_id,customer_id,product_id,quantity,order_date\n",
]

_RECORD = {
    "order_id": _LARGE_ID,
    "customer_id": 7.0,
    "product_id": 1,
    "quantity": -2.0,
    "order_date": "[ontem] é {}",
    "rejection_reasons": ["quantidade <= 0", "cliente_id inexistente"],
    "note": {"nested": [1]},
}
_RECORDS = [
    _RECORD,
    _RECORD,
    {},
    {"customer_id": 1, "product_id": 1, "order_date": "", "rejection_reasons": []},
    dict.fromkeys(_RECORD),
]
_LINES = "\r\n".join(json.dumps(record, ensure_ascii=False) for record in _RECORDS)
_ARCHIVE_FILES = [
    "",
    "[]",
    " \n" + json.dumps(_RECORDS, indent=2),
    json.dumps(_RECORDS, indent=2)[:-40],
    json.dumps(_RECORDS)[:-1],
    json.dumps(_RECORDS) + " trailing",
    _LINES,
    f'{_LINES}\n\n{{"order_id": 1, "quan\n[{{"order_id": 2}}]\n5\nnull\n]\n{{"order_id": 3}}',
    '{"order_id": 4} x\n{"order_id": 5},\n{\'order_id\': 6}\n{"order_id": 7}}\n{"order_id": 8',
]

_OBJECT_KEYS = [
    "loose.csv",
    "raw/orders/",
    "raw/orders/tmp/a.csv",
    "raw/orders/ingest_date=latest/a.csv",
    "raw/orders/ingest_date=2026-02-30/a.csv",
    "raw/orders/ingest_date=2026-01-01",
    "raw/orders/data=2025-01-09/a.csv",
    "raw/orders2/ingest_date=2025-01-01/deep/a.csv",
    "raw//ingest_date=2025-01-01/a.csv",
    "x/raw/orders/ingest_date=2027-01-01/a.csv",
    "quarantine/rejected_orders/data=2025-01-02/a.json",
    "quarantine/rejected_orders/ingest_date=2025-01-02/b.json",
]


def _snapshots(rng: random.Random, dates: list[str], *columns: list) -> list[tuple]:
    rows = []
    for date in dates:
        for key in [1, *rng.sample(_IDS, 9), *rng.sample(_IDS, 3)]:
            # Most ids keep their values from one snapshot to the next.
            row_rng = rng if rng.random() < 0.4 else random.Random(repr(key))
            rows.append((key, *(row_rng.choice(values) for values in columns), date))
    return rows


def _generate_orders(rng: random.Random, dates: list[str], count: int) -> list[tuple]:
    order_ids = [None, *range(2**40, 2**40 + count // 3)]
    columns = [order_ids, [*_IDS, 99], [*_IDS, 99], _QUANTITIES, _ORDER_DATES, dates]
    return [tuple(rng.choice(values) for values in columns) for _ in range(count)]


def _to_csv(header: str, rows: list[tuple], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [header.split(","), [], *(row[:-1] for row in rows)]
    )
    return buffer.getvalue()


def _files(prefix: str, extension: str, contents: list[str]) -> list[tuple]:
    return [
        (f"{prefix}=2025-08-0{1 + index % 2}/{index}.{extension}", content)
        for index, content in enumerate(contents)
    ]


def _generate_objects(rng: random.Random) -> list[tuple]:
    partitioned_keys = [
        f"{table}/ingest_date=2025-01-{day:02}/{name}"
        for table in (
            "raw/orders",
            "processed/sales_fact",
            "gold/sales_by_state_category",
        )
        for day in range(1, 25)
        for name in ("a", "b.csv", "_SUCCESS", ".a.crc", "", "_temporary/0/a")
        if rng.random() < 0.3
    ]
    sizes = [0, 1, 2**20 - 1, 2**20, 2**33]
    return [
        (key, rng.choice(sizes), datetime.datetime(2025, 3, 9, rng.randint(1, 4), 30))
        for key in _OBJECT_KEYS + partitioned_keys
    ]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    customer_dates = ["2025-01-10", "2025-02-01", "2025-03-12", "2025-05-10"]
    customers = _snapshots(rng, customer_dates, _TEXTS, _TEXTS, _STATES)
    product_dates = ["2025-01-01", "2025-03-11", "2025-06-01", "2025-08-01"]
    products = _snapshots(rng, product_dates, _TEXTS, _CATEGORIES, _PRICES)
    duplicates = [(5, 1, 1, 3, "2025-03-10", "2025-03-12")] * 1500

    def make_landing_files(feed: str, header: str, rows: list[tuple]) -> list[tuple]:
        quoted_csv = _to_csv(header, rows, quoting=csv.QUOTE_ALL, lineterminator="\n")
        contents = [_to_csv(header, rows), quoted_csv.removesuffix("\n"), header]
        return _files(f"raw/{feed}/ingest_date", "csv", contents)

    return {
        "raw_customers": customers,
        "raw_products": products,
        "raw_orders": _generate_orders(rng, LOADS, 3000) + duplicates,
        "redelivered_orders": _generate_orders(rng, ["2025-01-11", "2025-02-15"], 90)
        + duplicates[:2],
        "landing_files": [
            *_files("raw/orders/ingest_date", "csv", _ORDER_FILES),
            *make_landing_files("customers", "customer_id,name,city,state", customers),
            *make_landing_files("products", "product_id,name,category,price", products),
            ("raw/orders/readme.txt", "not a delivery"),
        ],
        "quarantine_files": [
            *_files("quarantine/rejected_orders/data", "json", _ARCHIVE_FILES),
            ("quarantine/rejected_orders/metadata=1/loose.json", _LINES),
        ],
        "lake_objects": _generate_objects(rng),
    }
