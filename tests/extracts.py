"""Generators for small test extracts.

All values are synthetic, and many are deliberately malformed. Rows are sampled from low-cardinality value pools, so
duplicate keys, overlapping versions and ties occur naturally.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import TABLES, make_arrow_table
from tillhouse.schemas import OPEN_END_DATE

COUNTRY_REFERENCE_ROWS = [
    ("France", "FRA", "Europe"),
    ("Ireland", "IRL", "Europe"),
    ("Iceland", "ISL", "Europe"),
    ("Spain", "ESP", "Europe"),
    ("United States", "USA", "North America"),
    ("South Africa", "ZAF", "Africa"),
    ("Côte, d'Azur", "CDA", "Africa"),
]
COUNTRY_DOCUMENTS = [
    {"name": {"common": name}, "cca3": code, "continents": [region, "Sea"]}
    for name, code, region in COUNTRY_REFERENCE_ROWS
]
COUNTRY_API_RESPONSE = json.dumps(COUNTRY_DOCUMENTS, indent=1)
EDGE_CASE_DOCUMENTS = [
    '{"name": {"common": "Spain"}, "cca3": "AAA", "continents": ["Zealandia"]}',
    '{"continents": ["A\\"sia", 1],\n"cca3": "Q\\u00e9", "name": {"common": " \\"Quoted\\" "}}',
    '{"name": {"common": "Cut"}, "cca3": "CUT", "continents": ["Eu',
    '{"name": {"common": "Trailing"}, "cca3": "TRA", "continents": ["Asia"]} and more',
    '{"name": {"common": "Numbered"}, "cca3": 7, "continents": ["Asia"]}',
    '{"name": {"common": "Nowhere"}, "cca3": "NOW", "continents": []}',
    '{"name": {"common": "Unlisted"}, "cca3": "UNL", "continents": "Asia"}',
    '{"name": {"common": "\\""}, "cca3": "EMP", "continents": ["Asia"]}',
    '{"name": "Flat", "cca3": "FLA", "continents": ["Asia"]}',
    "{'name': {'common': 'Single'}, 'cca3': 'SIN', 'continents': ['Asia']}",
    '[{"name": {"common": "Listed"}, "cca3": "LIS", "continents": ["Asia"]}]',
    "null",
    "",
]

CUSTOMERS = ["1", "01", "2", "9", "10", "A7", "é", "～", "\U0001f600", "7,7"]
EDGE_CASE_CUSTOMERS = [None, "", " ", " 1", "2 ", "\t1", "late", "never"]
COUNTRIES = [name for name, _, _ in COUNTRY_REFERENCE_ROWS] + ["EIRE", "USA", "RSA"]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    " ",
    " USA ",
    "eire",
    "Ixeland",
    "CÔTE, D'AZUR",
    "Cote d'Azur",
    "Spain\xa0",
    "Z" * 300,
]

STOCK_CODES = [
    "12345",
    "12346",
    "12340",
    "12345A",
    "12345B",
    "12345AB",
    "00001",
    "54321",
    "54325",
]
EDGE_CASE_STOCK_CODES = [
    None,
    "",
    "POST",
    "1234A",
    " 12345",
    "12345 ",
    "12345a",
    "x12345-y",
    "12345\n",
    "١٢٣٤٥",
    "99999",
]
DESCRIPTIONS = [
    "RED TIN",
    "TIN RED",
    "BIG RED TIN",
    "BLUE MUG",
    "SET OF SET",
    "A B C D E",
    "A B C D",
    "A B C D E F",
]
EDGE_CASE_DESCRIPTIONS = [
    None,
    "",
    "?",
    "damaged",
    ' "RED TIN" ',
    '" RED  TIN"',
    'É, 7" TIN\\',
    "TIN\r\nLID",
    "#TIN\r",
]
PRICES = ["1.5", "1.50", "1.2", "2", "9.5", "10.5", "0.005", "2.345"]
EDGE_CASE_PRICES = [
    None,
    "",
    "0",
    "-1",
    "abc",
    " +3.14159 ",
    "0.0004",
    "0.0005",
    "9999999.9995",
    "1e3",
    "1.",
    ".5",
    "2\n",
]

INVOICES = [str(number) for number in range(95, 135)]
EDGE_CASE_INVOICES = [None, None, "", " 100", "C100"]
QUANTITIES = ["1", "2", "6", "6.0", "12", "-1", "-6"]
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0",
    "0.5",
    "-0.5",
    "+06",
    " 6.9 ",
    "six",
    "1e2",
    "2147483647",
    "2147483648",
    "-2147483648",
]
# Cover month-end, session and day boundaries, and the spring daylight saving gap in Europe/London.
TIMESTAMPS = [
    "12/30/2023 9:05",
    "3/30/2024 1:30",
    "3/31/2024 1:00",
    "3/31/2024 1:30",
    "3/31/2024 1:31",
    "3/31/2024 2:01",
]
TIMESTAMPS += [
    "3/31/2024 23:45",
    "4/1/2024 0:15",
    "4/1/2024 0:46",
    "4/1/2024 23:45",
    "2/29/2024 23:59",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " 03/31/2024 01:30 ",
    "2/30/2024 1:00",
    "1/1/2024 24:00",
    "1/1/24 1:00",
    "1/1/2024  1:00",
]
EDGE_CASE_TIMESTAMPS += [
    "2024-03-31 01:30",
    "3/31/2024 1:30:00",
    "3/31/2024 1:5",
    "13/1/2024 1:00",
    "10/10/1582 1:00",
]

HEADERS = {
    "customer": [
        "customerid,country",
        ' Country ,"CUSTOMERID"',
        "customerid,country,country",
        '"customerid,country',
    ],
    "products": [
        "stockcode,description,unitprice",
        "stockcode,,colour",
        "STOCKCODE,UNİTPRİCE",
        "",
    ],
    "orders": [
        "invoiceno,stockcode,quantity,invoicedate,customerid",
        "customerid,invoiceno",
    ],
    "suppliers": ["stockcode,name"],
}
FIELDS = [
    "1",
    "Spain",
    " a ",
    "",
    '""',
    '"a,b"',
    '"a""b"',
    'a"b',
    "a\\",
    '"a\\"',
    '""""',
    "é",
]
EDGE_CASE_FIELDS = [
    '"open',
    '"a"b',
    ' "a,b"',
    '"a" ',
    '"',
    "x" * 20_000,
    '"' + 'a""' * 5_000 + '"',
]


def write_extract(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in TABLES}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _RandomDataGenerator(seed)
    tables = {
        "customer_feed": [generator.customer_row() for _ in range(90)],
        "product_feed": [generator.product_row() for _ in range(130)],
        "order_feed": [generator.order_row() for _ in range(700)],
        "customer_dim": [generator.stored_customer() for _ in range(18)],
        "product_dim": [generator.stored_version() for _ in range(60)],
        "country_docs": [
            (doc,)
            for doc in [*map(json.dumps, COUNTRY_DOCUMENTS), *EDGE_CASE_DOCUMENTS]
        ],
    }
    for rows in tables.values():
        rows += generator.sample(rows, len(rows) // 6)
    tables["order_feed"] += [
        (*row[:5], generator.delivery_hour())
        for row in generator.sample(tables["order_feed"], 150)
    ]
    tables["order_fact"] = list(
        {
            line[:3]: line for line in (generator.stored_line() for _ in range(900))
        }.values()
    )
    tables["landing_lines"] = generator.landed_lines()
    return tables


class _RandomDataGenerator(Random):
    def value(self, typical_values: list, edge_cases: list):
        return self.choice(edge_cases if self.random() < 0.2 else typical_values)

    def delivery_day(self) -> date:
        return date(2024, 3, 28) + timedelta(self.choice([0, 1, 3, 4, 9, 10, 11, 13]))

    def delivery_hour(self) -> datetime:
        return datetime(2024, 3, 31) + timedelta(
            hours=self.choice([-30, 0, 1, 1.5, 2, 4, 24, 25, 60, 100])
        )

    def stored_day(self) -> date:
        days = [
            "05-01",
            "06-30",
            "07-01",
            "10-31",
            "11-01",
            "11-20",
            "12-26",
            "12-27",
            "12-30",
            "12-31",
        ]
        return date.fromisoformat(f"2023-{self.choice(days)}")

    def customer_row(self) -> tuple:
        return (
            self.value(CUSTOMERS, EDGE_CASE_CUSTOMERS),
            self.value(COUNTRIES, EDGE_CASE_COUNTRIES),
            self.delivery_day(),
        )

    def product_row(self) -> tuple:
        stock_code = self.value(STOCK_CODES, EDGE_CASE_STOCK_CODES)
        description = self.value(DESCRIPTIONS, EDGE_CASE_DESCRIPTIONS)
        return (
            stock_code,
            description,
            self.value(PRICES, EDGE_CASE_PRICES),
            self.delivery_day(),
        )

    def order_row(self) -> tuple:
        return (
            (
                self.value(INVOICES, EDGE_CASE_INVOICES)
                if self.random() < 0.7
                else str(self.randrange(200, 400))
            ),
            self.value(STOCK_CODES, EDGE_CASE_STOCK_CODES),
            self.value(QUANTITIES, EDGE_CASE_QUANTITIES),
            self.value(TIMESTAMPS, EDGE_CASE_TIMESTAMPS),
            self.value(CUSTOMERS, EDGE_CASE_CUSTOMERS),
            self.delivery_hour(),
        )

    def stored_customer(self) -> tuple:
        country_fields = self.value(
            COUNTRY_REFERENCE_ROWS,
            [("France", "FRA", "Gaul"), ("Atlantis", "ATL", "Sea"), ("", "", "")],
        )
        return (
            self.value(CUSTOMERS, ["", " 1"]),
            *country_fields,
            *sorted([self.stored_day(), self.stored_day()]),
        )

    def stored_version(self) -> tuple:
        start_date, end_date = sorted(
            [
                self.stored_day(),
                self.stored_day() if self.random() < 0.7 else OPEN_END_DATE,
            ]
        )
        description = self.value(DESCRIPTIONS, ["", " RED  TIN", 'É, 7" TIN\\'])
        return (
            self.value(STOCK_CODES, ["POST", "1", ""]),
            description,
            self.choice(PRICES),
            start_date,
            end_date,
        )

    def stored_line(self) -> tuple:
        timestamps = [
            datetime(2023, month, day, 9, 5)
            for month, day in [(3, 26), (6, 30), (11, 1), (11, 30), (12, 30)]
        ]
        return (
            self.value(INVOICES, EDGE_CASE_INVOICES),
            self.value(STOCK_CODES, ["POST", "99999", ""]),
            self.value(CUSTOMERS, ["", "never"]),
            self.value([1, 2, 6, 12], [1, 3, 500]),
            self.value(
                timestamps,
                [
                    None,
                    datetime(2023, 3, 26, 1, 30),
                    datetime(2023, 12, 1),
                    datetime(2022, 12, 31),
                ],
            ),
        )

    def landed_lines(self) -> list[tuple]:
        rows = [
            ("orders/headless.csv", 2, "orders", "1,2"),
            ("orders/only_header.csv", 1, "orders", "invoiceno"),
        ]
        for feed, headers in HEADERS.items():
            for file_index, header in enumerate(headers):
                field_counts = [
                    header.count(",") + self.value([1], [0, 2]) for _ in range(25)
                ]
                csv_lines = [
                    ",".join(self.value(FIELDS, EDGE_CASE_FIELDS) for _ in range(count))
                    for count in field_counts
                ]
                rows += [
                    (f"{feed}/{file_index}.csv", line_no, feed, line)
                    for line_no, line in enumerate([header, *csv_lines], start=1)
                ]
        return rows
