"""Generate a synthetic dataset with nulls, ties, duplicates, hot keys and malformed text.

Values have very low cardinality, so that nearly every tie-breaking rule is exercised.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.records import write_input_tables

RUN_IDS = ["20260301_230000", "20260331_235959", "20260401_000000", "20260520_230000"]
WAREHOUSES = ["A", "B", "C", "Émden", "a", "Unknown", "", None]
SUPPLIERS = [
    "Acme",
    "acme ",
    "Acne",
    "Bolt  Ltd",
    "Bölt Ltd",
    "Cargo 😀",
    "Unknown",
    "",
    None,
]
CODES = ["0070", "70", " 70", "15", "015", "23", "31", "000", "99", "", None]
CATEGORIES = ["teas", " teas　", "Teas", "jams", "", " ", None]
NAMES = [
    "Tea",
    " tea\t",
    "Jam",
    "Thé",
    "THÉ",
    'a "b" \\ c',
    "😀\n",
    "Unknown",
    " ",
    "",
    None,
]
TAGS = [
    ["en:teas"],
    ["en:jams", None, "en:teas", "en:jams"],
    ["en:x", ""],
    [None],
    [],
    None,
]
STATUSES = [
    "Delivered",
    "Delayed",
    "In Transit",
    "Pending",
    "Processing",
    "delivered",
    None,
]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "NaN",
    "inf",
    "1,200",
    "0x10",
    "12f",
    "1e999",
    "٣",
    "-",
    ".",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0.001",
    "-3.9",
    " 12.7\t",
    "1e2",
    "+.5",
    "7.",
    "1.015",
    "0.004",
    "90000",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026",
    "2026-3-1",
    "2026-02-30",
    "14/03/2026",
    "2026-03-01T25:00",
]
# The first value falls in the DST gap of the test session's time zone.
EDGE_CASE_TIMESTAMPS = [
    "2026-03-08T02:30:00",
    "1969-12-31T23:59:59.5",
    "2099-12-31",
    " 2026-05-24 23:59Z ",
]


class _RecordGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, values: list):
        """Pick a random value, skewed so that the first is chosen over a third of the time."""
        return values[0] if self.random.random() < 0.35 else self.random.choice(values)

    def spoil(
        self, valid_value: str, edge_cases: list, invalid_values: list
    ) -> str | None:
        return self.random.choices(
            [
                valid_value,
                self.random.choice(edge_cases),
                self.random.choice(invalid_values),
            ],
            [85, 8, 7],
        )[0]

    def number(self, *valid_values: float) -> str | None:
        return self.spoil(
            str(self.random.choice(valid_values)), EDGE_CASE_NUMBERS, INVALID_NUMBERS
        )

    def time(self, timestamp: datetime) -> str | None:
        formats = ["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%dT%H:%M:%S.%f+02:00"]
        return self.spoil(
            timestamp.strftime(self.random.choice(formats)),
            EDGE_CASE_TIMESTAMPS,
            INVALID_TIMESTAMPS,
        )

    def moment(self) -> datetime:
        return datetime(2026, 3, 1) + timedelta(hours=12 * self.random.randrange(172))

    def product(self) -> dict:
        return {
            "code": self.pick([code for code in CODES if code not in ("99", "015")]),
            "product_name": self.pick(NAMES),
            "brands": self.pick([None, "Leaf", " LEAF", "Pot", ""]),
            "quantity": self.pick([None, "1 L", "1 l", "2 L", "3 L"]),
            "packaging": self.pick(["box", " box", None]),
            "categories_tags": self.pick(TAGS),
            "countries_tags": self.pick(TAGS),
            "labels_tags": self.pick(TAGS),
        }

    def shipment(self) -> dict:
        ship_date = self.moment()
        record = {
            "shipment_id": self.pick(["SHP-00001", "SHP-00002", "SHP-00003", "", None]),
            "product_code": self.pick(CODES),
            "product_name": self.pick(NAMES),
            "quantity_units": self.number(1, 10, 20, 50),
            "origin_warehouse": self.pick(WAREHOUSES),
            "dest_warehouse": self.pick(["B", *WAREHOUSES]),
            "supplier": self.pick(SUPPLIERS),
            "status": self.pick(STATUSES),
            "ship_date": self.time(ship_date),
            "expected_delivery": self.time(
                ship_date + timedelta(hours=self.pick([48, 0, 12, -1, 240]))
            ),
            "unit_weight_kg": self.number(0.5, 1.25, 2),
            "freight_cost_usd": self.number(10, 10.01, 12.5, 15.25),
            "category": self.pick(CATEGORIES),
            "extracted_at": self.time(
                ship_date + timedelta(hours=self.pick([1, 24, 720, 721]))
            ),
        }
        if self.random.random() < 0.33:
            record.update(
                shipment_id="SHP-00001", product_code="0070", ship_date="2026-04-01"
            )
        return record

    def count(self) -> dict:
        record = {
            "snapshot_date": self.time(self.moment()),
            "warehouse": self.pick(WAREHOUSES),
            "product_code": self.pick(CODES),
            "product_name": self.pick(NAMES),
            "category": self.pick([*CATEGORIES, "spares"]),
            "stock_units": self.number(0, 20, 50, 51, 200),
            "reorder_point": self.number(20, 50),
            "unit_cost_usd": self.number(1, 2.5, 10.125),
            "supplier": self.pick(SUPPLIERS),
        }
        if self.random.random() < 0.2:
            record.update(warehouse="A", product_code="0070")
        return record

    def table(self, record_factory, num_rows: int) -> list[dict]:
        record_nos = sorted(
            self.random.sample(range(-num_rows, 10 * num_rows), num_rows)
        )
        rows = [
            {
                **record_factory(),
                "record_no": record_no,
                "run_id": RUN_IDS[index * len(RUN_IDS) // num_rows],
            }
            for index, record_no in enumerate(record_nos)
        ]
        self.random.shuffle(rows)
        return rows

    def as_json(self, record: dict) -> dict:
        """Return the record with random schema drift: missing, extra or mistyped fields."""
        fields = {
            name: value for name, value in record.items() if self.random.random() < 0.9
        }
        variants = {
            "quantity_units": 12.5,
            "code": 70,
            "labels_tags": "[1]",
            "extra": {"a": True},
        }
        name = self.random.choice(list(variants))
        return (
            {**fields, name: variants[name]} if self.random.random() < 0.3 else fields
        )

    def responses(self) -> list[dict]:
        rows = []
        for response_id in range(60):
            products = [
                self.as_json(self.product()) for _ in range(self.random.randrange(25))
            ]
            if response_id % 4 == 0:
                products[1:1] = [
                    None,
                    7,
                    [],
                    json.dumps({"code": "1", "product_name": "x"}),
                ]
            body = json.dumps({"products": products})
            malformed = [
                None,
                "",
                "<html>",
                body[:-2],
                body + "x",
                f"[{body}]",
                '{"products": {}}',
            ]
            rows.append(
                {
                    "response_id": response_id,
                    "run_id": self.pick(RUN_IDS),
                    "category": self.pick(["teas", "jams", "Teas"]),
                    "page": self.random.randrange(1, 4),
                    "http_status": self.pick([200, 200, 200, 204, 399, 400, None]),
                    "body": (
                        body
                        if self.random.random() < 0.8
                        else self.random.choice(malformed)
                    ),
                }
            )
        return rows + rows[:5] + rows[:1] * 20

    def files(self) -> list[dict]:
        factories = {
            "products": self.product,
            "shipments": self.shipment,
            "inventory": self.count,
        }
        rows = [
            {"snapshot_name": name, "file_text": "[{}]"}
            for name in ("notes", f"_{RUN_IDS[0]}")
        ]
        for entity, record_factory in factories.items():
            for run_id in RUN_IDS[:3] * 4:
                text = json.dumps(
                    [self.as_json(record_factory()) for _ in range(8)], indent=2
                )
                malformed = [
                    None,
                    "",
                    "[]",
                    text[:-3],
                    text + "]",
                    "{}",
                    "[{}, 1]",
                    "[{}, null]",
                ]
                file_text = (
                    text
                    if self.random.random() < 0.7
                    else self.random.choice(malformed)
                )
                rows.append(
                    {
                        "snapshot_name": f"{entity}_raw_{run_id}",
                        "modified_at": self.moment(),
                        "file_text": file_text,
                    }
                )
        self.random.shuffle(rows)
        return rows


def write(output_dir: Path, seed: int = 1) -> str:
    generator = _RecordGenerator(seed)
    return write_input_tables(
        output_dir,
        products_raw=generator.table(generator.product, 120),
        shipments_raw=generator.table(generator.shipment, 1200),
        inventory_raw=generator.table(generator.count, 900),
        search_responses=generator.responses(),
        bronze_files=generator.files(),
        known_suppliers=[
            {"supplier": name} for name in ("Acme", "ACME", "Bolt Ltd", "Cargo", "Z")
        ],
        known_warehouses=[
            {"warehouse": name, "region_code": name[0].upper()}
            for name in ("A", "B", "C", "Émden", "a", "Idle")
        ],
        fetch_categories=[
            {"category": name, "category_tag": f"en:{name}"}
            for name in ("teas", "jams", "oils")
        ],
    )
