"""Small synthetic tables covering the edge cases that the input data may contain.

Any column may be null, strings may be empty or contain control characters, numbers reach the limits of their types,
rows are duplicated, and every table is skewed, with one hot key holding about a third of the rows.
"""

import csv
import io
import json
import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lotline.tables import RAW_COLUMNS, SCHEMAS, table_path

VALID_DATES = [str(date(2024, 1, 29) + timedelta(days=17 * step)) for step in range(30)]
INVALID_DATES = ["", "  ", "2024-02-30", "2024-2-3", " 2024-02-03", "2024-02-03\n"]
INVALID_DATES += ["03/02/2024", "0000-01-01", "2024-02-03T1"]
FLAGS = ["True", "False", "True", "False", "true", "oui", " ", ""]
CITIES = ["Valmont"] * 6 + [
    "valmont",
    " Valmont ",
    "Évry",
    "Évry",
    "ÉVRY",
    "unknown",
    "",
    " ",
    "\t",
    "🏡",
    "Ａ",
]
ZIPCODES = ["75001"] * 6 + [
    "75002",
    "01000",
    "75001 CEDEX",
    "75001\n",
    " 75001",
    "750",
    "٧٥٠٠١",
    "F-75001",
    "",
    " ",
]
AREAS = [
    "45",
    "45",
    "45.5",
    " 80.255 ",
    "45,5",
    "45 m2",
    "NaN",
    "1e2",
    "+4",
    ".5",
    "5.",
]
AREAS += ["-3", "0", "99999999.995", "", "7\n"]
LONG_TEXTS = [
    f"Maison de {size} m² au calme, avec jardin clos, cave voûtée et grenier à aménager, près du parc."
    for size in range(40, 70)
]
SHORT_TEXTS = [
    'Dit "coup de cœur",\nà voir',
    "a\\",
    "x\r\ny",
    "1.2.3 m2 et 9m²",
    "45,255m2<br>",
    "0 m2, 8 m2",
    "9  m2",
    "",
    "9" * 12 + "m2",
]


def _generate_listing(rng: random.Random) -> dict:
    value_pools = {
        "listing_id": [7] * 35 + list(range(1, 70)) + [0, -4, 2**63 - 1],
        "transaction_type": [
            *["TRANSACTION_TYPE.SELL"] * 5,
            "TRANSACTION_TYPE.RENT",
            "SELL",
            "TRANSACTION_TYPE.",
            "",
            "007",
        ],
        "item_type": ["ITEM_TYPE.HOUSE", "ITEM_TYPE.APARTMENT"] * 3
        + ["HOUSE", "OLD.A/B=%", "ITEM_TYPE.\n", " "],
        "item_subtype": [
            "ITEM_TYPE.HOUSE.VILLA",
            "ITEM_TYPE.ANY.DUPLEX",
            "ITEM_TYPE.HOUSE.",
            "item_type.x",
            " ",
            "é",
            "🏡",
            "Ａ",
        ],
        "start_date": VALID_DATES[:2] * 12 + INVALID_DATES,
        "change_date": VALID_DATES * 2
        + INVALID_DATES
        + ["0001-01-01", "1582-10-10", "9999-12-31"],
        "price": [
            Decimal(n)
            for n in (
                100_000,
                100_000,
                95_000,
                95_001,
                90_000,
                80_000,
                700,
                1,
                0,
                -1,
                9_999_999_999,
            )
        ],
        "area": AREAS,
        "site_area": [Decimal(n) for n in (0, 20, 500, 9_999_999_999)],
        "floor": [Decimal(n) for n in (-1, 0, 3, 999, 2**31)],
        "room_count": [-1, 0, 1, 2, 3, 3, 4, 5, 99, 2**31 - 1],
        "balcony_count": [0, 1, 4],
        "terrace_count": [0, 1, 2],
        "city": CITIES,
        "zipcode": ZIPCODES,
        "build_year": [1990, 1990, 0, 85, 9999],
        "terrace_area": [Decimal(n) for n in (5, 20, 30, 10**8)],
        "description_fr": LONG_TEXTS[: rng.choice([0, 0, 0, 30])] + SHORT_TEXTS,
    }
    return {
        name: None if rng.random() < 0.08 else rng.choice(value_pools.get(name, FLAGS))
        for name in RAW_COLUMNS
    }


def _generate_listings(rng: random.Random, count: int) -> list[dict]:
    rows = [_generate_listing(rng) for _ in range(count)] + [
        dict.fromkeys(RAW_COLUMNS)
    ] * 2
    near_duplicates = [
        {**row, name: _generate_listing(rng)[name]}
        for row, name in zip(rows, RAW_COLUMNS * 3)
    ]
    hot_key_rows = [
        {
            **rows[0],
            "listing_id": 7,
            "change_date": VALID_DATES[3],
            "price": Decimal(500),
        }
    ] * (count // 3)
    rows += near_duplicates + hot_key_rows
    rng.shuffle(rows)
    return rows


def _generate_exports(rng: random.Random) -> list[dict]:
    sizes_by_day = {18: 60, 19: 60, 21: 12, 22: 60, 25: 60}
    return [
        {
            **row,
            "export_date": date(2025, 8, day),
            **({"zipcode": "75001"} if day in (19, 21, 25) else {}),
        }
        for day, size in sizes_by_day.items()
        for row in _generate_listings(rng, size)[:size]
    ]


def _generate_sightings(rng: random.Random) -> list[dict]:
    def with_export_date(row: dict) -> dict:
        last_day = 10 + (row["listing_id"] or 0) % 20
        return {
            **row,
            "export_date": date(2024, 2, 1)
            + timedelta(rng.randint(last_day - 4, last_day)),
        }

    return [with_export_date(row) for row in _generate_listings(rng, 300)]


def _generate_updates(rng: random.Random) -> list[dict]:
    start = datetime(2025, 8, 27, tzinfo=UTC)
    timestamps = [
        start + timedelta(hours=12 * step, microseconds=offset)
        for step in range(22)
        for offset in (-1, 0)
    ]
    rows = [
        {**row, "update_id": 3 * n - 5, "received_at": rng.choice(timestamps)}
        for n, row in enumerate(_generate_listings(rng, 300))
    ]
    rng.shuffle(rows)
    return rows


def _generate_csv_records(rng: random.Random) -> list[dict]:
    def to_csv_line(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue()[:-2].replace("\r", "")

    records = []
    for name, size in {
        "big.csv": 120,
        "007": 20,
        "a b/é=%20.csv": 20,
        "only_header.csv": 0,
    }.items():
        lines = [",".join(RAW_COLUMNS)]
        for _ in range(size):
            fields = list(_generate_listing(rng).values()) + ["x", "y,z"]
            fields[rng.randrange(23)] = rng.choice(
                ["3.0", "10.5", "-10.5", "+4", "NaN", "dix", "9" * 20, "9999999999.5"]
            )
            lines.append(to_csv_line(fields[: rng.choice([23] * 6 + [1, 4, 22, 25])]))
        records += [
            {"file_name": name, "record_no": n, "record_text": text}
            for n, text in enumerate(lines + lines[1:3])
        ]
    rng.shuffle(records)
    return [{**record, "record_id": n} for n, record in enumerate(records)]


def _generate_events(rng: random.Random) -> list[dict]:
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    monday = datetime(2025, 6, 2, tzinfo=UTC)
    events = [
        {
            "run_id": f"{rng.choice('aZé')}{n}",
            "event_ts": monday
            + timedelta(days=rng.randrange(22), microseconds=-rng.randrange(2)),
            "dataset": rng.choice(["listing_raw"] * 4 + ["listing_silver"]),
            "success_overall": maybe_null(False),
            "expectation_type": rng.choice(
                ["expect_column_values_to_not_be_null"] * 5 + ["other_rule"]
            ),
            "column_name": rng.choice([None, None, None, "price", "price", ""]),
            "success": maybe_null(rng.random() < 0.3),
            "unexpected_count": maybe_null(rng.randrange(50)),
            "unexpected_percent": maybe_null(
                rng.choice(
                    [0.0, 0.5, 1.0, 2.0, 3.0, 9.5, 40.0, float("nan"), float("inf")]
                )
            ),
            "element_count": maybe_null(rng.choice([0, 100])),
            "partial_unexpected_list": maybe_null(["a", None][: rng.randrange(3)]),
            "partial_unexpected_counts": maybe_null(
                [
                    maybe_null(
                        {
                            "value": maybe_null(rng.choice("abé")),
                            "count": maybe_null(rng.randrange(3)),
                        }
                    )
                    for _ in range(rng.randrange(3))
                ]
            ),
        }
        for n in range(400)
    ]
    return events + events[:40] + events[:1] * 100


def _generate_log_lines(rng: random.Random) -> list[dict]:
    timestamps = [
        "2025-08-04T10:00:00.123456+00:00",
        "2025-08-04T23:30:00-02:00",
        "2025-08-04T10:00Z",
        "2025-08-04T10:00:00.1234567Z",
    ]
    invalid_overrides = [
        {"@timestamp": "2025-08-04"},
        {"@timestamp": "2025-08-04T10:00:00"},
        {"@timestamp": "2025-02-30T10:00:00Z"},
        {"run_id": None},
        {"unexpected_count": "3"},
        {"unexpected_count": 1.5},
        {"element_count": 2**63},
        {"unexpected_percent": "NaN"},
        {"success": "true"},
        {"partial_unexpected_list": "a"},
        {"partial_unexpected_counts": [{"value": "a", "count": "many"}]},
    ]
    valid_overrides = [
        {},
        {},
        {"unexpected_percent": 3},
        {"meta": {"tries": [1, {"a": None}]}},
    ]
    lines = ["", "null", "[]", "WARN restarted", "{}"]
    for event in _generate_events(rng)[:150]:
        event.update(
            {
                "@timestamp": rng.choice(timestamps),
                "column": event.pop("column_name"),
                "run_id": rng.choice("abcdefgh"),
            }
        )
        del (
            event["event_ts"],
            event[
                rng.choice(
                    ["success", "partial_unexpected_list", "column", "success_overall"]
                )
            ],
        )
        text = json.dumps(
            {**event, **rng.choice(invalid_overrides + valid_overrides * 5)}
        )
        lines.append(
            rng.choice(
                [text] * 12
                + [
                    f" {text} ",
                    text[:-1],
                    text + " x",
                    text + text,
                    f"{text},{text}",
                    f"[{text}]",
                ]
            )
        )
    return [
        {"line_id": n, "file_path": f"logs/{n % 3}.ndjson", "line_text": text}
        for n, text in enumerate(lines + lines[:30])
    ]


def _generate_properties(rng: random.Random) -> list[dict]:
    def generate_row(property_id: int) -> dict:
        is_hot_key = property_id % 3 == 0
        area = Decimal(
            rng.choice(
                [100, 103, Decimal("103.01"), Decimal(rng.randrange(9000, 12000)) / 100]
            )
        )
        price = rng.choice(
            [
                200_000,
                210_000,
                Decimal("210000.01"),
                round(200_000 * rng.lognormvariate(0, 0.1)),
            ]
        )
        row = {
            "start_date": date.fromisoformat(
                VALID_DATES[0] if is_hot_key else rng.choice(VALID_DATES[:8])
            ),
            "price": Decimal(
                rng.choice(
                    [price] * 25
                    + [
                        price * 3,
                        price * 10,
                        70_000,
                        1,
                        0,
                        -1,
                        Decimal("999999999999.99"),
                    ]
                )
            ),
            "area": rng.choice(
                [area] * 20 + [Decimal(0), Decimal("0.01"), Decimal("99999999.99")]
            ),
            "room_count": 3 if is_hot_key else rng.choice([0, 1, 3, 5, 99]),
            "city": "Valmont" if is_hot_key else rng.choice(CITIES),
            "zipcode": "75001" if is_hot_key else rng.choice(ZIPCODES),
            "id_transaction_type": 3 if is_hot_key else rng.choice([1, 2, 3, 3, 5, 9]),
            "id_item_type": 1 if is_hot_key else rng.choice([1, 2, 8, -1]),
            "id_item_sub_type": rng.choice([1, 2, 3, 4, 77]),
            "has_garden": rng.choice(FLAGS),
        }
        return {
            "id_property": property_id,
            **{
                name: None if rng.random() < 0.04 else value
                for name, value in row.items()
            },
        }

    return [
        generate_row(property_id) for property_id in range(-3, 450) if property_id % 11
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    def generate_row() -> dict:
        row = {
            "id_property": rng.choice(
                [7, rng.randrange(-5, 90), rng.randrange(-5, 90)]
            ),
            "change_date": rng.choice(
                [
                    date(2024, 1, 31),
                    date(2024, 2, 2),
                    date(2024, 1, 1) + timedelta(rng.randrange(500)),
                ]
            ),
            "change_price": Decimal(
                rng.choice(
                    [200_000, 210_000, 100_000, 95_000, 420_000, 500, 0, -1, "99999.99"]
                )
            ),
        }
        return {
            "id_historique_price": rng.randrange(700),
            **{name: None if rng.random() < 0.05 else row[name] for name in row},
        }

    rows = [generate_row() for _ in range(500)]
    hot_key_row = {
        "id_historique_price": 5,
        "id_property": 7,
        "change_date": date.fromisoformat(VALID_DATES[3]),
        "change_price": Decimal(500),
    }
    return rows + rows[:30] + [hot_key_row] * 100


def arrow_table(ddl: str, rows: Sequence) -> pa.Table:
    """Build an Arrow table from dicts, tuples or, for a single column, scalars. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    normalized_rows = (
        row if isinstance(row, (dict, tuple)) else (row,) for row in rows
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in normalized_rows
        ],
        schema,
    )


def write_tables(data_dir: str, tables: dict[str, list]) -> None:
    """Write every table to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            arrow_table(ddl, tables.get(name, [])),
            table_path(data_dir, name),
            row_group_size=100,
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "listing_sightings": _generate_sightings(random.Random(seed)),
        "listings": _generate_listings(rng, 450),
        "listing_exports": _generate_exports(rng),
        "listing_updates": _generate_updates(rng),
        "listing_csv": _generate_csv_records(rng),
        "quality_events": _generate_events(rng),
        "quality_log": _generate_log_lines(rng),
        "stored_property": _generate_properties(rng),
        "stored_price_history": _generate_history(rng),
        "stored_transaction_type": [(3, "SELL"), (2, "RENT"), (5, "SELL"), (1, None)],
        "stored_item_type": [(4, "HOUSE"), (2, "HOUSE"), (1, "(none)"), (-1, None)],
        "stored_item_sub_type": [
            (1, "VILLA", 2),
            (2, "VILLA", 2),
            (3, None, 2),
            (4, None, 2),
            (9, "DUPLEX", 42),
            (6, "é", None),
        ],
    }
