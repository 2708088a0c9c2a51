"""Small test tables of edge-case rows. All names, text and malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.operators.listings import CAR_COLUMNS
from forecourt.operators.parsing import PRICE_FIELDS, SEGMENT_FIELDS
from forecourt.sources.tables import SCHEMAS

START = datetime(2024, 1, 29, tzinfo=UTC)

_MAKES = ["Arvo", "Arvo", " Arvo\t", "arvo", "Bel|dor", 'Cé, "Ro"', "", None]
_MODELS = [
    "Tel",
    "Tel\xa0",
    "Kirano",
    "KIRANO",
    "Kirana",
    "Kiran",
    "Kiränas",
    "Tel 250",
    "Tel 350",
    "",
    None,
]
_CITIES = [
    "Oxby",
    "Oxby",
    "\u3000Oxby ",
    "oxby",
    "Pell, North",
    "Quär",
    "ﬃ",
    "🚗",
    "",
    None,
]
_YEARS = [2018, 2019, 2019, 2020, 2022, 0, 2114, -(2**31), 2**31 - 1, None]
_EDGE_CASE_PRICES = [
    19999.99,
    20000.0,
    50000.0,
    50000.001,
    0.0,
    -5.5,
    2.675,
    1.005,
    1e9,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
_DAYS = [0, 1, 7, 12, 30, 61, 400, -3, 2**31 - 1, None]
_PHRASES = [
    "warm seats",
    " Warm Seats",
    "roof rails",
    'the 17" rims',
    "will have more HIGH beams",
    "café naïve_x 4wd4 don't",
    "cafe\u0301teria",
    "ЗИМНИЕ шины 中古自動車 🚗",
    "\U00020000\U00020001\U00020002 \U00020000\U00020001\U00020002\U00020003 ｗｉｄｅ",
    "back\\slash\\",
    "two\nlines\n\nand a gap",
    "\xa0",
]
_NUMBER_TEXTS = [
    "+27400",
    "1.85e4",
    "8995.",
    " 12 ",
    "$18,500",
    "call us",
    "inf",
    "1e999",
    "12d",
    "2019.0",
    "30+",
]
_OTHER_TEXTS = ["3000000000", "", " ", "NA", "n/a", "null", " NA"]


def make_all_tables() -> dict[str, list[dict]]:
    extract_columns = ["listing_id", *CAR_COLUMNS, "is_new"]
    return {
        "listings": make_listings(),
        "listing_updates": make_updates(),
        "extract_lines": _make_line_table(
            [
                (extract_columns, 150),
                (extract_columns[::-1], 60),
                (["cabin", *extract_columns[2:]], 20),
                (extract_columns, 0),
            ]
        ),
        "price_lines": _make_line_table(
            [(PRICE_FIELDS, 200), (PRICE_FIELDS, 30), (PRICE_FIELDS, 0)]
        ),
        "segment_lines": _make_line_table(
            [(SEGMENT_FIELDS, 200), (SEGMENT_FIELDS, 30), (SEGMENT_FIELDS, 0)]
        ),
        "model_catalog": _make_catalog(),
        "stop_words": [
            {"word": word, "list_name": "general"}
            for word in ["warm", " WARM\xa0", "Café", "", None]
        ],
    }


def make_listings() -> list[dict]:
    """Generate listings with duplicates, re-scrapes, and branching, cyclic or dangling relist references."""
    rng = random.Random(1)
    rows = []
    for listing_id in range(-3, 300):
        for hours in rng.sample(range(0, 24 * 70, 6), rng.choice([1, 1, 2])):
            relisted_from = rng.choice(
                [
                    None,
                    None,
                    listing_id - 1,
                    listing_id - 1,
                    listing_id + 1,
                    listing_id,
                    7,
                    9999,
                ]
            )
            listing = {
                "listing_id": listing_id,
                **_make_car(rng),
                "mileage": rng.choice([12.0, 80000.0, -1.0, math.nan, math.inf, None]),
                "dealer_id": rng.choice([1, 2, None]),
                "relisted_from": relisted_from,
                "scraped_at": START + timedelta(hours=hours),
            }
            rows += [listing] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def make_updates() -> list[dict]:
    """Generate an out-of-order feed with redeliveries, timestamp ties, late arrivals and one hot listing ID."""
    rng = random.Random(2)
    delays = [timedelta(minutes=3)] * 4 + [
        timedelta(hours=hours) for hours in (-1, 48, 48.001, 900)
    ]
    rows = []
    for update_id in range(400):
        op = rng.choice(["add", "change", "change", "remove"])
        updated_at = START + timedelta(hours=36 * rng.randrange(100))
        update = {
            "update_id": update_id,
            "listing_id": rng.choice([7, rng.randrange(40), rng.randrange(280, 340)]),
            "op": op,
            **(_make_car(rng) if op != "remove" or rng.random() < 0.2 else {}),
            "updated_at": updated_at,
            "received_at": updated_at + rng.choice(delays),
        }
        rows += [update] * rng.choice([1, 1, 2])
    return rng.sample(rows, len(rows))


def csv_text(records: Iterable[Sequence], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def write_parquet(path: Path, table: str, rows: list[dict]) -> str:
    """Write rows to Parquet with the schema of ``table``, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )
    return str(path)


def write_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table to ``folder``. Tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        write_parquet(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _make_car(rng: random.Random) -> dict:
    """Generate a random car. About a third share the same make, model, city and year to simulate skew."""
    key_values = [rng.choice(values) for values in (_MAKES, _MODELS, _CITIES, _YEARS)]
    if rng.random() < 1 / 3:
        key_values = ["Arvo", "Tel", "Oxby", 2019]
    price = (
        rng.choice(_EDGE_CASE_PRICES)
        if rng.random() < 0.25
        else 250.0 * round(rng.lognormvariate(4.4, 0.7))
    )
    description = (
        ",".join(rng.choices(_PHRASES, k=rng.randrange(6)))
        if rng.random() < 0.9
        else None
    )
    return dict(zip(CAR_COLUMNS, [*key_values, price, rng.choice(_DAYS), description]))


def _make_line_table(file_specs: Sequence[tuple[Sequence[str], int]]) -> list[dict]:
    rng = random.Random(3)
    rows = []
    for file_id, (header, num_records) in enumerate(file_specs, start=-1):
        text = csv_text(
            [header, *(_make_record(rng, header) for _ in range(num_records))]
        )
        lines = text.removesuffix("\n").split("\n")
        rows += [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, start=1)
        ]
    return rng.sample(rows, len(rows))


def _make_record(rng: random.Random, header: Sequence[str]) -> Sequence:
    values = {
        **_make_car(rng),
        "listing_id": rng.randrange(2**40),
        "is_new": rng.choice(["True", " false"]),
        "cabin": "",
    }
    if rng.random() < 0.3:
        values[rng.choice(["price", "year", "daysonmarket", "city"])] = rng.choice(
            _NUMBER_TEXTS + _OTHER_TEXTS
        )
    fields = [values[name] for name in header]
    malformed_records = [
        [],
        header,
        fields[:-1],
        fields[:3],
        [*fields, "sur,plus"],
        [""] * len(header),
    ]
    return rng.choice(malformed_records) if rng.random() < 0.15 else fields


def _make_catalog() -> list[dict]:
    generations = [
        ("Arvo", "Tel", "sedan", 2015, 2019),
        ("Arvo", "Tel", "wagon", 2019, 2020),
        (" ARVO", "tel", None, 2019, 2019),
        ("Arvo", "Kirano", "van", 2020, None),
        ("Bel|dor", "Tel 250", "pickup", 2018, 2018),
    ]
    columns = ("make_name", "model_name", "body_type", "first_year", "last_year")
    return [
        {"catalog_id": catalog_id, **dict(zip(columns, row))}
        for catalog_id, row in enumerate(generations)
    ]
