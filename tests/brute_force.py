"""Pure Python reference implementation of the reports' row-level rules, for results with no reference SQL."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow.parquet as pq

from forecourt.functions.text import LONG_STOP_WORDS
from forecourt.sources.tables import table_path


def load_listings(data_dir: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, "listings")).to_pylist()


def filter_valid_rows(rows: Iterable[dict], *required_cols: str) -> list[dict]:
    """Return rows with a finite price and non-null ``required_cols``, trimming names and adding the price band."""
    complete_rows = (
        row
        for row in rows
        if all(row[name] is not None for name in (*required_cols, "price"))
    )
    return [_normalize_row(row) for row in complete_rows if math.isfinite(row["price"])]


def band_of(price: float) -> str:
    return "bassa" if price < 20000 else "media" if price <= 50000 else "alta"


def words_of(rows: Iterable[dict]) -> list[str]:
    tokens = (
        token
        for row in rows
        for token in re.split(r"\W+", (row["description"] or "").lower())
    )
    return [
        token for token in tokens if len(token) >= 4 and token not in LONG_STOP_WORDS
    ]


def _normalize_row(row: dict) -> dict:
    trimmed_fields = {
        name: row[name].strip()
        for name in ("make_name", "model_name", "city")
        if row[name]
    }
    return {**row, **trimmed_fields, "band": band_of(row["price"])}
