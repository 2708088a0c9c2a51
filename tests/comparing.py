"""Compare Spark results with DuckDB results or Python rows, ignoring row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.sources.tables import SCHEMAS, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(table_path(data_dir, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in filename order."""
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def assert_matches_statement(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as a DuckDB statement run on ``data_dir``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        assert actual.column_names == expected.columns
        assert connection.from_arrow(actual).types == expected.types
        assert_same_rows(actual.to_pylist(), expected.to_arrow_table().to_pylist())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows (tuples or dicts) match in any order, with a float tolerance well below one cent."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_equal(
            got, wanted
        ), f"{got!r:.600} != {wanted!r:.600} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
