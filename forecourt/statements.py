"""The results of the named queries, stated independently in DuckDB SQL.

A statement lies beside its query's code as ``<query>.sql``. It reads the tables under their own names
and may use the common table expressions of ``shared_tables.sql``. The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_PATH = _PACKAGE_DIR / "shared_tables.sql"


def load_statements() -> dict[str, str]:
    """A self-contained statement for each query that has one, by the query's name."""
    shared = _SHARED_SQL_PATH.read_text(encoding="utf-8")
    paths = sorted(
        path for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_SQL_PATH
    )
    return {
        path.stem: f"{shared}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for path in paths
    }
