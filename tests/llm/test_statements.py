"""Test the exact reports against their DuckDB reference queries on sample and edge-case documents."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import queries, statements
from forecourt.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, generate_text, read_table_rows


@pytest.fixture(scope="module")
def tables(sample_dir) -> dict[str, pa.Table]:
    sample_docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    documents = [
        {"doc_id": row[0], "text": row[1]}
        for row in [*sample_docs, *edge_case_documents()]
    ]
    items = read_table_rows(sample_dir, "benchmark")
    edge_case_items = [
        {**items[0], "text": text}
        for text in (generate_text(1, 60), "Two WORDS", "...", None)
    ]
    benchmark = [
        *items,
        *edge_case_items,
        *edge_case_items,
        {"item_id": None, "text": "echo echo"},
    ]
    return {
        "documents": pa.Table.from_pylist(documents),
        "benchmark": pa.Table.from_pylist(benchmark),
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.repeated_words, statements.REPEATED_WORDS_SQL, id="repeated words"
        ),
        pytest.param(
            queries.repeated_bytes, statements.REPEATED_BYTES_SQL, id="repeated bytes"
        ),
        pytest.param(
            queries.benchmark_overlap,
            statements.BENCHMARK_OVERLAP_SQL,
            id="benchmark overlap",
        ),
    ],
)
def test_report_matches_reference_sql(spark, tables, tmp_path, query, statement):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            pq.write_table(table, table_path(str(tmp_path), name))
            connection.register(name, table)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, str(tmp_path)).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
