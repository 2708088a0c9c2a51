"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None, str | None]

# Names that collide with the operators' temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "whole",
    "key_high",
    "number",
    "count",
    "group",
    "place",
    "copies",
    "size",
    "spans",
    "a.b`c",
)

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "on",
    "Vi",
    "ßa",
    "pe",
    "dor",
    "一",
    "ul",
    "an",
    "🙂",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n", "\t", "  "]) for word in words
    ).rstrip()


def edge_case_documents() -> list[Document]:
    """Return exact and near duplicates, shared passages, nulls, blanks, duplicate rows and IDs, and a very long text."""
    passage = generate_text(1, 60)
    base_text = generate_text(2, 700)
    texts = [
        *(generate_text(100 + i, 5 + 17 * i) for i in range(14)),
        *(
            f"{generate_text(200 + i, 30)} {passage} {generate_text(300 + i, i)}"
            for i in range(6)
        ),
        *[base_text] * 12,
        *(
            base_text.replace(base_text.split()[90 * i], "changed", 1)
            for i in range(1, 6)
        ),
        base_text.replace(" ", "\r\n"),
        f"{generate_text(3, 50)} between {generate_text(3, 50)}",
        "echo " * 90,
        "z" * 700,
        *(None, None, "", " \t\n", "one", "two words", "nul\0inside nul\0inside"),
        f"{generate_text(4, 20_000)} {passage}",
    ]
    rows = [
        (doc_id, text, ["hot", "hot", "b", "É", None][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[9],
        (10, generate_text(5, 80), "b"),
        (None, generate_text(6, 80), "b"),
        (None, passage, "b"),
        (None,) * 3,
    ]


def frame(spark: SparkSession, rows: list[Document]) -> DataFrame:
    """Build a documents DataFrame with each of ``CONFLICTING_COLUMNS`` set to the row index."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    indexed_df = spark.createDataFrame(
        table.append_column("n", pa.array(range(len(rows)), pa.int64()))
    )
    return indexed_df.select(
        *_SCHEMA.names, *(indexed_df["n"].alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_in_input_order(df: DataFrame) -> list[dict]:
    """Collect rows in input order. ``df`` must retain the row index columns added by ``frame``."""
    rows = sorted(
        df.toArrow().to_pylist(), key=lambda row: row[CONFLICTING_COLUMNS[-1]]
    )
    assert all(len({row[name] for name in CONFLICTING_COLUMNS}) == 1 for row in rows)
    return rows


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
