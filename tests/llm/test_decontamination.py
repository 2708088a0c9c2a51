"""Test benchmark decontamination against a brute-force n-gram lookup."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from forecourt.limits import BROADCAST_BYTES
from forecourt.llm import decontamination
from forecourt.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from forecourt.llm.texts import Spans, TextBatch, WordBatch
from tests.llm import plainly
from tests.llm.corpora import (
    frame,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)

BENCHMARK_ITEMS = [
    (9, generate_text(1, 60).replace("ka", "KA").replace(" ", " - ")),
    (10, generate_text(1, 25)),
    (10, generate_text(1, 25)),
    (11, "Two, words!"),
    (12, "echo " * 12),
    (None, generate_text(105, 40)),
    (13, None),
    (14, "?!"),
    (15, generate_text(999, 30)),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "broadcast_bytes", [64 << 20, 6_000], ids=["one set", "several shards"]
)
def test_hits_match_brute_force(session_with, broadcast_bytes):
    spark = session_with((BROADCAST_BYTES, broadcast_bytes))
    documents = edge_case_documents()
    rows = collect_in_input_order(
        mark_contamination(
            frame(spark, documents), make_benchmark_df(spark, BENCHMARK_ITEMS)
        )
    )
    expected = plainly.find_contamination(
        [text for _, text, _ in documents], BENCHMARK_ITEMS, 10
    )
    assert ["10", "9"] in [item_ids for _, item_ids in expected]
    for row, (mask, item_ids) in zip(rows, expected, strict=True):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(mask),
            sum(mask),
            item_ids,
        )
        assert row["hit_spans"] == plainly.runs(mask)
        assert (row["clean_text"] == row["text"]) == (not any(mask))


def test_removes_contaminated_spans_or_documents(spark):
    documents_df = frame(
        spark,
        [
            (1, "Say TWO words, please.", "a"),
            (2, "Two more words", "a"),
            (3, None, "a"),
        ],
    )
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    cleaned_df = remove_contaminated_spans(documents_df, benchmark_df)
    filtered_df = drop_contaminated(documents_df, benchmark_df)
    assert cleaned_df.columns == filtered_df.columns == documents_df.columns
    assert [row["text"] for row in collect_in_input_order(cleaned_df)] == [
        "Say , please.",
        "Two more words",
        None,
    ]
    assert [row["doc_id"] for row in collect_in_input_order(filtered_df)] == [2, 3]


def test_hits_are_verified_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = decontamination._build_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    empty_hits = Spans(*np.zeros((3, 0), np.int64)).column(2), pa.nulls(
        2, pa.list_(pa.string())
    )
    result = decontamination._scan(
        SimpleNamespace(value=index),
        TextBatch.of(pa.array(["a d c d", "b a"])),
        *empty_hits,
    )
    assert (result["n_hit"].tolist(), result["item_ids"].to_pylist()) == (
        [2, 0],
        [["2"], []],
    )


def test_empty_inputs_produce_no_hits(spark):
    assert mark_contamination(
        frame(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        frame(spark, edge_case_documents()), make_benchmark_df(spark, [])
    ).count() == len(edge_case_documents())
