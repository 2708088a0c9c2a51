"""Removal of repeated words and bytes against counting every window."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.llm.de_bruijn import remove_repeated_words
from forecourt.llm.deep_shallow import sort_suffixes
from forecourt.llm.suffix_arrays import remove_repeated_bytes
from forecourt.llm.suspects import WindowConfig
from forecourt.llm.texts import TextBatch
from tests.llm import plainly
from tests.llm.corpora import frame, collect_in_input_order, edge_case_documents

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 6, b"a" * 20]), max_size=30
).map(b"".join)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@hypothesis_settings
@given(repetitive_bytes, st.integers(1, 40), st.integers(0, 30))
def test_deep_shallow_sort_matches_builtin_sort(data, length, split_index):
    data += b"ab" * length
    positions = list(range(len(data) - length + 1))
    buckets = [
        bucket
        for bucket in (positions[:split_index], positions[split_index:])
        if bucket
    ]
    sizes = np.array([len(bucket) for bucket in buckets])
    suffix_array, is_tied = sort_suffixes(
        TextBatch.of(pa.array([data])), np.array(positions), sizes, length
    )

    prefixes = [sorted(data[i : i + length] for i in bucket) for bucket in buckets]
    assert sorted(suffix_array) == positions
    assert [data[i : i + length] for i in suffix_array] == [
        prefix for bucket in prefixes for prefix in bucket
    ]
    assert is_tied.tolist() == [
        bucket.count(prefix) > 1 for bucket in prefixes for prefix in bucket
    ]


@hypothesis_settings
@given(
    st.lists(repetitive_bytes, min_size=1, max_size=4),
    st.integers(1, 30),
    st.integers(0, 20),
)
def test_repeated_windows_never_have_unique_minimizers(
    texts, anchor_length, extra_length
):
    length = anchor_length + extra_length
    result = WindowConfig(length, anchor_length).stretches(
        TextBatch.of(pa.array(texts))
    )
    windows = {
        (row, i): text[i : i + length]
        for row, text in enumerate(texts)
        for i in range(len(text) - length + 1)
    }
    window_counts = Counter(windows.values())
    minimizer_counts = Counter(
        [*result.minimizers, *result.minimizers[result.periodic]]
    )

    spans = zip(
        result.spans.rows, result.spans.starts, result.spans.stops, result.minimizers
    )
    window_minimizers = [
        ((row, i), minimizer)
        for row, start, stop, minimizer in spans
        for i in range(start, stop)
    ]
    assert [position for position, _ in window_minimizers] == list(windows)
    assert len(
        {(windows[position], minimizer) for position, minimizer in window_minimizers}
    ) == len(window_counts)
    assert all(
        minimizer_counts[minimizer] > 1
        for position, minimizer in window_minimizers
        if window_counts[windows[position]] > 1
    )


@pytest.mark.parametrize(
    ("k", "hash_bits"), [(35, 64), (3, 6)], ids=["wide hashes", "colliding hashes"]
)
def test_repeated_words_match_brute_force(spark, k, hash_bits):
    documents = edge_case_documents()
    rows = collect_in_input_order(
        remove_repeated_words(
            frame(spark, documents).withColumn("n_words", lit("x")), k, hash_bits
        )
    )
    sequences = [plainly.words(text) for _, text, _ in documents]
    for row, words, mask in zip(
        rows, sequences, plainly.mark_repeated_windows(sequences, k), strict=True
    ):
        assert (row["n_words"], row["n_removed"], row["removed"]) == (
            len(words),
            sum(mask),
            plainly.runs(mask),
        )
        assert row["kept_text"] == " ".join(
            word for word, is_repeated in zip(words, mask) if not is_repeated
        )


@pytest.mark.parametrize(
    ("length", "task_rows"),
    [(200, 250_000), (24, 30)],
    ids=["whole buckets", "split buckets"],
)
def test_repeated_bytes_match_brute_force(session_with, length, task_rows):
    documents = edge_case_documents()
    df = frame(session_with((MAX_ROWS_PER_TASK, task_rows)), documents).withColumn(
        "removed", lit("x")
    )
    rows = collect_in_input_order(remove_repeated_bytes(df, length))
    sequences = [(text or "").encode() for _, text, _ in documents]
    for row, data, mask in zip(
        rows, sequences, plainly.mark_repeated_windows(sequences, length), strict=True
    ):
        assert (row["n_bytes"], row["n_removed"], row["removed"]) == (
            len(data),
            sum(mask),
            plainly.runs(mask),
        )
        assert row["kept_bytes"] == bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_produces_empty_output(spark, remove):
    assert remove(frame(spark, [])).isEmpty()
