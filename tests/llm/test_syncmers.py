"""Test closed syncmers against their definition, and similarity scores for edited texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.syncmers import (
    SyncmerConfig,
    build_anchor_table,
    compare_versions,
    with_fingerprint,
    with_similarity,
)
from forecourt.llm.texts import TextBatch
from tests.comparing import records
from tests.llm.corpora import (
    frame,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)


def test_anchors_are_kmers_with_min_smer_at_either_end(spark):
    k = 12
    s = 3
    texts = [
        generate_text(1, 80),
        "ab" * 20,
        generate_text(2, 40) + generate_text(1, 80),
    ]
    actual = records(
        build_anchor_table(
            frame(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)]),
            SyncmerConfig(k, s),
        )
    )

    expected = {}
    for doc_id, data in enumerate(text.encode() for text in texts):
        smer_hashes = [
            TextBatch.of(pa.array([data[i : i + s]])).window_hashes(s)[0]
            for i in range(len(data) - s + 1)
        ]
        for i in range(len(data) - k + 1):
            if min(smer_hashes[i : i + k - s + 1]) in (
                smer_hashes[i],
                smer_hashes[i + k - s],
            ):
                expected[doc_id, i] = data[i : i + k]
    assert sorted((row["doc_id"], row["position"]) for row in actual) == sorted(
        expected
    )
    kmer_anchor_pairs = {
        (expected[row["doc_id"], row["position"]], row["anchor"]) for row in actual
    }
    assert (
        len(kmer_anchor_pairs)
        == len(set(expected.values()))
        == len({row["anchor"] for row in actual})
    )


def test_fingerprints_match_iff_texts_match(spark):
    rows = collect_in_input_order(
        with_fingerprint(
            frame(spark, edge_case_documents()).withColumn("Fingerprint", lit(1))
        )
    )
    assert [
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ] == edge_case_documents()
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_similarity_measures_text_overlap_regardless_of_position(spark):
    first, second, third = (generate_text(seed, 400) for seed in range(3))
    cases = [
        (first, first, 1),
        (None, "", 1),
        ("short", "short", 1),
        ("short", "other", 0),
        (first, second, 0),
        (first, None, 0),
        (first + second, first + third, 0.5),
        (first + second, third + first, 0.5),
        (first + second, second + first, 1),
        ("ha" * 4000, "ha" * 2000, 2 / 3),
    ]
    pairs_df = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(cases)], "n int, text string, b string"
    )
    similarity_df = with_similarity(
        compare_versions(pairs_df, b=col("b")), "fingerprint", "b_fingerprint"
    )
    for row in records(similarity_df):
        assert (
            row["near_b"]
            == row["likeness"]
            == pytest.approx(cases[row["n"]][2], abs=0.06)
        )


def test_null_fingerprint_has_zero_similarity(spark):
    pairs_df = spark.createDataFrame(
        [(None, None), ("AAAAAAAA", None)], "a string, b string"
    )
    assert [
        row["likeness"] for row in records(with_similarity(pairs_df, "a", "b"))
    ] == [0, 0]


def test_empty_input_produces_no_fingerprints(spark):
    assert with_fingerprint(frame(spark, [])).isEmpty()
