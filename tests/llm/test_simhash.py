"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from forecourt.llm.vantage_trees import find_hamming_edges
from forecourt.operators.components import find_component_roots
from forecourt.scratch import store
from tests.comparing import assert_same_rows
from tests.llm import plainly
from tests.llm.corpora import (
    frame,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)


def test_groups_match_brute_force(spark):
    expected = plainly.find_near_duplicates(edge_case_documents())
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 2
    actual = find_near_duplicate_groups(frame(spark, edge_case_documents())).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )


def test_bit_counts_accumulate_across_blocks(spark):
    texts = [
        generate_text(7, 70_000),
        "echo " * 40_000 + generate_text(8, 39_000),
        *("same " * count for count in (257, 258, 514)),
    ]
    documents = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    actual = (
        find_near_duplicate_groups(frame(spark, documents)).orderBy("doc_id").collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        plainly.simhash(text) for text in texts
    ]


def test_keeps_one_row_with_min_id_per_group(spark):
    documents = edge_case_documents()
    expected_by_doc = dict(zip(documents, plainly.find_near_duplicates(documents)))
    rows = collect_in_input_order(drop_near_duplicates(frame(spark, documents)))
    deduped = [
        expected_by_doc[row["doc_id"], row["text"], row["source"]] for row in rows
    ]
    groups = plainly.group_by_hamming_distance(
        {fingerprint for _, fingerprint, _ in expected_by_doc.values()}, 3
    )
    assert [
        sum(fingerprint in group for _, fingerprint, _ in deduped) for group in groups
    ] == [1] * len(groups)
    assert all(doc_id == component_id for doc_id, _, component_id in deduped)


@pytest.mark.parametrize("distance", [3, 4])
def test_connects_pairs_across_partition_boundaries_and_in_dense_clusters(
    session_with, distance
):
    rng = random.Random(distance)

    def flip_random_bits(point: int, num_flips: int, bit_width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    random_points = [rng.getrandbits(64) for _ in range(1500)]
    nearby_points = [
        flip_random_bits(point, distance + rng.randint(0, 1)) for point in random_points
    ]
    cluster = [
        flip_random_bits(random_points[0], rng.randint(1, 12), bit_width=26)
        for _ in range(1500)
    ]
    points = np.unique(np.array(random_points + nearby_points + cluster, np.uint64))

    df = session_with((MAX_ROWS_PER_TASK, 400)).createDataFrame(
        pa.table({"fingerprint": points.view(np.int64)})
    )
    edges = find_hamming_edges(store(df), distance).toArrow()
    endpoints = (
        np.searchsorted(points, edges[column].to_numpy().view(np.uint64))
        for column in "ab"
    )
    expected_endpoints = np.nonzero(
        np.bitwise_count(points[:, None] ^ points) <= distance
    )
    assert (
        find_component_roots(*endpoints, len(points))
        == find_component_roots(*expected_endpoints, len(points))
    ).all()


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(frame(spark, [])).isEmpty()
