"""Test the target sizes, sampling rates and copy counts used for source mixing."""

from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pytest

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.llm.mixing import mix_sources, plan_mix
from tests.comparing import group_rows, records
from tests.llm import plainly
from tests.llm.corpora import frame, collect_in_input_order, edge_case_documents


def many_documents() -> list[tuple]:
    sources = ["hot"] * 6 + ["b", "b", "É", "Z", None, "tiny"]
    doc_specs = ((sources[i % 12], 1 + i * 37 % 400) for i in range(1000, 1600))
    filler_docs = [
        (1000 + i, "w " * (2 if source == "tiny" else size), source)
        for i, (source, size) in enumerate(doc_specs)
    ]
    return edge_case_documents() + filler_docs


def assert_balanced(
    plan: list[dict], weights: dict, budget: float, max_copies: int
) -> None:
    rows_by_source = {
        source: rows for (source,), rows in group_rows(plan, "source").items()
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in plainly.compute_mix_targets(
        sizes, weights, budget, max_copies
    ).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, rel=1e-5, abs=0.1
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if row["size"] and 1e-9 < row["rate"] < max_copies
        ]
        assert all(tilt == pytest.approx(tilts[0]) for tilt in tilts)
        assert all(
            math.floor(row["rate"])
            <= row["copies"]
            <= math.ceil(row["rate"])
            <= max_copies
            for row in rows
        )
        sampled_size = sum(row["copies"] * row["size"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 1


def test_sampling_rates_meet_targets_and_determine_copy_counts(spark, session_with):
    documents = many_documents()
    plan = records(plan_mix(frame(spark, documents), (3, 1, 2), budget=1.1))
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, len(plainly.words(text))) for doc_id, text, _ in documents
    )
    assert_balanced(
        plan, dict(zip(["Z", "b", "hot", "tiny", "É", None], cycle((3, 1, 2)))), 1.1, 2
    )
    assert {row["copies"] for row in plan} == {0, 1, 2}

    repartitioned_df = frame(
        session_with((MAX_ROWS_PER_TASK, 5)), documents[::-1]
    ).repartition(7)
    mixed = collect_in_input_order(mix_sources(repartitioned_df, (3, 1, 2), budget=1.1))
    assert Counter(row["doc_id"] for row in mixed) == Counter(
        r["doc_id"] for r in plan for _ in range(r["copies"])
    )


def test_excludes_unweighted_sources_and_allows_budget_above_capacity(spark):
    weights = {"b": 1, None: 5}
    plan = records(
        plan_mix(frame(spark, many_documents()), weights, budget=9, max_copies=3)
    )
    assert_balanced(plan, Counter(weights), 9, 3)


def test_empty_input_produces_empty_plan(spark):
    assert plan_mix(frame(spark, []), (1,)).isEmpty()
