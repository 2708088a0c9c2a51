"""Test the attention network's gradients and the quality classifier's predictions. The junk text is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from forecourt.llm.attention import GatedAttention
from forecourt.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    with_quality_score,
)
from tests.llm.corpora import (
    frame,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text_with_junk_passage(seed: int, junk_index: int) -> str:
    """Generate six passages and corrupt the one at ``junk_index``. An index of 6 or more leaves the text clean."""
    words = generate_text(seed, 6 * 64).split()
    return " ".join(
        f"{word.upper()}$$$" if i // 64 == junk_index else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    documents = [
        (1000 + i, make_text_with_junk_passage(i, i % 12), None) for i in range(300)
    ]
    labels = [(1000 + i, int(i % 12 >= 6)) for i in range(300)]
    edge_case_labels = [
        labels[0],
        (None, 1),
        (1001, None),
        (5000, 0),
        (9, 1),
        (10, 0),
        (10, 1),
        (41, 1),
        (43, 1),
    ]
    labels_df = spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    return fit_quality_model(
        frame(spark, documents + edge_case_documents()), labels_df, sample_documents=280
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    initial_weights = GatedAttention.fit(features[:0], sizes[:0], labels[:0]).weights
    network = GatedAttention(
        0,
        1,
        {
            name: rng.normal(0, 0.4, value.shape)
            for name, value in initial_weights.items()
        },
    )

    def compute_loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.forward(features, sizes).scores)
        ).mean()

    for name in initial_weights:
        gradient = network.gradients(features, sizes, labels)[name]
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_identifies_junk_passage_in_unseen_documents(spark, model):
    unseen_df = frame(
        spark, [(i, make_text_with_junk_passage(9000 + i, i), None) for i in range(12)]
    )
    rows = collect_in_input_order(with_quality_score(unseen_df, model))
    assert [int(np.argmax(row["attention"])) for row in rows[:6]] == list(range(6))
    assert [
        row["doc_id"]
        for row in collect_in_input_order(filter_by_quality_score(unseen_df, model))
    ] == list(range(6, 12))


def test_scores_depend_only_on_text_and_match_after_model_reload(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path / "model.json"))
    same_text_docs = [
        (7, text, "other") for _, text, _ in reversed(edge_case_documents())
    ]
    rows = collect_in_input_order(
        with_quality_score(frame(spark, edge_case_documents()), model)
    )
    rows += collect_in_input_order(
        with_quality_score(
            frame(spark, same_text_docs),
            QualityModel.load(spark, str(tmp_path / "model.json")),
        )
    )
    assert len(rows) == 2 * len(same_text_docs) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert len({(row["text"] or "", row["score"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )


def test_scores_default_to_one_half_without_training_data(spark):
    untrained_model = fit_quality_model(
        frame(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert {
        row["score"]
        for row in collect_in_input_order(
            with_quality_score(frame(spark, edge_case_documents()), untrained_model)
        )
    } == {0.5}
    assert with_quality_score(frame(spark, []), untrained_model).isEmpty()
