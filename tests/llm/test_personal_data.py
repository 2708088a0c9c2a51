"""Test rule-based and classifier-based PII detection. All names, numbers and credentials are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    redact_spans,
)
from forecourt.llm.weak_supervision import fit_classifier
from tests.llm import plainly
from tests.llm.corpora import frame, collect_in_input_order, edge_case_documents

REDACTIONS = {
    "🙂 write to ann.b@mail.example.com, é 10.0.0.256 or 10.0.0.25": "🙂 write to [EMAIL], é 10.0.0.256 or [IP]",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112": "card [CARD] not 4111 1111 1111 1112",
    "call +1 (202) 555-0100 or call (202) 555-0199.": "call [PHONE] or call [TELEPHONE].",
    "4111111111111111@example.org!": "[EMAIL]!",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "Dear Maria Quillfeather, ssn 123-45-6789": "Dear [NAME], ssn [SSN]",
    "ship to 12 Nowhere Street, iban DE00 1234 5678 9012 3456 78": "ship to [ADDRESS], iban [IBAN]",
    "the General Public License, version 3": "the General Public License, version 3",
    "Echo Echo Echo and order 123-456-7890": "Echo Echo Echo and order 123-456-7890",
    "": "",
    None: None,
}


def make_documents_df(spark, texts):
    return frame(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(make_documents_df(spark, list(REDACTIONS) * 5))


def test_rule_based_spans_match_reference_patterns(spark, classifier):
    rng = random.Random(2)
    fragments = [
        *"..  --++@@()a5é🙂\n",
        "255",
        "0001",
        "1.2.3.4",
        "x@y.z",
        "+1 202",
        "555 0100",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    documents = edge_case_documents() + [
        (None, text, None) for text in [*texts, "1" * 4000 + " 1.2.3.4 " * 3000]
    ]
    df = frame(spark, documents).withColumn("personal_data", lit(0))
    for row, (_, text, _) in zip(
        collect_in_input_order(find_personal_data(df, classifier)),
        documents,
        strict=True,
    ):
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["personal_data"]
            if span["by_rule"]
        ]
        assert rule_spans == plainly.find_rule_based_pii_spans(text)


def test_redaction_includes_classifier_spans_and_handles_long_inputs(spark, classifier):
    long_texts = ["a" * 200_000 + " @", "7 " * 100_000, "+1" + "-" * 200_000]
    expected = (
        REDACTIONS
        | {text: text for text in long_texts}
        | {"a@b" + ".c" * 100_000: "[EMAIL]"}
    )
    pii_df = find_personal_data(make_documents_df(spark, expected), classifier)
    rows = collect_in_input_order(
        pii_df.withColumn("text", redact_spans(col("text"), col("personal_data")))
    )
    assert [row["text"] for row in rows] == list(expected.values())


def test_estimates_labeling_function_accuracies_without_labels(spark):
    rng = np.random.default_rng(3)
    accuracies = [0.95, 0.8, 0.65, 0.6]
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
        * (rng.random((20_000, 4)) < 0.8)
    )
    informative_feature = rng.random(20_000) < np.where(true_labels > 0, 0.9, 0.1)
    evidence = np.column_stack([votes, informative_feature]).tolist()
    candidates_df = spark.createDataFrame(
        pa.table({"evidence": evidence, "real": true_labels > 0})
    ).withColumn("kind", lit(0))

    model = fit_classifier(candidates_df, 1, list("abcd"), 1)
    assert list(model.accuracies.values()) == pytest.approx(accuracies, abs=0.03)
    num_correct = candidates_df.where(
        (model.probability(col("kind"), col("evidence")) > 0.5) == col("real")
    ).count()
    assert num_correct > ((votes.sum(axis=1) > 0) == (true_labels > 0)).sum() + 500


def test_classifier_fit_on_empty_corpus_runs_without_python_udfs(spark):
    model = fit_span_classifier(frame(spark, []))
    pii_df = find_personal_data(
        spark.range(1).selectExpr("concat('a@b.c', id) AS text"), model
    )
    assert [span.kind for span in pii_df.first().personal_data] == ["email"]
    assert not any(
        keyword in pii_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
