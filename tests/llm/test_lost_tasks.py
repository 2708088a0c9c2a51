"""Test corpus operators when every task that reads the documents fails after processing them and is retried."""

from __future__ import annotations

from forecourt.llm import corpus
from forecourt.llm.de_bruijn import remove_repeated_words
from forecourt.llm.mixing import plan_mix
from forecourt.llm.simhash import find_near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm import plainly
from tests.llm.corpora import frame, edge_case_documents
from tests.test_lost_tasks import inject_task_failure


def make_flaky_documents_df(spark):
    return inject_task_failure(
        frame(spark, edge_case_documents()).select("doc_id", "text", "source")
    )


def test_retries_do_not_change_near_duplicate_groups(spark):
    groups_df = find_near_duplicate_groups(make_flaky_documents_df(spark)).select(
        "doc_id", "component_id"
    )
    expected = plainly.find_near_duplicates(
        [(doc_id, text) for doc_id, text, _ in edge_case_documents()]
    )
    assert_same_rows(
        groups_df, [(doc_id, component_id) for doc_id, _, component_id in expected]
    )


def test_retries_do_not_double_count_windows(spark):
    documents = edge_case_documents()
    masks = plainly.mark_repeated_windows(
        [plainly.words(text) for _, text, _ in documents], 35
    )
    result_df = remove_repeated_words(make_flaky_documents_df(spark), 35).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(
        result_df, [(row[0], sum(mask)) for row, mask in zip(documents, masks)]
    )


def test_retries_do_not_change_mix_plan(spark):
    baseline_df = frame(spark, edge_case_documents())
    assert_same_rows(
        plan_mix(make_flaky_documents_df(spark), **corpus.MIX_CONFIG),
        plan_mix(baseline_df, **corpus.MIX_CONFIG),
    )
