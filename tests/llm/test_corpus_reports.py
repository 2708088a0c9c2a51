"""End-to-end tests of the reports and the pipeline on full corpus directories."""

from __future__ import annotations

import hashlib
import statistics
import zlib
from collections import Counter
from itertools import accumulate, compress
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm import corpus, queries
from forecourt.scratch import materialize, get_shared_root
from forecourt.sources.tables import table_path
from tests.comparing import assert_same_rows, records
from tests.llm import plainly
from tests.llm.corpora import frame, edge_case_documents, read_table_rows


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def load_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def load_benchmark_items(data_dir: str) -> list[tuple]:
    return [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]


def test_simhash_report(spark, sample_dir):
    groups = plainly.find_near_duplicates(list(load_document_texts(sample_dir).items()))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_repeated_words_report(spark, sample_dir):
    words_by_id = {
        doc_id: plainly.words(text)
        for doc_id, text in load_document_texts(sample_dir).items()
    }
    expected = [
        (
            doc_id,
            len(words),
            sum(mask),
            sha256(" ".join(compress(words, np.logical_not(mask)))),
        )
        for (doc_id, words), mask in zip(
            words_by_id.items(),
            plainly.mark_repeated_windows(list(words_by_id.values()), 35),
        )
    ]
    assert_same_rows(queries.repeated_words(spark, sample_dir), expected)


def test_repeated_bytes_report(spark, sample_dir):
    bytes_by_id = {
        doc_id: text.encode()
        for doc_id, text in load_document_texts(sample_dir).items()
    }
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            len(plainly.runs(mask)),
            sha256(bytes(compress(data, np.logical_not(mask)))),
        )
        for (doc_id, data), mask in zip(
            bytes_by_id.items(),
            plainly.mark_repeated_windows(list(bytes_by_id.values()), 200),
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_benchmark_report(spark, training_dir):
    texts = load_document_texts(training_dir)
    hits = plainly.find_contamination(
        list(texts.values()), load_benchmark_items(training_dir), 10
    )
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(item_ids),
            sha256(",".join(item_ids)),
            any(mask),
        )
        for doc_id, (mask, item_ids) in zip(texts, hits)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, training_dir), expected)


def test_token_report(spark, sample_dir):
    texts = dict(sorted(load_document_texts(sample_dir).items()))
    tokenizer = Tokenizer.from_file(corpus.get_tokenizer_path())
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_same_rows(queries.token_index(spark, sample_dir), list(expected))


def test_personal_data_report(spark, training_dir):
    texts = load_document_texts(training_dir)
    rows = records(queries.personal_data_spans(spark, training_dir))
    classifier_span_counts = Counter()
    for row in rows:
        rule_spans = plainly.find_rule_based_pii_spans(texts[row["doc_id"]])
        formatted_rule_spans = [":".join(map(str, span)) for span in rule_spans]
        assert row["base_sha256"] == sha256(",".join(formatted_rule_spans))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in rule_spans].count(kind)
            for kind in ("email", "ip", "card")
        )
        spans = row["spans"].split(",") if row["spans"] else []
        assert [
            span for span in spans if span in formatted_rule_spans
        ] == formatted_rule_spans
        classifier_span_counts.update(
            span.partition(":")[0] for span in spans if span not in formatted_rule_spans
        )
    assert len(rows) == len(texts)
    assert classifier_span_counts == {
        "secret": sum(text.lower().count('token = "') for text in texts.values())
    }


def test_quality_is_predicted_for_held_out_documents(spark, training_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(training_dir, "labels")
    }
    rows = records(queries.quality_scores(spark, training_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        load_document_texts(training_dir)
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    held_out_pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    accuracy = statistics.fmean(
        predicted == label for predicted, label in held_out_pairs
    )
    assert accuracy >= max(
        0.93, statistics.fmean(label for _, label in held_out_pairs) + 0.05
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_docs = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    contaminated_doc = (
        900,
        f"{sample_docs[1][1][:200]} {load_benchmark_items(sample_dir)[0][1]}",
        "b",
    )
    edge_case_docs = [
        (doc_id and doc_id + 1000, text, source)
        for doc_id, text, source in edge_case_documents()[1:]
    ]
    stage_dfs = [frame(spark, [*sample_docs, contaminated_doc, *edge_case_docs])]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, clean, mixed = (
        df.select("doc_id", "text").collect() for df in stage_dfs[:-1]
    )

    assert Counter(filtered) < Counter(raw) and len(filtered) > 0.7 * len(raw)
    assert (
        len(deduped)
        == len(
            plainly.group_by_hamming_distance(
                {plainly.simhash(row.text) for row in filtered}, 3
            )
        )
        < len(filtered)
    )
    hits = plainly.find_contamination(
        [row.text for row in deduped], load_benchmark_items(sample_dir), 10
    )
    assert Counter(clean) == Counter(
        row for row, (mask, _) in zip(deduped, hits) if not any(mask)
    )
    assert (
        len(clean) < len(deduped)
        and set(mixed) <= set(clean)
        and max(Counter(mixed).values()) == 2
    )
    assert Counter(row.doc_id for row in stage_dfs[-1].collect()) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_retains_only_final_materialized_corpus(spark, sample_dir):
    shared_root = Path(get_shared_root(spark))
    existing_files = set(shared_root.rglob("*.parquet"))
    index_df = corpus_pipeline.run(spark, sample_dir)
    (corpus_dir,) = {
        path.parent
        for path in set(shared_root.rglob("*.parquet")) - existing_files
        if "text" in pq.read_schema(path).names
    }
    doc_id_counts = Counter(pq.read_table(corpus_dir)["doc_id"].to_pylist())
    assert (
        Counter(row.doc_id for row in index_df.collect()) == doc_id_counts
        and max(doc_id_counts.values()) == 2
    )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(table_path(sample_dir, name)).empty_table(),
            table_path(str(tmp_path), name),
        )
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).isEmpty()
