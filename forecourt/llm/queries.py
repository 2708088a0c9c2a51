"""One report query per operator over a corpus directory: one row per document, with large outputs as digests."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from forecourt.llm import corpus
from forecourt.llm.de_bruijn import remove_repeated_words
from forecourt.llm.decontamination import mark_contamination
from forecourt.llm.mixing import plan_mix
from forecourt.llm.personal_data import find_personal_data, fit_span_classifier
from forecourt.llm.personal_kinds import PII_KINDS
from forecourt.llm.quality import fit_quality_model, with_quality_score
from forecourt.llm.simhash import find_near_duplicate_groups
from forecourt.llm.suffix_arrays import remove_repeated_bytes
from forecourt.llm.token_files import with_start_offsets, write_token_files
from forecourt.scratch import new_scratch_path


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash (3-word shingles) and its component's minimum id (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(
        corpus.read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for the removal of all repeated 35-word sequences."""
    deduplicated = remove_repeated_words(
        corpus.read_documents(spark, data_dir).select("doc_id", "text"), k=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for the removal of all repeated 200-byte substrings."""
    deduplicated = remove_repeated_bytes(
        corpus.read_documents(spark, data_dir).select("doc_id", "text"), length=200
    )
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    documents = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    return mark_contamination(
        documents, corpus.read_table(spark, data_dir, "benchmark"), n=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the data mix, with its source's size and target."""
    plan = plan_mix(
        corpus.read_table(spark, data_dir, "documents"), **corpus.MIX_CONFIG
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken"
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return an index of each document's token offsets."""
    return write_and_index_tokens(
        corpus.read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
    )


def write_and_index_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Write token files to ``path`` and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    tokens = write_token_files(
        documents, path, corpus.get_tokenizer_path(), end_id=0
    ).drop("n_tokens")
    checksums = tokens.mapInArrow(
        _compute_checksums,
        "doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint",
    )
    return with_start_offsets(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the rule-based matches, plus all detected spans."""
    documents = corpus.read_table(spark, data_dir, "documents").select("doc_id", "text")
    rule_spans = F.filter("personal_data", lambda span: span["by_rule"])

    def count_rule_spans(name: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == name))
            .cast("bigint")
            .alias(f"n_{name}")
        )

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(documents, fit_span_classifier(documents)).select(
        "doc_id",
        *(count_rule_spans(kind.name) for kind in PII_KINDS if kind.rule),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, using a classifier trained without the 20% holdout set."""
    documents = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    scored = with_quality_score(
        documents,
        fit_quality_model(documents, corpus.read_training_labels(spark, data_dir)),
    )
    predicted = (
        (col("score") >= corpus.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", corpus.held_out().alias("held_out"), "score", predicted
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(token_ids[start:stop])
            for start, stop in pairwise(batch["ids"].offsets.to_pylist())
        ]
        with_counts = batch.drop_columns(["ids"]).append_column(
            "n_tokens", batch["ids"].value_lengths().cast(pa.int64())
        )
        yield with_counts.append_column("ids_crc32", pa.array(checksums, pa.int64()))
