"""Corpus pipeline from raw documents to token files: quality filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and benchmark.
Every stage except the last preserves its input columns, regardless of their names. Null, empty and duplicate rows
are handled as documented by the stage's operator, and an empty input produces an empty output.

    spark-submit corpus_pipeline.py --input corpus/ --output tokens/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.files import TempDirManager, require_path_absent
from forecourt.llm import corpus
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.frames import checkpoint
from forecourt.llm.mixing import mix_sources
from forecourt.llm.quality import fit_quality_model, filter_by_quality_score
from forecourt.llm.queries import write_and_index_tokens
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.scratch import new_scratch_path, short_lived_tables
from forecourt.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-scoring documents."""
    model = fit_quality_model(docs, corpus.read_training_labels(spark, sf_dir))
    return filter_by_quality_score(docs, model, corpus.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, corpus.read_table(spark, sf_dir, "benchmark"), n=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Copies are extra rows with the same id."""
    return mix_sources(docs, **corpus.MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write each row's token ids as ORC and return their index. Uses a temporary path if ``path`` is not given."""
    return write_and_index_tokens(docs, path or new_scratch_path(spark, "tokens"))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to shared scratch storage between stages.

    After each checkpoint, the stage's intermediate tables and the previous checkpoint are deleted, so scratch
    storage never holds more than two versions of the corpus.
    """
    if token_path:
        require_path_absent(spark, token_path)
    docs = corpus.read_table(spark, sf_dir, "documents")
    checkpoint_root = new_scratch_path(spark, "stages")
    checkpoint_dirs = TempDirManager(spark, checkpoint_root)
    for name, stage in STAGES[:-1]:
        stage_dir = checkpoint_dirs.new_name(name)
        with short_lived_tables(spark):
            docs = checkpoint(
                stage(spark, docs, sf_dir), f"{checkpoint_root}/{stage_dir}"
            ).frame
        checkpoint_dirs.keep_only({stage_dir})
    return write_tokens(spark, docs, sf_dir, token_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for training and write it as token files."
    )
    parser.add_argument(
        "--input", required=True, help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    arguments = parser.parse_args()
    index = run(build_session("corpus pipeline"), arguments.input, arguments.output)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
