"""Corpus table readers and this project's corpus preprocessing settings.

A corpus directory contains ``documents`` (doc_id, text, source and any other columns), ``labels`` (doc_id, quality)
and ``benchmark`` (item_id, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from forecourt.sources.tables import table_path, ensure_min_parallelism

QUALITY_THRESHOLD = 0.3
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set used to evaluate the quality classifier."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json."
        )
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")
