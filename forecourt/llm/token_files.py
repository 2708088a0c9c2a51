"""Read and write token ids as ORC files.

Each stripe stores its token ids contiguously in one run-length encoded integer stream, and the document lengths in
another. Files and rows are sorted by ``doc_id``, which has row indexes and Bloom filters. Scans split by stripe, and
a filter on ``doc_id`` prunes stripes and row groups using only their metadata.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from forecourt.files import require_path_absent
from forecourt.llm.frames import checkpoint, map_texts, pack_row
from forecourt.llm.texts import TextBatch, to_list_array
from forecourt.llm.tokenizing import Encoder
from forecourt.operators.ordered import OrderedGroups

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"

# Larger batches have a lower proportion of distinct words, so they need fewer lookups overall.
_ENCODE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control read parallelism and pruning granularity."""

    stripe_bytes: int = 32 << 20
    index_rows: int = 1_000
    bloom_error: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            # Format version 0.12 enables the more compact RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.index_rows, 1_000),
            "orc.create.index": True,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the ids to the new directory ``path``, and return a scan of it.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` format; its content is broadcast to the executors.
    A null or empty text encodes to just ``end_id``. All rows are written, including duplicates: null ``doc_id``
    values sort last, and ties are broken by a hash of the text. Other columns are ignored. Empty input produces a
    directory with no rows.
    """
    spark = documents_df.sparkSession
    require_path_absent(spark, path)
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_df = (
        documents_df.select("text", "doc_id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded_df = map_texts(
        sorted_df,
        partial(_encode, tokenizer, end_id),
        _ENCODED_SCHEMA,
        _ENCODE_BATCH_BYTES,
    )
    encoded_df.withColumn("place", monotonically_increasing_id()).write.options(
        **layout.options()
    ).orc(path)
    tokenizer.destroy()
    return read_token_files(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``n_tokens``, ``ids`` and ``place``, which increases monotonically in write order."""
    return spark.read.schema(f"{_ENCODED_SCHEMA}, place bigint").orc(path)


def with_start_offsets(df: DataFrame) -> DataFrame:
    """Replace ``place`` with ``start``, the token count of all earlier rows. Drop ``ids`` first to avoid shuffling it."""
    packed_df = checkpoint(
        df.select(pack_row(df, ["place", "start"]), "place", lit(0).alias("all"))
    ).frame
    running_totals = OrderedGroups.of(packed_df, ["all"], ["place"]).with_total(
        col("row.n_tokens"), "total", "start"
    )
    return running_totals.rows().select("row.*", "start")


def _encode(
    tokenizer: Broadcast, end_id: int, texts: TextBatch, doc_ids: pa.Array
) -> dict:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    ids, offsets = worker_state["encoder"].encode(texts)
    counts = np.diff(offsets) + 1
    return {
        "doc_id": doc_ids,
        "n_tokens": counts,
        "ids": to_list_array(np.insert(ids, offsets[1:], end_id), counts),
    }
