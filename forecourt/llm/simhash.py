"""Near-duplicate document detection with SimHash (Charikar, 2002).

Documents are aggregated by fingerprint before the neighbour search, so exact duplicates add no search cost.
Vantage-point trees find the edges between fingerprints, and each connected component is a near-duplicate group.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, xxhash64

from forecourt.llm.arrays import run_start_mask, explode_indices
from forecourt.llm.frames import (
    ROW_KEY,
    checkpoint,
    derive_columns,
    replicate_rows,
    row_key,
    salted_join,
)
from forecourt.llm.texts import TextBatch, join_with_spaces
from forecourt.llm.vantage_trees import find_hamming_edges
from forecourt.operators.components import connected_components

_SEED = 42

# Hashing takes a few hundred bytes per shingle, so long texts are processed in batches to limit memory use.
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Text is split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half of the shingles, duplicates included; a tie leaves it unset. A text with fewer than
    ``shingle_words`` words is one shingle. Texts that are null or have no words get the fingerprint zero.
    A group is a connected component whose edges have a Hamming distance of at most ``max_distance``. Duplicate
    rows are preserved, a group with only null ids has a null ``component_id``, and other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clustered = _cluster_fingerprints(fingerprints, max_distance)
    groups = clustered.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id"), count("*").alias("count")
    )
    with_component_ids = salted_join(
        clustered, groups, "group", xxhash64("fingerprint")
    )
    component_lookup = with_component_ids.select(
        "fingerprint", "component_id", col("documents").alias("count")
    )
    members = salted_join(
        fingerprints, component_lookup, "fingerprint", col(ROW_KEY[0])
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group as defined by ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    clustered = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    representatives = (
        clustered.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    )
    return replicate_rows(
        documents,
        representatives.select(*ROW_KEY, lit(1).alias("copies")),
        ["doc_id", "text"],
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    fingerprint = derive_columns(
        partial(_compute_simhash, shingle_words), "fingerprint bigint", "text"
    )
    keyed = documents.select("doc_id", "text", *row_key("doc_id", "text"))
    return checkpoint(keyed.select("doc_id", *ROW_KEY, fingerprint)).frame


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``documents`` count, ``first`` document and ``group``."""
    if not 0 <= max_distance <= 64:
        raise ValueError("The distance must be between 0 and 64 bits")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("documents"), F.min(sort_key).alias("first")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "group")
    clustered = distinct_fingerprints.frame.join(
        components.hint("merge"), "fingerprint", "left"
    )
    return checkpoint(
        clustered.withColumn("group", coalesce("group", "fingerprint"))
    ).frame


def _compute_simhash(shingle_words: int, texts: TextBatch) -> dict:
    words = texts.lowered().words()
    word_counts = np.diff(words.offsets)
    shingle_lengths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_lengths + 1, 0)
    rows, positions = explode_indices(shingle_counts)

    tokens = words.spellings()
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(rows), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        batch_rows = rows[batch]
        hashes = _hash_shingles(
            tokens,
            words.offsets[batch_rows] + positions[batch],
            shingle_lengths[batch_rows],
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        run_starts = np.flatnonzero(run_start_mask(batch_rows))
        bit_counts[batch_rows[run_starts]] += np.add.reduceat(
            bits, run_starts, dtype=np.int32
        )
    return {
        "fingerprint": np.packbits(bit_counts > shingle_counts[:, None] // 2).view(
            np.int64
        )
    }


def _hash_shingles(
    tokens: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    shingle_indices, positions = explode_indices(lengths)
    shingles = join_with_spaces(
        tokens.take(starts[shingle_indices] + positions), lengths
    ).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(shingles)
    )
