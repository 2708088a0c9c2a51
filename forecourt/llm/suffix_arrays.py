"""Removal of repeated byte strings with a partitioned suffix array.

Suffixes are dealt into buckets by the minimizer of their first ``length`` bytes, so those that agree that far meet
in one bucket. Neighbouring suffixes travel together, as one piece of text. Each bucket is sorted by the deep-shallow
method, and ties in its suffix array are the repeats. Hashes only route; equality is always decided on the bytes.

Equal pieces are counted into one before they move, which takes care of copies. A bucket that is still too large,
because one line is common in many surroundings, is dealt anew by longer minimizers and at last by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.llm.arrays import run_start_mask, explode_indices, lengths_to_offsets
from forecourt.llm.deep_shallow import sort_suffixes
from forecourt.llm.frames import (
    ROW_KEY,
    checkpoint,
    map_texts,
    with_derived_from_findings,
)
from forecourt.llm.suspects import WindowConfig, find_repeat_candidates
from forecourt.llm.texts import SPANS_TYPE, Spans, TextBatch, count_windows
from forecourt.operators.joins import lookup_join

# A chunk (``piece``) holds consecutive suffixes starting at byte ``start`` of document ``number``. If it has
# multiple copies, all its windows are duplicates and its location is no longer needed.
_CHUNK_SCHEMA = "bucket bigint, piece binary, copies bigint, number bigint, start int"
_SORT_BATCH_SIZE = 1024

_REMOVAL_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the input.

    All occurrences are removed, including overlapping ones and those in duplicate rows; matches never cross
    document boundaries. Adds ``n_bytes``, ``n_removed``, the maximal ``removed`` spans, and ``kept_bytes``, which
    is binary because a span may end inside a character; columns of the same name are replaced. Null text is
    treated as empty, and a text shorter than ``length`` is unchanged. Ids may be null or duplicated.
    """
    if length < 1:
        raise ValueError("The length must be positive")
    anchor_lengths = sorted({length // 3 + 1, length - length // 8, length})
    levels = [WindowConfig(length, anchor_length) for anchor_length in anchor_lengths]
    candidates = find_repeat_candidates(documents, levels[0])

    buckets = (
        _build_bounded_buckets(candidates, levels)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    unique_spans = buckets.mapInArrow(
        partial(_find_unique_windows, length), "number bigint, start int, stop int"
    )
    unique_spans_by_doc = unique_spans.groupBy("number").agg(
        collect_list(struct("start", "stop")).alias("cleared")
    )
    findings = candidates.join(
        unique_spans_by_doc.hint("merge"), "number", "left"
    ).select(*ROW_KEY, "suspect", "cleared")
    # Rows with the same key are exact duplicates, so they have no unique windows and their findings are identical.
    return with_derived_from_findings(
        documents,
        checkpoint(findings.distinct()).frame,
        partial(_remove_repeated_bytes, length),
        _REMOVAL_SCHEMA,
    )


def _build_bounded_buckets(
    candidates: DataFrame, levels: list[WindowConfig]
) -> DataFrame:
    """Return the distinct chunks containing the candidate windows, in buckets small enough to sort in one task.

    A bucket at the last level holds a single distinct window, in chunks of at most ``length`` different sizes.
    """
    max_suffixes = MAX_ROWS_PER_TASK.of(candidates.sparkSession)
    pending = candidates.selectExpr(
        "text", "suspect", "1L AS copies", "number", "0 AS start"
    )
    bounded_dfs = []
    for windows in levels:
        chunks = checkpoint(
            map_texts(pending, partial(_extract_chunks, windows), _CHUNK_SCHEMA)
            .groupBy("bucket", "piece")
            .agg(
                F.sum("copies").alias("copies"),
                F.min("number").alias("number"),
                F.min("start").alias("start"),
            )
        ).frame
        if windows == levels[-1]:
            break
        bucket_sizes = chunks.groupBy("bucket").agg(
            F.sum(F.length("piece") - windows.length + 1).alias("suffixes")
        )
        skewed_buckets = checkpoint(
            bucket_sizes.where(col("suffixes") > max_suffixes).select("bucket")
        )
        if not skewed_buckets.rows:
            break
        bounded_dfs.append(lookup_join(chunks, skewed_buckets, ["bucket"], "anti"))
        pending = lookup_join(chunks, skewed_buckets, ["bucket"], "semi").selectExpr(
            "piece",
            "array(struct(0 AS start, length(piece) AS stop)) AS suspect",
            "copies",
            "number",
            "start",
        )
    return reduce(DataFrame.unionByName, bounded_dfs, chunks)


def _extract_chunks(
    windows: WindowConfig,
    texts: TextBatch,
    suspect: pa.Array,
    copies: pa.Array,
    numbers: pa.Array,
    starts: pa.Array,
) -> dict:
    runs = windows.stretches(texts)
    run_offsets = texts.offsets[runs.spans.rows] + runs.spans.starts
    is_candidate = (
        Spans.of(suspect)
        .clipped(np.diff(texts.offsets))
        .mask(texts.offsets)[run_offsets]
    )
    rows = runs.spans.rows[is_candidate]
    sizes = (runs.spans.stops - runs.spans.starts)[is_candidate] + windows.length - 1
    data = texts.data.tobytes()
    return {
        "bucket": runs.minimizers[is_candidate],
        "piece": [
            data[offset : offset + size]
            for offset, size in zip(run_offsets[is_candidate].tolist(), sizes.tolist())
        ],
        "copies": copies.take(rows),
        "number": numbers.take(rows),
        "start": starts.to_numpy()[rows] + runs.spans.starts[is_candidate],
    }


def _find_unique_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of candidate windows that occur only once (false positives)."""
    for chunks in _rebatch_by_bucket(batches):
        buckets = chunks["bucket"].to_numpy()
        is_single_copy = chunks["copies"].to_numpy() == 1
        if not is_single_copy.any():
            continue
        needs_sort = np.isin(buckets, buckets[is_single_copy])
        chunks = chunks.filter(needs_sort)
        buckets = buckets[needs_sort]
        is_single_copy = is_single_copy[needs_sort]

        texts = TextBatch.of(chunks["piece"])
        window_counts = count_windows(texts.offsets, length)
        rows, window_indices = explode_indices(window_counts)
        positions = texts.offsets[rows] + window_indices
        bucket_sizes = np.add.reduceat(
            window_counts, np.flatnonzero(run_start_mask(buckets))
        )
        suffix_array, is_tied = sort_suffixes(texts, positions, bucket_sizes, length)

        is_repeated = np.zeros(len(texts.data), bool)
        is_repeated[suffix_array] = is_tied
        is_unique = is_single_copy[rows] & ~is_repeated[positions]
        runs = Spans(
            rows[is_unique], window_indices[is_unique], window_indices[is_unique] + 1
        ).merged()
        chunk_starts = chunks["start"].to_numpy()[runs.rows]
        start, stop = (
            (bound + chunk_starts).astype(np.int32)
            for bound in (runs.starts, runs.stops)
        )
        yield pa.record_batch(
            {"number": chunks["number"].take(runs.rows), "start": start, "stop": stop}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches that end on bucket boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), _SORT_BATCH_SIZE):
            batch_slice = batch.slice(offset, _SORT_BATCH_SIZE)
            buckets = batch_slice["bucket"].to_numpy()
            if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
                yield pa.concat_batches([*buffered, batch_slice[:last_bucket_start]])
                buffered = []
            buffered.append(batch_slice[last_bucket_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _remove_repeated_bytes(
    length: int, texts: TextBatch, suspect: pa.Array, cleared: pa.Array
) -> dict:
    # Pad each text with one extra position so that runs in adjacent texts do not merge.
    window_counts = count_windows(texts.offsets, length)
    offsets = lengths_to_offsets(window_counts + 1)
    is_repeated = Spans.of(suspect).clipped(window_counts).mask(offsets) & ~Spans.of(
        cleared
    ).mask(offsets)
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    removed = Spans.at(starts, stops - starts + length - 1, offsets).merged()
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": removed.totals(len(texts)),
        "removed": removed.column(len(texts)),
        "kept_bytes": texts.without(removed),
    }
