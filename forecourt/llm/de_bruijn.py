"""Removal of repeated word sequences with a compacted De Bruijn graph.

Every window of ``k`` words is an edge, from its first ``k - 1`` words to its last ``k - 1``. Edges that occur more
than once make up the graph of repeats. A path in it does not branch as long as all its occurrences go on together,
so every occurrence of a maximal such path, a unitig, runs through it from end to end (Minkin et al., 2017).

1. Edges are counted by their hashes. Windows that a unique minimizer clears are left out beforehand.
2. A self-join glues each repeated edge to its sole successor. Inner edges vanish; the ends of the unitigs remain.
3. A join with the source coordinates of the edges turns each occurrence of a unitig into one span of words.
4. The words at those coordinates verify the spans, so a collision of edge hashes never removes anything.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.arrays import explode_indices, lengths_to_offsets
from forecourt.llm.frames import (
    ROW_KEY,
    checkpoint,
    map_texts,
    salted_join,
    with_derived_from_findings,
)
from forecourt.llm.suspects import WindowConfig, find_repeat_candidates
from forecourt.llm.texts import (
    SPANS_TYPE,
    Spans,
    TextBatch,
    join_with_spaces,
    count_windows,
)
from forecourt.operators.joins import lookup_join

# Edge hashes are always odd, so an even value is a safe sentinel.
_NO_EDGE = 0

_REMOVAL_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept_text string"
)


def remove_repeated_words(
    documents: DataFrame, k: int = 35, hash_bits: int = 64
) -> DataFrame:
    """Remove every word covered by a ``k``-word sequence that occurs more than once in the input.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including those within
    one document or in duplicate rows. Adds ``n_words``, ``n_removed``, ``removed`` (spans of word positions) and
    ``kept_text`` (the remaining words joined by single spaces), overwriting existing columns with those names.
    Null text has no words, and nothing is removed from text shorter than ``k`` words. Ids may be null or duplicated.
    ``hash_bits`` is the edge hash width, which affects the cost of verification but never the result.
    """
    if k < 1 or not 1 <= hash_bits <= 64:
        raise ValueError("k must be positive, and hash_bits between 1 and 64")
    candidates = find_repeat_candidates(
        documents, WindowConfig(k, anchor_length=k // 3 + 1, of_words=True)
    )
    edges = map_texts(
        candidates.select("text", "number", "suspect"),
        partial(_extract_edges, k, hash_bits),
        "number bigint, position int, edge bigint, successor bigint",
    )
    spans = _verify_repeated_spans(
        _find_unitig_occurrences(edges, _find_unitig_ends(edges), k), candidates, k
    )
    spans_by_doc = spans.groupBy("number").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    # Rows with the same key have the same text, and therefore the same spans.
    keys = candidates.groupBy(*ROW_KEY).agg(F.min("number").alias("number"))
    return with_derived_from_findings(
        documents,
        keys.join(spans_by_doc.hint("merge"), "number").drop("number"),
        _remove_spans,
        _REMOVAL_SCHEMA,
    )


def _find_unitig_ends(edges: DataFrame) -> DataFrame:
    """Return each repeated ``edge`` that ``opens`` or ``closes`` a unitig, with its occurrence ``count``."""
    unique_successor = when(
        F.min("successor") == F.max("successor"),
        nullif(F.min("successor"), lit(_NO_EDGE)),
    )
    edge_counts = edges.groupBy("edge").agg(
        count("*").alias("count"), unique_successor.alias("successor")
    )
    repeated_edges = checkpoint(edge_counts.where("count > 1")).frame

    # Merge an edge with its unique successor if their counts match, meaning the successor occurs nowhere else.
    # Edges without a unique successor get distinct even join keys, since null keys would skew into one partition.
    predecessors = repeated_edges.selectExpr(
        "coalesce(successor, edge - 1) AS joint", "count", "edge AS earlier"
    )
    successors = repeated_edges.selectExpr("edge AS joint", "count", "edge AS later")
    unmatched = predecessors.join(successors, ["joint", "count"], "full").where(
        "earlier IS NULL OR later IS NULL"
    )
    return unmatched.groupBy(coalesce("earlier", "later").alias("edge"), "count").agg(
        bool_or(isnull("earlier")).alias("opens"),
        bool_or(isnull("later")).alias("closes"),
    )


def _find_unitig_occurrences(
    edges: DataFrame, unitig_ends: DataFrame, k: int
) -> DataFrame:
    """Return the unitig occurrence ``spans`` per document ``number``. A unitig is identified by its first edge."""
    endpoints = salted_join(
        edges.drop("successor"), unitig_ends, "edge", xxhash64("number", "position")
    )
    starts = sort_array(collect_list(when(col("opens"), struct("position", "edge"))))
    stops = sort_array(collect_list(when(col("closes"), col("position") + k)))
    grouped = (
        endpoints.repartition("number")
        .groupBy("number")
        .agg(starts.alias("openings"), stops.alias("stop"))
    )
    span_arrays = grouped.selectExpr(
        "number", "openings.position AS start", "stop", "openings.edge AS unitig"
    )
    return span_arrays.select(
        "number", arrays_zip("start", "stop", "unitig").alias("spans")
    )


def _verify_repeated_spans(
    occurrences: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the spans confirmed as duplicates. Unitigs with hash collisions are rechecked window by window."""
    spans = _with_digests(occurrences, candidates)
    digest_counts = spans.groupBy("unitig").agg(
        count_distinct("digest").alias("readings")
    )
    collisions = checkpoint(digest_counts.where("readings > 1").select("unitig"))
    if not collisions.rows:
        return spans

    starts = lookup_join(spans, collisions, ["unitig"], "semi").withColumn(
        "start", explode(sequence("start", col("stop") - k))
    )
    window_span = struct("start", (col("start") + k).alias("stop"), "unitig")
    windows = _with_digests(
        starts.groupBy("number").agg(collect_list(window_span).alias("spans")),
        candidates,
    )
    duplicate_digests = windows.groupBy("digest").count().where("count > 1")
    duplicate_windows = salted_join(
        windows, duplicate_digests, "digest", xxhash64("number", "start")
    )
    return lookup_join(spans, collisions, ["unitig"], "anti").unionByName(
        duplicate_windows
    )


def _with_digests(occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per span, with the SHA-256 ``digest`` of its words in the source text."""
    texts_with_spans = candidates.join(occurrences.hint("merge"), "number").select(
        "text", "number", "spans"
    )
    schema = "number bigint, start int, stop int, unitig bigint, digest binary"
    return checkpoint(map_texts(texts_with_spans, _compute_digests, schema)).frame


def _extract_edges(
    k: int, hash_bits: int, texts: TextBatch, numbers: pa.Array, suspect: pa.Array
) -> dict:
    words = texts.words()
    spans = Spans.of(suspect).clipped(count_windows(words.offsets, k))
    span_idx, relative_positions = explode_indices(spans.stops - spans.starts)
    rows = spans.rows[span_idx]
    positions = spans.starts[span_idx] + relative_positions
    edges = (
        words.window_hashes(k)[words.offsets[rows] + positions] >> 64 - hash_bits | 1
    ).view(np.int64)
    successors = np.where(
        positions + 1 < spans.stops[span_idx], np.roll(edges, -1), _NO_EDGE
    )
    return {
        "number": numbers.take(rows),
        "position": positions,
        "edge": edges,
        "successor": successors,
    }


def _compute_digests(texts: TextBatch, numbers: pa.Array, column: pa.Array) -> dict:
    words, spans = texts.words(), Spans.of(column)
    text_buffer = memoryview(
        join_with_spaces(words.spellings(), [len(words.starts)])[0].as_buffer()
    )
    byte_offsets = lengths_to_offsets(words.stops - words.starts + 1)
    doc_starts = words.offsets[spans.rows]
    ranges = zip(
        byte_offsets[doc_starts + spans.starts].tolist(),
        (byte_offsets[doc_starts + spans.stops] - 1).tolist(),
    )
    return {
        "number": numbers.take(spans.rows),
        "start": spans.starts,
        "stop": spans.stops,
        "unitig": column.flatten().field("unitig"),
        "digest": [
            hashlib.sha256(text_buffer[start:stop]).digest() for start, stop in ranges
        ],
    }


def _remove_spans(texts: TextBatch, spans: pa.Array) -> dict:
    words = texts.words()
    removed = Spans.of(spans).merged()
    n_words = np.diff(words.offsets)
    n_removed = removed.totals(len(texts))
    kept_text = join_with_spaces(
        words.spellings().filter(~removed.mask(words.offsets)), n_words - n_removed
    )
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "removed": removed.column(len(texts)),
        "kept_text": kept_text,
    }
