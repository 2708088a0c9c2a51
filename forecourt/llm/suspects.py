"""A minimizer prefilter that finds candidate duplicate windows without shuffling every window.

A window's minimizer is the minimum hash of its fixed-length substrings (Roberts et al., 2004). Equal windows have
equal minimizers, and adjacent windows usually share one, so a single row represents a whole run of windows.
A run whose minimizer occurs only once in the corpus contains no duplicate window. All other windows are
candidates, so there are no false negatives.

Locations are only needed for minimizers that occur once. Counting uses map-side aggregation and the counts are not
joined back, so even a passage shared by a third of the documents does not create a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from forecourt.llm.arrays import run_start_mask, explode_indices, sliding_min
from forecourt.llm.frames import ROW_KEY, checkpoint, map_texts, row_key
from forecourt.llm.texts import (
    SPANS_TYPE,
    Spans,
    TextBatch,
    WordBatch,
    valid_window_mask,
    count_windows,
)

# Sentinel stop value for a span that extends to the end of its text.
_OPEN_END = (1 << 31) - 1


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` bytes or words, with minimizers computed over substrings of ``anchor_length``."""

    length: int
    anchor_length: int
    of_words: bool = False

    def symbols(self, texts: TextBatch) -> TextBatch | WordBatch:
        return texts.words() if self.of_words else texts

    def stretches(self, texts: TextBatch) -> MinimizerRuns:
        """Group each text's windows into runs of at most ``length`` windows that share a minimizer."""
        symbols = self.symbols(texts)
        hashes = symbols.window_hashes(self.anchor_length)
        last_anchor_offset = self.length - self.anchor_length
        minimizers = sliding_min(hashes, last_anchor_offset + 1)
        is_valid = valid_window_mask(symbols.offsets, self.length)
        is_run_start = run_start_mask(minimizers, is_valid)
        is_run_start[symbols.offsets[symbols.offsets < len(is_run_start)]] = True
        boundaries = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        run_starts = boundaries[:-1]
        run_lengths = np.diff(boundaries)

        # A window can only repeat within its own run if the minimizer occurs again in that run.
        recurrences = np.flatnonzero(
            (hashes[last_anchor_offset:] == minimizers) & ~is_run_start
        )
        is_periodic = (
            np.bincount(
                np.searchsorted(run_starts, recurrences) - 1, minlength=len(run_starts)
            )
            > 0
        )

        run_indices, split_indices = explode_indices(
            np.where(is_valid[run_starts], (run_lengths - 1) // self.length + 1, 0)
        )
        starts = run_starts[run_indices] + split_indices * self.length
        spans = Spans.at(
            starts,
            np.minimum(
                run_lengths[run_indices] - split_indices * self.length, self.length
            ),
            symbols.offsets,
        )
        ends_text = (
            spans.stops == count_windows(symbols.offsets, self.length)[spans.rows]
        )
        return MinimizerRuns(
            spans,
            minimizers[starts].view(np.int64),
            is_periodic[run_indices],
            ends_text,
        )


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of windows with their minimizers, and flags for runs that may repeat internally or end their text."""

    spans: Spans
    minimizers: np.ndarray
    periodic: np.ndarray
    ends_text: np.ndarray


def find_repeat_candidates(documents: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the documents that may contain a duplicate window.

    The output has the row key, a unique ``number``, ``text``, and the candidate windows in ``suspect``.
    ``suspect`` has type ``SPANS_TYPE`` and may extend past the text's last window.
    """

    def build_run_rows(texts: TextBatch, *keys: pa.Array) -> dict:
        runs = config.stretches(texts)
        return {
            "minimizer": runs.minimizers,
            "sightings": 1 + runs.periodic,
            "start": runs.spans.starts,
            "stop": np.where(runs.ends_text, _OPEN_END, runs.spans.stops),
            **{name: key.take(runs.spans.rows) for name, key in zip(ROW_KEY, keys)},
        }

    texts = documents.select("text", *row_key("doc_id", "text"))
    schema = "minimizer bigint, sightings int, key_high bigint, key_low int, start int, stop int"
    location_aggs = (F.min(name).alias(name) for name in [*ROW_KEY, "start", "stop"])
    gaps = arrays_zip(
        array_prepend(sort_array(collect_list("stop")), 0),
        array_append(sort_array(collect_list("start")), _OPEN_END),
    )
    candidates_by_key = (
        map_texts(texts, build_run_rows, schema)
        .groupBy("minimizer")
        .agg(F.sum("sightings").alias("sightings"), *location_aggs)
        .where("sightings = 1")
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            F.filter(
                gaps.cast(SPANS_TYPE), lambda gap: gap["start"] < gap["stop"]
            ).alias("suspect")
        )
    )
    candidate_spans = coalesce(
        "suspect", expr(f"array(struct(0 AS start, {_OPEN_END} AS stop))")
    )
    with_candidates = texts.join(
        candidates_by_key.hint("merge"), ROW_KEY, "left"
    ).withColumn("suspect", candidate_spans)
    return checkpoint(
        with_candidates.where("size(suspect) > 0").withColumn(
            "number", monotonically_increasing_id()
        )
    ).frame
