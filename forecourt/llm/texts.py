"""Batches of texts stored as flat arrays for vectorised processing, with no per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    run_start_mask,
    range_mask,
    explode_indices,
    merged,
    lengths_to_offsets,
    hash_uint64,
    window_hashes,
)

SPANS_TYPE = "array<struct<start:int,stop:int>>"

# Texts are processed in batches of about this size so that the working arrays fit in the CPU cache.
BATCH_BYTES = 128 << 10

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 bytes of a batch of texts. Text ``i`` runs from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def in_lots(
        self, batch_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield ``(row slice, sub-batch)`` pairs of about ``batch_bytes`` each, without splitting any text."""
        start_rows = np.flatnonzero(run_start_mask(self.offsets[:-1] // batch_bytes))
        for start, end in pairwise([*start_rows.tolist(), len(self)]):
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lowered(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased and all other characters unchanged."""
        return TextBatch(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def octets(self, byte_order: str = "<") -> np.ndarray:
        """Return the eight bytes starting at each position as a uint64, zero-padded past the last text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), f"{byte_order}u8", padded, strides=(1,))

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Hash every sliding window of ``window_size`` bytes, including windows that cross text boundaries."""
        prefix_size = min(window_size, 8)
        hashes = window_hashes(
            hash_uint64(self.octets() & _LOW_BYTE_MASKS[prefix_size]),
            window_size,
            prefix_size,
        )
        return hashes[: max(len(self.data) - window_size + 1, 0)]

    def words(self, word_mask: np.ndarray | None = None) -> WordBatch:
        """Split into words: maximal runs of bytes set in ``word_mask``. By default, split on ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.data != ord(" ")) & (
                self.data - ord("\t") > ord("\r") - ord("\t")
            )
        is_boundary = np.ones(len(word_mask) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(word_mask & is_boundary[:-1])
        stops = np.flatnonzero(word_mask & is_boundary[1:]) + 1
        return WordBatch(self, starts, stops, np.searchsorted(starts, self.offsets))

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy binary array of the bytes between consecutive ``offsets``."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def without(self, spans: Spans) -> pa.Array:
        """Return each text's bytes with ``spans`` removed. The spans must not overlap."""
        offsets = lengths_to_offsets(np.diff(self.offsets) - spans.totals(len(self)))
        return TextBatch(self.data[~spans.mask(self.offsets)], offsets).cut_at(offsets)


@dataclass(frozen=True)
class WordBatch:
    """Byte ranges of the words in a text batch. Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``."""

    texts: TextBatch
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        chunks = self.texts.octets()
        lengths = self.stops - self.starts
        hashes = hash_uint64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        parent_idx, positions = explode_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        byte_offsets = 8 * positions + 8
        tail_chunks = (
            chunks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            hash_uint64(hash_uint64(tail_chunks) + byte_offsets.view(np.uint64)),
        )
        return hash_uint64(hashes)

    def window_hashes(self, window_size: int) -> np.ndarray:
        """Hash every sliding window of ``window_size`` words, including windows that cross text boundaries."""
        return window_hashes(self.hashes(), window_size)

    def spellings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.texts.data)
        )
        return self.texts.cut_at(boundaries).take(np.arange(0, len(boundaries) - 1, 2))

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each given range of words joined by single spaces."""
        phrase_idx, positions = explode_indices(lengths)
        return join_with_spaces(
            self.spellings().take(start_indices[phrase_idx] + positions), lengths
        )


@dataclass(frozen=True)
class Spans:
    """Half-open ranges of bytes, words or windows, each relative to the start of its row's text."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Spans:
        """Build spans from a ``SPANS_TYPE`` column, treating nulls as empty lists."""
        rows, _ = explode_indices(column.value_lengths().fill_null(0).to_numpy())
        spans = column.flatten()
        return cls(
            rows,
            *(
                spans.field(name).to_numpy().astype(np.int64)
                for name in ("start", "stop")
            ),
        )

    @classmethod
    def at(
        cls, positions: np.ndarray, lengths: np.ndarray | int, offsets: np.ndarray
    ) -> Spans:
        """Build spans from batch-wide ``positions``, given the start ``offsets`` of the texts."""
        rows = np.searchsorted(offsets, positions, side="right") - 1
        return cls(rows, positions - offsets[rows], positions - offsets[rows] + lengths)

    def clipped(self, limits: np.ndarray) -> Spans:
        return Spans(
            self.rows,
            *(
                np.minimum(bound, limits[self.rows])
                for bound in (self.starts, self.stops)
            ),
        )

    def merged(self) -> Spans:
        """Merge the spans into sorted, maximal contiguous ranges."""
        starts, stops = merged(
            (self.rows << 32) + self.starts, (self.rows << 32) + self.stops
        )
        return Spans(starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF)

    def mask(self, offsets: np.ndarray) -> np.ndarray:
        return range_mask(
            offsets[self.rows] + self.starts,
            offsets[self.rows] + self.stops,
            offsets[-1],
        )

    def totals(self, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, self.stops - self.starts, row_count).astype(
            np.int64
        )

    def column(self, row_count: int) -> pa.Array:
        """Return an Arrow array with one list of spans per row. The spans must be sorted by row."""
        bounds = [pa.array(bound, pa.int32()) for bound in (self.starts, self.stops)]
        spans = pa.StructArray.from_arrays(bounds, ["start", "stop"])
        return to_list_array(spans, np.bincount(self.rows, minlength=row_count))


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def join_with_spaces(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(words, lengths), pa.scalar(b" ", pa.large_binary())
    )


def count_windows(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Count the sliding windows of ``window_size`` symbols in each text."""
    return np.maximum(np.diff(offsets) - window_size + 1, 0)


def valid_window_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the windows of ``window_size`` symbols that lie within a single text."""
    is_valid = range_mask(
        offsets[:-1], offsets[:-1] + count_windows(offsets, window_size), offsets[-1]
    )
    return is_valid[: max(offsets[-1] - window_size + 1, 0)]
