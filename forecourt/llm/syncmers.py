"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer of UTF-8 bytes is a closed syncmer if its first or last s-mer has the minimum hash. Selection depends only
on the k-mer, so shared text has the same anchors in any context, and anchors are never more than ``k - s`` bytes
apart. A fingerprint encodes a text's anchors in order, as eight Base64 characters each: 40 bits of the k-mer's
hash, and 8 bits for the distance from the previous anchor.

None of these operations triggers a shuffle.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, struct

from forecourt.llm.arrays import run_start_mask, lengths_to_offsets, sliding_min
from forecourt.llm.frames import (
    derive_columns,
    map_texts,
    get_field_names,
    pack_row,
    with_derived_columns,
)
from forecourt.llm.texts import Spans, TextBatch, valid_window_mask

_HASH_BITS = 40
_ANCHOR_BYTES = 6
_ANCHOR_CHARACTERS = 8


@dataclass(frozen=True)
class _Anchors:
    """The anchors of a batch of texts, sorted by row and position. Every text has at least one."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray

    @classmethod
    def decode(cls, fingerprints: TextBatch) -> _Anchors:
        records = np.frombuffer(base64.b64decode(fingerprints.data), np.uint8).reshape(
            -1, _ANCHOR_BYTES
        )
        values = np.pad(records, [(0, 0), (0, 8 - _ANCHOR_BYTES)]).view("<i8").ravel()
        row_offsets = fingerprints.offsets // _ANCHOR_CHARACTERS
        rows = np.repeat(np.arange(len(fingerprints)), np.diff(row_offsets))
        cumulative_deltas = lengths_to_offsets(values & 0xFF)
        return cls(
            rows,
            cumulative_deltas[1:] - cumulative_deltas[row_offsets[rows]],
            values >> 8,
        )

    def encode(self) -> pa.Array:
        deltas = np.where(
            run_start_mask(self.rows),
            self.positions,
            np.diff(self.positions, prepend=0),
        )
        records = (
            (self.hashes << 8 | deltas)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_ANCHOR_BYTES]
        )
        offsets = _ANCHOR_CHARACTERS * lengths_to_offsets(np.bincount(self.rows))
        return TextBatch(
            np.frombuffer(base64.b64encode(records.tobytes()), np.uint8), offsets
        ).cut_at(offsets)

    def likeness(self, other: _Anchors, row_count: int) -> np.ndarray:
        indices, other_indices = self._pairs(other)
        rows = self.rows[indices]
        shifts = other.positions[other_indices] - self.positions[indices]
        is_aligned = ~run_start_mask(rows, shifts)
        match_counts = np.bincount(
            rows[(shifts == 0) | is_aligned | np.roll(is_aligned, -1)],
            minlength=row_count,
        )
        return (
            2
            * match_counts
            / np.maximum(
                np.bincount(np.append(self.rows, other.rows), minlength=row_count), 1
            )
        )

    def _pairs(self, other: _Anchors) -> tuple[np.ndarray, np.ndarray]:
        """Pair the n-th occurrence of each hash in a row with its n-th occurrence in the same row of ``other``."""
        keys, other_keys = (
            anchors.rows << _HASH_BITS | anchors.hashes for anchors in (self, other)
        )
        order = np.argsort(keys, kind="stable")
        other_order = np.argsort(other_keys, kind="stable")
        keys = keys[order]
        other_keys = other_keys[other_order]
        lookup_indices = (
            np.searchsorted(other_keys, keys)
            + np.arange(len(keys))
            - np.searchsorted(keys, keys)
        )
        has_match = (
            np.append(other_keys, -1)[np.minimum(lookup_indices, len(other_keys))]
            == keys
        )
        match_indices = np.full(len(keys), -1)
        match_indices[order[has_match]] = other_order[lookup_indices[has_match]]
        return np.flatnonzero(match_indices >= 0), match_indices[match_indices >= 0]


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths in bytes. Fingerprints are only comparable if built with the same config."""

    k: int = 40
    s: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError(
                "s must be positive, and k longer than s by 1 to 255 bytes"
            )

    def find(self, texts: TextBatch) -> _Anchors:
        smer_hashes = texts.window_hashes(self.s)
        last_smer_offset = self.k - self.s
        min_hashes = sliding_min(smer_hashes, last_smer_offset + 1)
        is_closed = (min_hashes == smer_hashes[: len(min_hashes)]) | (
            min_hashes == smer_hashes[last_smer_offset:]
        )
        syncmer_starts = np.flatnonzero(
            is_closed & valid_window_mask(texts.offsets, self.k)
        )
        spans = Spans.at(syncmer_starts, self.k, texts.offsets)

        fallback_rows = np.flatnonzero(
            np.bincount(spans.rows, minlength=len(texts)) == 0
        )
        fallback_hashes = [
            xxhash.xxh64_intdigest(
                texts.data[texts.offsets[row] : texts.offsets[row + 1]]
            )
            for row in fallback_rows
        ]
        insert_at = np.searchsorted(spans.rows, fallback_rows)
        hashes = (
            np.insert(
                texts.window_hashes(self.k)[syncmer_starts],
                insert_at,
                np.array(fallback_hashes, np.uint64),
            )
            >> 64 - _HASH_BITS
        )
        return _Anchors(
            np.insert(spans.rows, insert_at, fallback_rows),
            np.insert(spans.starts, insert_at, 0),
            hashes.view(np.int64),
        )


def with_fingerprint(
    documents: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add each text's ``fingerprint``, replacing any column of the same name.

    Equal texts get equal fingerprints, and null text is treated as empty. A text too short to contain a syncmer
    gets one anchor, the hash of the whole text. Rows are processed independently, so duplicates are preserved.
    """
    return with_derived_columns(
        documents,
        lambda texts: {"fingerprint": config.find(texts).encode()},
        "fingerprint string",
    )


def build_anchor_table(
    documents: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return one row per anchor (``doc_id``, byte ``position``, ``anchor`` hash) for looking up repeated passages."""

    def build_anchor_rows(texts: TextBatch, doc_ids: pa.Array) -> dict:
        anchors = config.find(texts)
        return {
            "doc_id": doc_ids.take(anchors.rows),
            "position": anchors.positions,
            "anchor": anchors.hashes,
        }

    return map_texts(
        documents.select("text", "doc_id"),
        build_anchor_rows,
        "doc_id bigint, position int, anchor bigint",
    )


def with_similarity(
    pairs: DataFrame, left: Column | str, right: Column | str
) -> DataFrame:
    """Add ``likeness``, the similarity of two fingerprints: the fraction of anchors matching by position (0 to 1).

    Equal anchors match if they have the same position, or the same shift as the previous or next pair. Moved
    passages therefore count, but an isolated common phrase does not. A null fingerprint scores 0.
    """

    def compare(left_batch: TextBatch, right_array: pa.Array) -> dict:
        return {
            "likeness": _Anchors.decode(left_batch).likeness(
                _Anchors.decode(TextBatch.of(right_array)), len(left_batch)
            )
        }

    packed = pairs.select(
        pack_row(pairs, ["likeness"]), array(left, right).alias("sides")
    )
    return packed.select(
        "row.*",
        derive_columns(compare, "likeness double", get("sides", 0), get("sides", 1)),
    )


def compare_versions(
    documents: DataFrame, config: SyncmerConfig = SyncmerConfig(), **versions: Column
) -> DataFrame:
    """Fingerprint ``text`` and each column in ``versions``, and compare them row by row in a single pass.

    Adds ``fingerprint``, plus ``<name>_fingerprint`` and the similarity ``near_<name>`` for each keyword argument.
    """
    names = list(versions)
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"{name}_fingerprint string, near_{name} double" for name in names),
        ]
    )

    def compare(texts: TextBatch, *columns: pa.Array) -> dict:
        base_anchors = config.find(texts)
        result = {"fingerprint": base_anchors.encode()}
        for name, column in zip(names, columns):
            version_anchors = config.find(TextBatch.of(column))
            result |= {
                f"{name}_fingerprint": version_anchors.encode(),
                f"near_{name}": base_anchors.likeness(version_anchors, len(texts)),
            }
        return result

    versions_struct = struct(
        *(text.alias(name) for name, text in versions.items())
    ).alias("others")
    packed = documents.select(
        pack_row(documents, get_field_names(schema)), versions_struct
    )
    return packed.select(
        "row.*",
        derive_columns(
            compare, schema, "row.text", *(f"others.{name}" for name in names)
        ),
    )
