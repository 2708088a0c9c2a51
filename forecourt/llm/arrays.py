"""Array steps that run inside tasks: half-open ranges, and hashes of sliding windows."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 generator.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of lists with these lengths: the number of its list, and its place in it."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) - lengths_to_offsets(lengths)[owners]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element starts a new run of equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges in order, with those that touch or overlap made one and empty ones left out."""
    filled = np.flatnonzero(starts < stops)
    order = filled[np.argsort(starts[filled], kind="stable")]
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    first = np.ones(len(starts), bool)
    first[1:] = starts[1:] > reach[:-1]
    return starts[first], reach[np.roll(first, -1)]


def range_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Whether each position below ``size`` lies in one of the ranges."""
    edges = np.column_stack(merged(starts, stops)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each unsigned value."""
    hashes = values * _FIRST_MULTIPLIER
    hashes ^= hashes >> 32
    hashes *= _SECOND_MULTIPLIER
    return hashes


def window_hashes(hashes: np.ndarray, length: int, known: int = 1) -> np.ndarray:
    """From the hash of the ``known`` symbols at every position to that of ``length`` symbols, by doubling."""
    while known < length:
        step = min(known, length - known)
        hashes = hash_uint64(hashes[:-step]) + hashes[step:]
        known += step
    return hashes


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` consecutive values."""
    known = 1
    while known < length:
        step = min(known, length - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values
