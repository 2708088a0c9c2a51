"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets within one task.

Multikey quicksort orders suffixes by their first few bytes. Suffixes that are still tied share a long prefix, on
which quicksort would waste a pass per key, so they are sorted with blind tries. Both phases are vectorised across
all unresolved groups, so each round takes only a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import (
    run_start_mask,
    explode_indices,
    lengths_to_offsets,
    hash_uint64,
)
from forecourt.llm.texts import TextBatch

_KEY_BYTES = 8
_SHALLOW_BYTES = 16
_COMPARISON_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class _SuffixGroups:
    """Groups of suffixes with a common prefix of ``depths`` bytes; ``ranks`` holds each group's starting rank."""

    members: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray
    depths: np.ndarray

    @classmethod
    def joined(cls, parts: list[_SuffixGroups]) -> _SuffixGroups:
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def where(self, mask: np.ndarray) -> _SuffixGroups:
        members = self.members.compress(np.repeat(mask, self.sizes))
        return _SuffixGroups(
            members, self.sizes[mask], self.ranks[mask], self.depths[mask]
        )

    def pivots(self) -> np.ndarray:
        """Select one pivot per group by hash, so that input order does not trigger worst-case behaviour."""
        hashes = hash_uint64((self.ranks << 32 | self.sizes).view(np.uint64)) >> 32
        return self.members[
            lengths_to_offsets(self.sizes)[:-1]
            + (hashes.view(np.int64) * self.sizes >> 32)
        ]


def sort_suffixes(
    texts: TextBatch, positions: np.ndarray, bucket_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of consecutive ``positions`` by the first ``length`` bytes of their suffixes.

    Returns the suffix array and a mask of the entries that share those bytes with a neighbour in their bucket.
    """
    buckets = _SuffixGroups(
        positions,
        bucket_sizes,
        lengths_to_offsets(bucket_sizes)[:-1],
        np.zeros_like(bucket_sizes),
    )
    shallow_groups = _multikey_quicksort(
        texts, buckets, min(_SHALLOW_BYTES, length - length % _KEY_BYTES)
    )
    leaves = _blind_trie_sort(texts, shallow_groups, length)
    group_ids, offsets = explode_indices(leaves.sizes)
    ranks = leaves.ranks[group_ids] + offsets
    suffix_array = np.empty_like(positions)
    is_tied = np.empty(len(positions), bool)
    suffix_array[ranks], is_tied[ranks] = leaves.members, leaves.sizes[group_ids] > 1
    return suffix_array, is_tied


def _multikey_quicksort(
    texts: TextBatch, groups: _SuffixGroups, max_depth: int
) -> _SuffixGroups:
    """Sort each group by three-way partitioning on a pivot key; the equal partition advances to the next key."""
    keys_by_position = texts.octets(">").astype(np.uint64)
    finished = []
    while True:
        done = (groups.sizes <= 1) | (groups.depths >= max_depth)
        finished.append(groups.where(done & (groups.sizes > 0)))
        if done.all():
            return _SuffixGroups.joined(finished)
        groups = groups.where(~done)
        keys = keys_by_position[groups.members + np.repeat(groups.depths, groups.sizes)]
        pivot_keys = np.repeat(
            keys_by_position[groups.pivots() + groups.depths], groups.sizes
        )
        starts = lengths_to_offsets(groups.sizes)[:-1]
        ranks = groups.ranks
        partitions = []
        for mask, depth_increment in (
            (keys < pivot_keys, 0),
            (keys == pivot_keys, _KEY_BYTES),
            (keys > pivot_keys, 0),
        ):
            sizes = np.add.reduceat(mask, starts, dtype=np.int64)
            partitions.append(
                _SuffixGroups(
                    groups.members.compress(mask),
                    sizes,
                    ranks,
                    groups.depths + depth_increment,
                )
            )
            ranks = ranks + sizes
        groups = _SuffixGroups.joined(partitions)


def _blind_trie_sort(
    texts: TextBatch, groups: _SuffixGroups, length: int
) -> _SuffixGroups:
    """Sort each group by building a blind trie, one root-to-leaf path per round.

    A blind trie stores only the depth and the byte at which suffixes branch. One comparison with the path's leaf
    finds where a suffix diverges from the path. Suffixes on the same branch form a subtrie for the next round.
    """
    leaves = []
    while True:
        done = (groups.sizes == 1) | (groups.depths >= length)
        leaves.append(groups.where(done))
        if done.all():
            return _SuffixGroups.joined(leaves)
        groups = groups.where(~done)
        group_ids, offsets = explode_indices(groups.sizes)
        pivots = groups.pivots()[group_ids]
        depths = _find_first_mismatches(texts, groups.members, pivots, length)
        branch_bytes = texts.data[groups.members + depths]
        pivot_bytes = texts.data[pivots + depths]
        depths[branch_bytes == pivot_bytes] = length

        # Sort order: smaller branches by increasing depth, the leaf, then larger branches by decreasing depth.
        branch_ranks = np.where(branch_bytes > pivot_bytes, 2 * length - depths, depths)
        keys = (group_ids * (2 * length + 1) + branch_ranks) << 8 | np.where(
            depths < length, branch_bytes, 0
        )
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(run_start_mask(keys[order]))
        ranks = groups.ranks[group_ids[starts]] + offsets[starts]
        groups = _SuffixGroups(
            groups.members[order],
            np.diff(starts, append=len(order)),
            ranks,
            depths[order[starts]] + 1,
        )


def _find_first_mismatches(
    texts: TextBatch, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    """Return the offset of each suffix pair's first mismatch within ``length`` bytes, or 0 if there is none."""
    prefixes = sliding_window_view(texts.data, length)
    batch_size = _COMPARISON_BATCH_BYTES // length + 1
    batches = (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    )
    return np.concatenate(
        [
            (prefixes[left[batch]] != prefixes[right[batch]]).argmax(axis=1)
            for batch in batches
        ]
    )
