"""Exact Hamming-distance self-join of 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

Each node partitions its fingerprints by distance from a vantage point. By the triangle inequality, only points
within the search radius of the threshold can match a point on the other side. These are replicated there as
``visitors``; for all other points that branch is pruned. The top levels of each tree are fitted to a sample and
route fingerprints to shards, which overlap at their boundaries. Each task builds the subtrees for its shards.

Replication compounds at each level, so a small radius is cheaper. Fingerprints within distance ``d`` are within
``d // 2`` on at least one of their halves. Two trees are therefore built, each of which may measure distance on
its own half with that smaller radius. Leaves compare full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from forecourt.limits import get_num_partitions
from forecourt.llm.arrays import hash_uint64
from forecourt.llm.texts import to_list_array
from forecourt.operators.components import find_component_roots
from forecourt.scratch import MaterializedTable

_ALL_BITS = (1 << 64) - 1
_HALF_MASKS = ((1 << 32) - 1, _ALL_BITS - ((1 << 32) - 1))

# The sample only determines shard boundaries. It affects load balancing but never the result.
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE_SIZE = 4_000_000

_LEAF_SIZE = 128
_NUM_VANTAGE_CANDIDATES = 4
_SPLIT_SAMPLE_SIZE = 512
_MIN_SPLIT_FRACTION = 0.1
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _HammingMetric:
    """Hamming distance over the bits in ``mask``, with ``radius`` as the search radius for matching pairs."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


@dataclass(frozen=True)
class _Cell:
    """Points assigned to a branch (``residents``) and potential matches replicated from others (``visitors``)."""

    residents: np.ndarray
    visitors: np.ndarray


@dataclass(frozen=True)
class _Split:
    metric: _HammingMetric
    vantage: np.uint64
    threshold: int

    def divide(self, cell: _Cell) -> tuple[_Cell, _Cell]:
        """Split into inner and outer cells. Residents are only replicated outward, so each pair is found once."""
        resident_dist, visitor_dist = (
            self.metric.distances(points, self.vantage)
            for points in (cell.residents, cell.visitors)
        )
        is_inner = resident_dist <= self.threshold
        lower = self.threshold - self.metric.radius
        upper = self.threshold + self.metric.radius
        outer_visitors = np.concatenate(
            [
                cell.visitors[visitor_dist > lower],
                cell.residents[is_inner & (resident_dist > lower)],
            ]
        )
        inner_cell = _Cell(
            cell.residents[is_inner], cell.visitors[visitor_dist <= upper]
        )
        return inner_cell, _Cell(cell.residents[~is_inner], outer_visitors)


@dataclass(frozen=True)
class _Node:
    """Internal node of the partition tree. Each branch is either a child node or a shard id."""

    split: _Split
    branches: tuple[_Node | int, ...]


def find_hamming_edges(fingerprints: MaterializedTable, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column of ``fingerprints`` must be unique. Each shard incrementally reduces its pairs to a
    spanning forest, so it emits fewer edges than it has points, even for a dense cluster.
    """
    points_df = fingerprints.frame.select("fingerprint")
    num_shards = get_num_partitions(points_df.sparkSession, fingerprints.rows)
    sample_size = min(_SAMPLE_PER_SHARD * num_shards, _MAX_SAMPLE_SIZE)
    sample_df = points_df.where(
        pmod(xxhash64("fingerprint"), fingerprints.rows // sample_size + 1) == 0
    )
    sample = _to_uint64(sample_df.toArrow()["fingerprint"])

    tree_metrics = [
        (
            _HammingMetric(mask, max_distance // 2),
            _HammingMetric(_ALL_BITS, max_distance),
        )
        for mask in _HALF_MASKS
    ]
    trees = [
        _fit_partition_tree(
            _shuffle_deterministically(sample),
            metrics,
            len(sample) / num_shards,
            count(),
        )
        for metrics in tree_metrics
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = _to_uint64(
            pa.chunked_array([batch["fingerprint"] for batch in batches], pa.int64())
        )
        for tree_id, root in enumerate(trees):
            for shard_id, cell in _route_to_shards(root, _Cell(points, points[:0])):
                columns = {
                    name: to_list_array(values.view(np.int64), [len(values)])
                    for name, values in vars(cell).items()
                }
                yield pa.record_batch(
                    {"tree": [tree_id], "shard": [shard_id], **columns}
                )

    def search_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        residents, visitors = (
            _to_uint64(table[name].combine_chunks().flatten())
            for name in ("residents", "visitors")
        )
        pairs = _find_close_pairs(
            _Cell(_shuffle_deterministically(residents), visitors),
            tree_metrics[key[0].as_py()],
            max_distance,
        )
        return _build_spanning_forest(
            np.sort(np.concatenate([residents, visitors])), pairs
        )

    sharded_df = points_df.mapInArrow(
        assign_shards,
        "tree bigint, shard bigint, residents array<bigint>, visitors array<bigint>",
    )
    # Shards are small but compute-heavy, so set the partition count to stop Spark coalescing them by size.
    partitioned_df = sharded_df.repartition(len(trees) * num_shards, "tree", "shard")
    return partitioned_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "a bigint, b bigint"
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _shuffle_deterministically(points: np.ndarray) -> np.ndarray:
    """Sort points by hash into a reproducible pseudorandom order, so that any prefix is an unbiased sample."""
    return points[np.argsort(hash_uint64(points))]


def _fit_partition_tree(
    sample: np.ndarray,
    metrics: Sequence[_HammingMetric],
    samples_per_shard: float,
    shard_ids: Iterator[int],
) -> _Node | int:
    split = (
        _find_best_split(sample, metrics) if len(sample) > samples_per_shard else None
    )
    if split is None:
        return next(shard_ids)
    children = split.divide(_Cell(sample, sample[:0]))
    return _Node(
        split,
        tuple(
            _fit_partition_tree(child.residents, metrics, samples_per_shard, shard_ids)
            for child in children
        ),
    )


def _route_to_shards(node: _Node | int, cell: _Cell) -> Iterator[tuple[int, _Cell]]:
    if not len(cell.residents) + len(cell.visitors):
        return
    if isinstance(node, int):
        yield node, cell
    else:
        for branch, child in zip(node.branches, node.split.divide(cell)):
            yield from _route_to_shards(branch, child)


def _find_best_split(
    points: np.ndarray, metrics: Sequence[_HammingMetric]
) -> _Split | None:
    """Return the candidate split that minimises pairwise comparisons, or None if all are too unbalanced."""
    sample = points[:_SPLIT_SAMPLE_SIZE]
    thresholds = np.arange(64)
    best_split, best_cost = None, np.inf
    for metric in metrics:
        for vantage in sample[:_NUM_VANTAGE_CANDIDATES]:
            bounds = [
                thresholds - metric.radius,
                thresholds,
                thresholds + metric.radius,
            ]
            distances = np.sort(metric.distances(sample, vantage))
            lower_cdf, inner_fraction, upper_cdf = np.searchsorted(
                distances, bounds, side="right"
            ) / len(sample)
            costs = inner_fraction * upper_cdf + (1 - inner_fraction) * (1 - lower_cdf)
            costs[
                np.minimum(inner_fraction, 1 - inner_fraction) < _MIN_SPLIT_FRACTION
            ] = np.inf
            if costs.min() < best_cost:
                best_split = _Split(metric, vantage, int(costs.argmin()))
                best_cost = costs.min()
    return best_split


def _find_close_pairs(
    cell: _Cell, metrics: Sequence[_HammingMetric], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within ``max_distance`` that this tree covers, in batches of bounded size."""
    split = (
        _find_best_split(cell.residents, metrics)
        if len(cell.residents) > _LEAF_SIZE
        else None
    )
    if split is not None:
        for child in split.divide(cell):
            yield from _find_close_pairs(child, metrics, max_distance)
    elif len(cell.residents):
        queries = np.concatenate([cell.residents, cell.visitors])
        for batch in np.array_split(
            queries, len(queries) * len(cell.residents) // _PAIR_BATCH_SIZE + 1
        ):
            matches = np.flatnonzero(
                np.bitwise_count(batch[:, None] ^ cell.residents) <= max_distance
            )
            yield np.stack(
                [
                    batch[matches // len(cell.residents)],
                    cell.residents[matches % len(cell.residents)],
                ]
            )


def _build_spanning_forest(points: np.ndarray, pairs: Iterator[np.ndarray]) -> pa.Table:
    """Link each point to the smallest point in its connected component. ``points`` must be sorted."""

    def compact_edges(batches: list[np.ndarray]) -> np.ndarray:
        roots = points[
            find_component_roots(
                *np.searchsorted(points, np.hstack(batches)), len(points)
            )
        ]
        return np.stack([roots, points])[:, roots != points]

    batches, num_buffered = [np.empty((2, 0), np.uint64)], 0
    for batch in pairs:
        batches.append(batch)
        num_buffered += batch.shape[1]
        if num_buffered > _PAIR_BATCH_SIZE + len(points):
            batches, num_buffered = [compact_edges(batches)], 0
    a, b = compact_edges(batches)
    return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64)})
