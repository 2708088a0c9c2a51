"""Connected components by iterative graph contraction.

Each task labels the components in its own bounded partition of the edges. A node labelled differently
in different partitions adds edges between those labels, and these edges form a smaller graph for the
next iteration. Labels are chosen by a hash that is reseeded at each level, so even a long chain shrinks
by a constant factor per level. A high-degree node needs no special handling: each task labels it once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from forecourt.limits import MAX_ROWS_PER_TASK, get_num_partitions
from forecourt.operators.joins import lookup_join
from forecourt.scratch import materialize, store
from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by an arbitrary member node.

    ``edges_df`` must have two non-null columns of the same type. Edge direction and duplicates are ignored.
    """
    spark = edges_df.sparkSession
    edges = store(edges_df.toDF("a", "b").where("a != b").distinct())
    num_partitions = get_num_partitions(spark, edges.rows)
    levels: list[DataFrame] = []
    while num_partitions > 1:
        labelled_df = _label_partitions(
            edges.frame.repartitionByRange(num_partitions, "a", "b"), seed=len(levels)
        )
        # A node has at most one label per partition.
        labels = sort_array(collect_set(struct("priority", "component"))).getField(
            "component"
        )
        nodes_df = materialize(labelled_df.groupBy("node").agg(labels.alias("labels")))
        levels.append(nodes_df.selectExpr("node", "labels[0] AS label"))
        edges = store(
            nodes_df.selectExpr("labels[0] AS a", "explode(labels) AS b")
            .where("a != b")
            .distinct()
        )
        num_partitions = math.ceil(edges.rows / MAX_ROWS_PER_TASK.of(spark))

    # The contracted graph now fits in a single partition.
    components_df = _label_partitions(edges.frame.coalesce(1), seed=len(levels)).select(
        "node", "component"
    )
    for level_df in reversed(levels):
        joined_df = lookup_join(
            level_df,
            components_df.withColumnRenamed("node", "label"),
            ["label"],
            "left",
        )
        components_df = joined_df.select(
            "node", coalesce("component", "label").alias("component")
        )
    return components_df


def _label_partitions(edges_df: DataFrame, seed: int) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()
    hashed_df = edges_df.select(
        "a",
        "b",
        *(xxhash64(lit(seed), side).alias(f"{side}_priority") for side in "ab"),
    )
    return hashed_df.mapInArrow(
        _label_partition, f"node {node_type}, component {node_type}, priority bigint"
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the reachable node that has the smallest priority value."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in "ab" for batch in batches]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [batch[f"{side}_priority"].to_numpy() for side in "ab" for batch in batches]
    )
    # Reindex the nodes by priority so that each component's label is its lowest-indexed node.
    priority_order = np.argsort(priority)
    nodes = endpoints.dictionary.take(priority_order)
    priority = priority[priority_order]
    src, dst = np.split(np.argsort(priority_order)[codes], 2)
    roots = find_component_roots(src, dst, len(nodes))
    yield pa.record_batch(
        {"node": nodes, "component": nodes.take(roots), "priority": priority[roots]}
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run union-find: link each root to its smallest neighbour and compress paths until no edge spans two trees."""
    parent = np.arange(num_nodes)
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
