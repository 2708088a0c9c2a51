"""Exact top-k set similarity search by Jaccard similarity, without generating a row per pair.

A self-join on items would pair up all the owners of a frequent item. Instead, items are encoded by ascending
frequency, identical sets are deduplicated, and the distinct sets are packed into blocks of bounded weight,
ordered by size class and rarest item. Each query set first searches its own block, which gives a similarity
threshold ``t``, a lower bound for its final result. Any set that reaches ``t`` must share an item with the query's
prefix, the rarest ``1 - t`` of its items. The query therefore probes an inverted index from items to blocks with
that prefix, and searches only the blocks that pass the size and positional filters for ``t``. Candidates are
verified by multiplying bounded binary matrices within a task, which emits only the top neighbours per set.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    to_json,
    when,
)

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.operators.joins import lookup_join
from forecourt.operators.memberships import get_membership_indices
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.ranking import top_k_per_group
from forecourt.scratch import MaterializedTable, materialize, store
from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_SETS_PER_BLOCK = 2_000
_ITEMS_PER_MATMUL = 1_024
_NEIGHBOUR_SCHEMA = pa.schema(
    [
        ("content", pa.string()),
        ("other", pa.string()),
        ("shared", pa.int64()),
        ("similarity", pa.float64()),
    ]
)


def find_nearest_sets(memberships_df: DataFrame, k: int) -> DataFrame:
    """Given (``owner``, ``item``) rows, find for each owner the ``k`` other owners with the most similar item sets.

    Returns ``owner``, ``rank``, ``other``, the number of ``shared`` items and the ``similarity``. Ties are
    broken by ascending ``other``; owners with no items in common are never neighbours.
    """
    sets = materialize(
        _encode_items_by_frequency(memberships_df)
        .groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("items"))
        .withColumns({"size": size("items"), "content": sha2(to_json("items"), 256)})
    )
    # Each owner matches itself, so search for one extra neighbour. Among owners of identical sets,
    # only that many can be anyone's neighbour, and the first serves as the query for all of them.
    wanted = k + 1
    blocks = store(
        _assign_blocks(top_k_per_group(sets, ["content"], ["owner"], wanted)),
        last=F.max("block"),
    )
    queries_df = blocks.frame.where("rank = 1")
    own_block = col("block").alias("visited")
    matches_df = _search(
        queries_df.select("*", own_block), blocks.frame.select("*", own_block), wanted
    )
    rank_order = [desc("similarity"), "other"]
    if blocks.figures["last"]:
        index = store(_build_item_index(blocks.frame))
        # Search the blocks that contain a set's rarest item first, since they raise its threshold the most.
        for prefix_filter in ("place = 0", "place > 0"):
            matches_df = materialize(
                top_k_per_group(matches_df, ["content"], rank_order, wanted).drop(
                    "rank"
                )
            )
            probes_df = _find_candidate_blocks(
                queries_df, index, matches_df, wanted
            ).where(prefix_filter)
            matches_df = matches_df.unionByName(
                _search_other_blocks(queries_df, blocks.frame, probes_df, wanted)
            ).distinct()
    top_matches_df = top_k_per_group(matches_df, ["content"], rank_order, wanted)
    neighbours_df = lookup_join(
        sets.select("owner", "content"), top_matches_df, ["content"]
    )
    ranked_df = top_k_per_group(
        neighbours_df.where("other != owner"), ["owner"], rank_order, k
    )
    return ranked_df.select("owner", "rank", "other", "shared", "similarity")


def _encode_items_by_frequency(memberships_df: DataFrame) -> DataFrame:
    distinct_df = materialize(memberships_df.select("owner", "item").distinct())
    counts_df = distinct_df.groupBy("item").count().withColumn("all", lit(0))
    item_ids = OrderedGroups.of(counts_df, ["all"], ["count", "item"]).with_total(
        lit(1), "total", before="number"
    )
    encoded_df = lookup_join(
        distinct_df, item_ids.rows().select("item", "number"), ["item"]
    )
    return encoded_df.selectExpr("owner", "number AS item")


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign each set a block ID, bounding both the number of items and the number of sets per block."""
    capacity = MAX_ROWS_PER_TASK.of(sets.sparkSession)
    weight = greatest("size", lit(math.ceil(capacity / _MAX_SETS_PER_BLOCK)))
    keyed_df = sets.selectExpr(
        "*", "0 AS all", "floor(log2(size)) AS size_class", "items[0] AS rarest"
    )
    ordered_sets = OrderedGroups.of(
        keyed_df, ["all"], ["size_class", "rarest", "owner"]
    )
    cumulative_df = ordered_sets.with_total(weight, "total", before="lighter").rows()
    return cumulative_df.select(*sets.columns, expr(f"lighter div {capacity} AS block"))


def _build_item_index(blocks_df: DataFrame) -> DataFrame:
    """Build the inverted index: per item and block, the minimum set size and maximum suffix length from that item."""
    postings_df = blocks_df.select(
        col("block").alias("visited"),
        "size",
        posexplode("items").alias("place", "item"),
    )
    bounds = F.min("size").alias("least_size"), F.max(expr("size - place")).alias(
        "most_left"
    )
    return postings_df.groupBy("item", "visited").agg(*bounds)


def _find_candidate_blocks(
    queries_df: DataFrame, index: MaterializedTable, matches_df: DataFrame, wanted: int
) -> DataFrame:
    """Find the other blocks where a query may reach its threshold, with the first matching prefix position as ``place``."""
    # Lower the threshold slightly so that floating-point rounding cannot exclude a tie.
    threshold = (
        when(count("*") == wanted, F.min("similarity") * (1 - 1e-9))
        .otherwise(0)
        .alias("t")
    )
    prefixes_df = (
        queries_df.join(matches_df.groupBy("content").agg(threshold), "content")
        .select(
            "content", "block", "size", "t", posexplode("items").alias("place", "item")
        )
        .where("size - place >= t * size")
    )
    # Positional filter: if this is the rarest item two sets share, the shorter remaining suffix bounds their overlap.
    return (
        lookup_join(prefixes_df, index, ["item"])
        .withColumn("room", expr("least(size - place, most_left)"))
        .where(
            "visited != block AND room >= t * (size + greatest(least_size - room, 0))"
        )
        .groupBy("content", "visited")
        .agg(F.min("place").alias("place"))
    )


def _search_other_blocks(
    queries_df: DataFrame, blocks_df: DataFrame, probes_df: DataFrame, wanted: int
) -> DataFrame:
    target_blocks_df = probes_df.groupBy("content").agg(
        collect_list("visited").alias("route")
    )
    query_targets_df = materialize(
        queries_df.select("content", "items", "block").join(target_blocks_df, "content")
    )
    exploded_queries_df = query_targets_df.withColumn("visited", explode("route"))
    block_pairs_df = exploded_queries_df.select("block", "visited").distinct()
    candidates_df = lookup_join(
        blocks_df.withColumnRenamed("block", "visited"), block_pairs_df, ["visited"]
    )
    return _search(exploded_queries_df, candidates_df, wanted)


def _search(visitors: DataFrame, residents: DataFrame, wanted: int) -> DataFrame:
    """Find each query set's top ``wanted`` candidates per pair of source ``block`` and target (``visited``) block.

    ``visitors`` holds the query sets and ``residents`` holds the candidate sets.
    """

    def find_top_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        candidates = candidates.sort_by("owner")
        left = queries["items"].combine_chunks()
        right = candidates["host_items"].combine_chunks()
        overlap = _intersection_sizes(left, right)
        size_sums = np.add.outer(
            pc.list_value_length(left).to_numpy(),
            pc.list_value_length(right).to_numpy(),
        )
        similarity = overlap / (size_sums - overlap)
        rows, matches = np.arange(len(left)), []
        for _ in range(wanted):
            best = similarity.argmax(axis=1)
            columns = (
                queries["content"],
                candidates["owner"].take(best),
                overlap[rows, best],
                similarity[rows, best],
            )
            matches.append(pa.table(list(columns), schema=_NEIGHBOUR_SCHEMA))
            similarity[rows, best] = 0
        return pa.concat_tables(matches).filter(pc.field("similarity") > 0)

    num_partitions = int(visitors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries_df = visitors.select("block", "visited", "content", "items").repartition(
        num_partitions, "block", "visited"
    )
    candidates_df = residents.selectExpr(
        "block AS home", "visited AS host", "owner", "items AS host_items"
    )
    return (
        queries_df.groupBy("block", "visited")
        .cogroup(
            candidates_df.repartition(num_partitions, "home", "host").groupBy(
                "home", "host"
            )
        )
        .applyInArrow(
            find_top_matches,
            "content string, other string, shared bigint, similarity double",
        )
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the matrix of pairwise intersection sizes between the sets in ``left`` and ``right``."""
    left_items = pc.unique(pc.list_flatten(left))
    common_items = left_items.filter(pc.is_in(left_items, pc.list_flatten(right)))
    memberships = [get_membership_indices(sets, common_items) for sets in (left, right)]
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_items), _ITEMS_PER_MATMUL):
        chunk_size = min(_ITEMS_PER_MATMUL, len(common_items) - start)
        matrices = [
            np.zeros((len(sets), chunk_size), np.float32) for sets in (left, right)
        ]
        for matrix, (set_indices, item_indices) in zip(matrices, memberships):
            in_chunk = (item_indices >= start) & (item_indices < start + chunk_size)
            matrix[set_indices[in_chunk], item_indices[in_chunk] - start] = 1
        overlap += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlap
