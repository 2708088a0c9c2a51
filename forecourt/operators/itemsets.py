"""Level-wise frequent itemset mining, with support counts summed across partitions.

Implements the Count Distribution algorithm of Agrawal and Shafer (1996). Each task counts the candidate
itemsets in its own baskets, using one bit per basket and item, so the counts are shuffled and the
baskets are not. An item present in every basket therefore does not become a hot key, whereas FP-growth
would build the tree for all of its baskets in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
)

from forecourt.limits import BROADCAST_BYTES
from forecourt.operators.joins import lookup_join
from forecourt.operators.memberships import get_membership_indices
from forecourt.scratch import MaterializedTable, materialize, store
from forecourt.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Itemsets that differ only in their last item, as (shared prefix, suffix items).
PrefixClass = tuple[list[int], list[int]]

_ITEMSETS_PER_BATCH = 10_000
_SMALLEST_PAGE_BYTES = 1 << 16


def find_frequent_itemsets(baskets_df: DataFrame, min_support: float) -> DataFrame:
    """Find the itemsets of two or more items whose support is at least ``min_support``.

    ``baskets_df`` has one column, ``items``: an array of distinct strings, or null. The result has ascending
    ``items``, the number of baskets containing them (``holders``) and their ``support`` as a fraction of all baskets.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    baskets = store(
        baskets_df.select("items", monotonically_increasing_id().alias("basket"))
    )
    is_frequent = col("holders") >= math.ceil(Fraction(str(min_support)) * baskets.rows)
    exploded_df = baskets.frame.select("basket", explode("items").alias("name"))
    frequent_items_df = (
        exploded_df.groupBy("name").agg(count("*").alias("holders")).where(is_frequent)
    )
    item_lookup = store(
        frequent_items_df.withColumn("item", monotonically_increasing_id())
    )
    # From here on, each basket is encoded as the IDs of its frequent items.
    item_ids_df = (
        lookup_join(exploded_df, item_lookup, ["name"])
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
    )
    encoded_df = materialize(item_ids_df.where(size("items") > 1).select("items"))

    levels = [store(item_lookup.frame.select(array("item").alias("items"), "holders"))]
    # Apriori property: an itemset of size n + 1 can only be frequent if all n + 1 of its size-n subsets are.
    while levels[-1].rows > len(levels):
        extensions = [
            _find_frequent_extensions(encoded_df, page, is_frequent)
            for page in _paginate_prefix_classes(levels[-1])
        ]
        if not extensions:
            break
        dfs, row_counts, sizes = zip(
            *((page.frame, page.rows, page.size) for page in extensions)
        )
        levels.append(
            MaterializedTable(reduce(DataFrame.union, dfs), sum(row_counts), sum(sizes))
        )
    itemsets_df = reduce(DataFrame.union, (level.frame for level in levels)).where(
        size("items") > 1
    )
    joined_df = lookup_join(
        itemsets_df.withColumn("item", explode("items")),
        item_lookup.frame.drop("holders"),
        ["item"],
    )
    decoded_df = joined_df.groupBy("items", "holders").agg(
        sort_array(collect_list("name")).alias("names")
    )
    return decoded_df.select(
        col("names").alias("items"),
        "holders",
        (col("holders") / baskets.rows).alias("support"),
    )


def _paginate_prefix_classes(level: MaterializedTable) -> Iterator[list[PrefixClass]]:
    """Yield a level's itemsets as prefix classes, in pages small enough to broadcast.

    The number of frequent itemsets depends on basket length and support. It does not grow with the row count.
    """
    prefix_classes_df = (
        level.frame.groupBy(expr("slice(items, 1, size(items) - 1) AS stem"))
        .agg(sort_array(collect_list(element_at("items", -1))).alias("endings"))
        .where(size("endings") > 1)
    )
    num_pages = math.ceil(
        level.size
        / max(BROADCAST_BYTES.of(level.frame.sparkSession), _SMALLEST_PAGE_BYTES)
    )
    for page_index in range(num_pages):
        rows = prefix_classes_df.where(
            pmod(F.hash("stem"), num_pages) == page_index
        ).collect()
        if rows:
            yield [(row.stem, row.endings) for row in rows]


def _find_frequent_extensions(
    df: DataFrame, page: list[PrefixClass], is_frequent: Column
) -> MaterializedTable:
    """Materialize one page's frequent candidates, destroying its broadcast before the next page is fetched."""
    page_bc = df.sparkSession.sparkContext.broadcast(page)
    try:
        counts_df = df.mapInArrow(
            lambda batches: _count_partition_support(batches, page_bc.value),
            "items array<long>, holders long",
        )
        return store(
            counts_df.groupBy("items")
            .agg(F.sum("holders").alias("holders"))
            .where(is_frequent)
        )
    finally:
        page_bc.destroy()


def _count_partition_support(
    batches: Iterator[pa.RecordBatch], prefix_classes: list[PrefixClass]
) -> Iterator[pa.RecordBatch]:
    """Count the baskets in a partition that contain each candidate: a class's prefix plus two of its suffix items."""
    vocabulary = sorted(
        {item for prefix, suffixes in prefix_classes for item in (*prefix, *suffixes)}
    )
    item_index = {item: position for position, item in enumerate(vocabulary)}
    support_counts = [
        np.zeros((len(suffixes), len(suffixes)), np.int64)
        for _, suffixes in prefix_classes
    ]
    for batch in batches:
        bitmaps = _build_item_bitmaps(batch.column("items"), vocabulary)
        for (prefix, suffixes), counts in zip(prefix_classes, support_counts):
            prefix_bitmap = np.bitwise_and.reduce(
                bitmaps[[item_index[item] for item in prefix]], axis=0
            )
            itemset_bitmaps = (
                bitmaps[[item_index[item] for item in suffixes]] & prefix_bitmap
            )
            for i in range(len(suffixes) - 1):
                counts[i, i + 1 :] += np.bitwise_count(
                    itemset_bitmaps[i] & itemset_bitmaps[i + 1 :]
                ).sum(1, np.int64)
    candidates = (
        ([*prefix, suffixes[i], suffixes[j]], counts[i, j])
        for (prefix, suffixes), counts in zip(prefix_classes, support_counts)
        for i, j in zip(*counts.nonzero())
    )
    while chunk := list(islice(candidates, _ITEMSETS_PER_BATCH)):
        itemsets, basket_counts = zip(*chunk)
        yield pa.record_batch(
            {
                "items": pa.array(itemsets),
                "holders": pa.array(basket_counts, pa.int64()),
            }
        )


def _build_item_bitmaps(baskets: pa.ListArray, vocabulary: list[int]) -> np.ndarray:
    """Build one bitmap of 64-bit words per item, with a bit set for each basket that contains the item."""
    basket_ids, item_indices = get_membership_indices(baskets, pa.array(vocabulary))
    bitmaps = np.zeros((len(vocabulary), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (item_indices, basket_ids // 64),
        np.uint64(1) << (basket_ids % 64).astype(np.uint64),
    )
    return bitmaps
