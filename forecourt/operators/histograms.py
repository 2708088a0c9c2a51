"""Price histograms for iterative fitting, split by whether a group fits in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import value_counts
from forecourt.scratch import materialize, store


class Histograms(NamedTuple):
    """``packed`` has one row per small group, with arrays of ascending ``prices`` and their counts (``copies``).

    ``spread`` has one row per large group and ``price``, or is None if there are no large groups.
    """

    packed: DataFrame
    spread: DataFrame | None


def build_price_histograms(df: DataFrame, keys: Sequence[str]) -> Histograms:
    """Count the occurrences of each distinct price per group.

    A fit may need dozens of iterations. A packed group runs them all in a single task, so only groups
    with too many distinct prices for one task incur a Spark job per iteration.
    """
    counts_df = materialize(value_counts(df, keys, "price"))
    large_groups = store(
        counts_df.groupBy(*keys)
        .count()
        .where(col("count") > MAX_ROWS_PER_TASK.of(df.sparkSession))
        .select(*keys)
    )
    small_groups_df = (
        lookup_join(counts_df, large_groups, keys, "anti")
        if large_groups.rows
        else counts_df
    )
    packed_df = (
        small_groups_df.groupBy(*keys)
        .agg(sort_array(collect_list(struct("price", "copies"))).alias("bins"))
        .selectExpr(*keys, "bins.price AS prices", "bins.copies AS copies")
    )
    return Histograms(
        packed_df,
        (
            materialize(lookup_join(counts_df, large_groups, keys, "semi"))
            if large_groups.rows
            else None
        ),
    )
