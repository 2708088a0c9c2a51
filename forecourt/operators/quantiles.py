"""Exact quantiles per group.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. This module instead
computes cumulative value counts and interpolates each quantile from the rows that cover its position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from forecourt.operators.ordered import OrderedGroups


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with its row count as ``copies``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("copies"))


def positions(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, skewed: bool = True
) -> DataFrame:
    """Add ``group_size`` and the cumulative count of ``smaller`` values in the group to the value counts."""
    ordered_groups = OrderedGroups.of(counts_df, keys, [value_col], skewed)
    return ordered_groups.with_total(
        col("copies"), "group_size", before="smaller"
    ).rows()


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    skewed: bool = True,
) -> DataFrame:
    """Compute each group's ``group_size`` and named quantiles from value counts, interpolating at position 1 + q(n - 1)."""

    def get_value_at(offset: Column) -> Column:
        return F.max(when(col("smaller") <= offset, col(value_col)))

    def interpolate(q: float) -> Column:
        offset = q * (col("group_size") - 1)
        low = get_value_at(floor(offset))
        high = get_value_at(ceil(offset))
        return low + (high - low) * (F.max(offset) % 1)

    return (
        positions(counts_df, keys, value_col, skewed)
        .groupBy(*keys)
        .agg(
            F.max("group_size").alias("group_size"),
            *(interpolate(q).alias(name) for name, q in quantiles.items()),
        )
    )
