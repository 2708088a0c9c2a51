"""Top-k row selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, row_number, xxhash64


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``. The leading hash lets the sort separate groups without comparing strings."""
    return (
        Window.partitionBy(xxhash64(*keys), *keys)
        if len(keys) > 1
        else Window.partitionBy(*keys)
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit both before and after the shuffle, so a group of any size shuffles at most
    ``k`` rows per task.
    """
    return df.withColumn(
        "rank", row_number().over(group_window(keys).orderBy(*order))
    ).where(col("rank") <= k)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_k_per_group(df, keys, order, 1).drop("rank")


def collect_in_rank_order(column: str) -> Column:
    """Return an aggregate expression that collects the non-null values of ``column`` into an array ordered by ``rank``."""
    entry_sql = f"IF({column} IS NULL, NULL, struct(rank, {column} AS value))"
    return expr(f"sort_array(collect_list({entry_sql})).value")
