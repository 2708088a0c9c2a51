"""Joins between a large fact table and a lookup table that tolerate skewed join keys in the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from forecourt.limits import BROADCAST_BYTES
from forecourt.operators.skew import SALT_COLUMN, SkewProfile
from forecourt.scratch import MaterializedTable, store


def lookup_join(
    fact_df: DataFrame,
    lookup: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df`` with ``lookup``; ``how`` is inner, left, semi or anti.

    The lookup table is materialized and measured first. If it is small, it is broadcast to avoid shuffling
    the fact table. Otherwise both sides are shuffled, with hot keys salted across many partitions.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup join cannot be of type {how!r}")
    lookup_table = lookup if isinstance(lookup, MaterializedTable) else store(lookup)
    if lookup_table.size <= BROADCAST_BYTES.of(fact_df.sparkSession):
        joined_df = fact_df.join(broadcast(lookup_table.frame), list(keys), how)
    else:
        joined_df = _sort_merge_join(fact_df, lookup_table.frame, list(keys), how)
    return joined_df.select(*dict.fromkeys([*fact_df.columns, *joined_df.columns]))


def _sort_merge_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    skew = SkewProfile.measure(fact_df, keys)
    if skew.hot is not None:
        fact_df = skew.salted(fact_df, spark_partition_id())
        lookup_df = skew.copied(lookup_df)
        keys = [*keys, SALT_COLUMN]
    # The hint stops Spark from auto-broadcasting the table based on the small size of its compressed files.
    return fact_df.join(lookup_df.hint("merge"), keys, how).drop(SALT_COLUMN)
