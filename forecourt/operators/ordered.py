"""Running totals and lag/lead values within ordered groups of any size.

A plain window processes a whole group in one task, which is fine as long as there are no hot keys.
Skewed data is instead range-partitioned by group and sort order into evenly sized slices, so that a
hot key spans many slices. Windows run within each slice, and a summary of one or two rows per slice
carries state across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from forecourt.operators.ranking import group_window
from forecourt.scratch import store

_SLICE_COLUMN = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``. Each ``with_*`` method adds columns.

    ``placed`` holds the current rows, with each slice in one partition. ``source`` holds the same rows for the
    slice summaries, without the columns added since the last ``where``; it is None if there is only one slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    placed: DataFrame
    source: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        skewed: bool = True,
    ) -> OrderedGroups:
        """Partition ``df``, which must be unique on ``keys`` and ``order``. Pass ``skewed=False`` if no key is hot."""
        if skewed:
            # Range boundaries are sampled, so materialize the slices to keep them stable across reuse and retries.
            sliced_df = df.repartitionByRange(*keys, *order).withColumn(
                _SLICE_COLUMN, spark_partition_id()
            )
            materialized = store(sliced_df, last=F.max(_SLICE_COLUMN))
            df = materialized.frame
            if max_slice_id := materialized.figures["last"]:
                return cls(
                    tuple(keys),
                    tuple(order),
                    df.repartitionById(max_slice_id + 1, _SLICE_COLUMN),
                    df,
                )
        return cls(
            tuple(keys),
            tuple(order),
            df.withColumn(_SLICE_COLUMN, lit(0)).repartition(*keys),
            None,
        )

    def rows(self) -> DataFrame:
        return self.placed.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        filtered_df = self.placed.where(condition)
        return replace(
            self,
            placed=filtered_df,
            source=None if self.source is None else filtered_df,
        )

    def subdivided(self) -> OrderedGroups:
        """Split the groups further by promoting the first sort column to a grouping key."""
        return replace(self, keys=(*self.keys, self.order[0]), order=self.order[1:])

    def with_total(
        self, weight: Column, total: str, before: str | None = None
    ) -> OrderedGroups:
        """Add the sum of ``weight`` over the whole group as ``total``, and over its preceding rows as ``before``."""
        slice_window = self._in_slice().orderBy(*self.order)
        sums = {total: F.sum(weight).over(slice_window.rowsBetween(*_ALL_ROWS))}
        if before:
            sums[before] = zeroifnull(
                F.sum(weight).over(slice_window.rowsBetween(*_PRECEDING_ROWS))
            )
        # Add the sums in a single projection so that they share one sort and one window operator.
        df = self.placed.withColumns(sums)
        if self.source is None:
            return replace(self, placed=df)

        join_key = struct(_SLICE_COLUMN, *self.keys)
        key_window = Window.partitionBy(*self.keys)
        # Keep only the groups that cross a slice boundary, which leaves at most two rows per slice.
        boundary_df = (
            self.source.groupBy(_SLICE_COLUMN, *self.keys)
            .agg(F.sum(weight).alias("_share"))
            .select(
                join_key.alias("_place"),
                F.sum("_share")
                .over(key_window.orderBy(_SLICE_COLUMN).rowsBetween(*_PRECEDING_ROWS))
                .alias("_earlier"),
                F.sum("_share").over(key_window).alias("_total"),
                count("*").over(key_window).alias("_slices"),
            )
            .where("_slices > 1")
        )
        df = df.join(broadcast(boundary_df), join_key == col("_place"), "left")
        if before:
            df = df.withColumn(before, col(before) + zeroifnull("_earlier"))
        return replace(
            self,
            placed=df.withColumn(total, coalesce("_total", total)).drop(
                *boundary_df.columns
            ),
        )

    def with_previous(self, value: Column, name: str) -> OrderedGroups:
        """Add the nearest non-null ``value`` from the group's preceding rows."""
        return self._with_nearest(value, name, backwards=False)

    def with_next(self, value: Column, name: str) -> OrderedGroups:
        """Add the nearest non-null ``value`` from the group's following rows."""
        return self._with_nearest(value, name, backwards=True)

    def _with_nearest(self, value: Column, name: str, backwards: bool) -> OrderedGroups:
        direction, boundary_agg = (desc, F.min) if backwards else (asc, F.max)
        preceding_rows = (
            self._in_slice()
            .orderBy(*map(direction, self.order))
            .rowsBetween(*_PRECEDING_ROWS)
        )
        df = self.placed.withColumn(
            name, last(value, ignorenulls=True).over(preceding_rows)
        )
        if self.source is None:
            return replace(self, placed=df)

        group_key = struct(*self.keys)
        candidate = when(
            value.isNotNull(),
            struct(group_key.alias("group"), struct(*self.order), value.alias("value")),
        )
        preceding_slices = Window.orderBy(direction(_SLICE_COLUMN)).rowsBetween(
            *_PRECEDING_ROWS
        )
        # One row per slice: the last non-null value from the preceding slices, with its group key.
        carryover_df = (
            self.source.groupBy(_SLICE_COLUMN)
            .agg(boundary_agg(candidate).alias("_edge"))
            .select(
                _SLICE_COLUMN,
                last("_edge", ignorenulls=True).over(preceding_slices).alias("_handed"),
            )
        )
        fill_value = when(col("_handed.group") == group_key, col("_handed.value"))
        df = df.join(broadcast(carryover_df), _SLICE_COLUMN, "left").withColumn(
            name, coalesce(name, fill_value)
        )
        return replace(self, placed=df.drop("_handed"))

    def _in_slice(self) -> WindowSpec:
        return group_window([_SLICE_COLUMN, *self.keys])
