"""Skew detection and key salting for distributing groups evenly across partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.limits import MAX_ROWS_PER_TASK, get_num_partitions
from forecourt.scratch import store

SALT_COLUMN = "_salt"

_MAX_TASKS_PER_CORE = 32
_BUCKETS_PER_TASK = 16
_SALTED_PARTITIONS_PER_TASK = 8
# Buckets with fewer rows than this never cause a straggler task, whatever their share of the table.
_MIN_SKEW_ROWS = 1_000


@dataclass(frozen=True)
class SkewProfile:
    """The number of ``tasks`` a table needs and the ``hot`` key buckets that must be salted.

    Rows are counted per hash bucket of their keys. A bucket is hot if it holds more than half the average
    rows per task, so ``hot`` has fewer than two rows per task and is safe to broadcast. It is None if
    no bucket is hot.
    """

    bucket: Column
    tasks: int
    hot: DataFrame | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> SkewProfile:
        """Profile the key distribution in a single pass that reads only the key columns."""
        spark = df.sparkSession
        cores = spark.sparkContext.defaultParallelism
        max_tasks = max(
            _MAX_TASKS_PER_CORE * cores,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        typed_keys = (col(key).try_cast(df.schema[key].dataType) for key in keys)
        bucket = pmod(xxhash64(*typed_keys), _BUCKETS_PER_TASK * max_tasks)

        bucket_size = col("count")
        bucket_counts = store(
            df.groupBy(bucket.alias("_bucket")).count(),
            total=F.sum(bucket_size),
            largest=F.max(bucket_size),
        )
        total_rows = bucket_counts.figures["total"] or 0
        max_bucket_size = bucket_counts.figures["largest"] or 0
        num_tasks = min(get_num_partitions(spark, total_rows), max_tasks)
        skew_threshold = max(
            total_rows / num_tasks / 2, min(_MIN_SKEW_ROWS, MAX_ROWS_PER_TASK.of(spark))
        )
        if max_bucket_size <= skew_threshold:
            return cls(bucket, num_tasks, None)
        num_salts = ceil(
            bucket_size / total_rows * num_tasks * _SALTED_PARTITIONS_PER_TASK
        )
        return cls(
            bucket,
            num_tasks,
            bucket_counts.frame.where(bucket_size > skew_threshold).select(
                "_bucket", num_salts.alias("_salts")
            ),
        )

    def salted(self, df: DataFrame, salt_source: Column) -> DataFrame:
        """Add a salt column, derived from the numeric ``salt_source``, that splits each hot group.

        A retried task must produce the same salts, which rules out ``rand()``.
        """
        # Evaluate the salt source before the join, since Spark eliminates a sort directly below a join.
        with_salt_source = df.withColumn(SALT_COLUMN, salt_source)
        return (
            self._with_salts(with_salt_source)
            .withColumn(SALT_COLUMN, pmod(SALT_COLUMN, "_salts"))
            .drop("_salts")
        )

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per possible salt value of its group."""
        salt_values = sequence(lit(0), col("_salts") - 1)
        return (
            self._with_salts(df)
            .withColumn(SALT_COLUMN, explode(salt_values))
            .drop("_salts")
        )

    def parted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into non-hot and hot rows. All rows of a group end up on the same side."""
        return self._join_hot(df, "anti"), self._join_hot(df, "semi")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return self._join_hot(df, "left").fillna({"_salts": 1}).drop("_bucket")

    def _join_hot(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.hot), self.bucket == col("_bucket"), how)


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group holds too large a share of the rows for a single task."""
    return SkewProfile.measure(df, keys).hot is not None


def repartition_by_group(
    df: DataFrame,
    keys: Sequence[str],
    *columns: str,
    order: Sequence[str] = (),
    then: Callable[[DataFrame], DataFrame] | None = None,
    then_hot: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Select ``keys`` and ``columns`` and repartition by ``keys``, salting hot groups across partitions.

    Use this before tokenizing text. With many groups, a scan task sees too few rows of each for partial
    aggregation to help, and exploded words are far larger than the source text. Co-locating each group
    lets its words be fully aggregated before the next shuffle. Within a partition, each group's rows
    are sorted by ``order``.

    If given, ``then`` transforms the repartitioned rows and must process each group independently.
    It is applied to non-hot and hot groups separately, so only the hot groups' words are shuffled
    again. ``then_hot`` overrides it for the hot groups.
    """
    df = df.select(*keys, *columns)
    profile = SkewProfile.measure(df, keys)

    def repartition_and_sort(subset: DataFrame, use_salt: bool) -> DataFrame:
        if use_salt:
            # Salting by row ID spreads even identical rows. Sorting first keeps the IDs deterministic.
            sorted_df = subset.sortWithinPartitions(
                xxhash64(*subset.columns), *subset.columns
            )
            salted = profile.salted(sorted_df, xxhash64(monotonically_increasing_id()))
            repartitioned = salted.repartition(profile.tasks, *keys, SALT_COLUMN).drop(
                SALT_COLUMN
            )
        else:
            repartitioned = subset.repartition(profile.tasks, *keys)
        # Aggregating one group at a time improves CPU cache locality and makes the ranking sort cheaper.
        return repartitioned.sortWithinPartitions(xxhash64(*keys), *order)

    if then is None:
        return repartition_and_sort(df, use_salt=profile.hot is not None)
    if profile.hot is None:
        return then(repartition_and_sort(df, use_salt=False))
    non_hot_df, hot_df = profile.parted(df)
    return then(repartition_and_sort(non_hot_df, use_salt=False)).unionByName(
        (then_hot or then)(repartition_and_sort(hot_df, use_salt=True))
    )
