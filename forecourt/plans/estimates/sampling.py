"""A small weighted sample, stratified by segment, for trial runs and quick estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, least, lit, xxhash64

from forecourt.operators.listings import (
    SEGMENT_KEY,
    SNAPSHOT_KEY,
    deduplicate_snapshots,
    filter_segment_report_rows,
)
from forecourt.operators.ranking import top_k_per_group
from forecourt.sources.tables import read_listings


def sample_segments(
    cars: DataFrame, per_segment: int = 10, seed: int = 42
) -> DataFrame:
    """Sample up to ``per_segment`` snapshots per segment, with a ``weight`` that scales them to the full segment.

    The snapshots with the lowest seeded hash are selected, so the sample is deterministic for a given
    seed regardless of row order, partitioning or task retries.
    """
    snapshots = deduplicate_snapshots(cars, *SEGMENT_KEY, "price")
    sample_hash = xxhash64(lit(seed), *SNAPSHOT_KEY)
    segment_size = count("*")
    weights = snapshots.groupBy(*SEGMENT_KEY).agg(
        (segment_size / least(segment_size, lit(per_segment))).alias("weight")
    )
    sampled = top_k_per_group(
        snapshots, SEGMENT_KEY, [sample_hash, *SNAPSHOT_KEY], per_segment
    )
    return sampled.join(weights, list(SEGMENT_KEY)).select(*snapshots.columns, "weight")


def segment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten random snapshots per segment, weighted to represent the full segment."""
    return sample_segments(filter_segment_report_rows(read_listings(spark, data_dir)))
