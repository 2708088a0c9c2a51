"""Concatenate each segment's descriptions into chunks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from forecourt.operators.listings import (
    SEGMENT_KEY,
    SNAPSHOT_KEY,
    filter_segment_report_rows,
)
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.skew import is_skewed
from forecourt.sources.tables import read_listings


def chunk_descriptions(cars: DataFrame, piece_size: int = 1000) -> DataFrame:
    """Concatenate each segment's descriptions in listing order, space-separated, ``piece_size`` per chunk.

    Duplicate snapshots are collapsed into one row with a count and only expanded within each chunk, so
    no row holds more than one chunk, regardless of segment size or the number of duplicates.
    """
    snapshots = cars.groupBy(*SEGMENT_KEY, *SNAPSHOT_KEY, "description").agg(
        count("description").alias("copies")
    )
    ordered = OrderedGroups.of(
        snapshots, SEGMENT_KEY, SNAPSHOT_KEY, is_skewed(cars, SEGMENT_KEY)
    )
    with_offsets = ordered.with_total(col("copies"), "total", before="start").rows()

    start = col("start")
    end = col("start") + col("copies")
    chunk_id = col("piece")
    chunk_ids = when(
        start < end, sequence(floor(start / piece_size), floor((end - 1) / piece_size))
    )
    copies_in_chunk = least(end, (chunk_id + 1) * piece_size) - greatest(
        start, chunk_id * piece_size
    )
    chunk_entry = when(col("repeats") > 0, struct("start", "repeats", "description"))
    descriptions = flatten(
        transform(
            "parts", lambda entry: array_repeat(entry["description"], entry["repeats"])
        )
    )
    return (
        # Assign snapshots without a description to chunk 0. They add no text but ensure that the chunk exists.
        with_offsets.withColumn("piece", explode(coalesce(chunk_ids, array(lit(0)))))
        .withColumn("repeats", greatest(copies_in_chunk, lit(0)).cast("int"))
        .groupBy(*SEGMENT_KEY, chunk_id.cast("int").alias("piece"))
        .agg(
            F.sum("repeats").cast("int").alias("description_count"),
            sort_array(collect_list(chunk_entry)).alias("parts"),
        )
        .select(
            *SEGMENT_KEY,
            "piece",
            "description_count",
            array_join(descriptions, " ").alias("all_descriptions"),
        )
    )


def segment_description_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's concatenated descriptions, for downstream tools that need the full text.

    The text is split into numbered chunks of 1000 descriptions so that row size does not grow with the segment.
    """
    return chunk_descriptions(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )
