"""Replay a stored table in batches or as a stream to backfill an incremental job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from forecourt.scratch import new_scratch_path
from forecourt.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, num_batches: int = REPLAY_BATCHES
) -> dict[str, DataFrame]:
    """Split ``df`` into equal intervals of ``timestamp_col``, keyed by batch name, oldest first."""
    timestamp = col(timestamp_col)
    min_micros, max_micros = df.agg(
        unix_micros(F.min(timestamp)), unix_micros(F.max(timestamp))
    ).first()
    min_micros, max_micros = min_micros or 0, max_micros or 0
    interval = (max_micros - min_micros) // num_batches + 1

    def filter_interval(start: int) -> DataFrame:
        return df.where(
            timestamp.between(
                timestamp_micros(lit(start)),
                timestamp_micros(lit(start + interval - 1)),
            )
        )

    return {
        f"{timestamp_col}-{start}-{interval}": filter_interval(start)
        for start in range(min_micros, min_micros + num_batches * interval, interval)
    }


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a full table as a stream of roughly ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into a scratch directory.
    """
    df = read_table(spark, data_dir, table)
    input_dir = table_path(data_dir, table)
    file_count = len(df.inputFiles())
    if file_count < num_batches:
        input_dir = new_scratch_path(spark, f"{table}_arrivals")
        file_count = num_batches * max(
            spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
        )
        df.repartition(file_count).write.parquet(input_dir)
    return read_file_stream(spark, input_dir, table, file_count // num_batches)
