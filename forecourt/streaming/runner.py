"""Start streaming queries that write to tables, and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.scratch import new_scratch_path
from forecourt.session import defaults
from forecourt.sources.batch_store import BatchStore, Tables
from forecourt.sources.replay import replay_table

StreamStarter = Callable[[DataFrame, str], StreamingQuery]

# Word counts and deduplication state grow without bound, and Spark's default state store is on the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_append_stream(
    stream_df: DataFrame, folder: str, table: str, every: str | None
) -> StreamingQuery:
    """Append each row of a stream to the Parquet table ``<folder>/<table>``, exactly once."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{folder}/{table}")
    return _start_query(
        stream_df.sparkSession, writer, f"{folder}/_checkpoint/{table}", every
    )


def start_store_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[Tables, DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Apply each micro-batch to the tables under ``folder`` exactly once, using ``process_batch``.

    ``process_batch`` should read its batch only once, since every read re-executes the stream's operators.
    """
    store = BatchStore(stream_df.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply(
            f"stream-{batch_id}", lambda tables: process_batch(tables, batch_df)
        ):
            # The job stopped after committing this batch but before checkpointing it. Run a no-op
            # write so that the rows still update the streaming state.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return _start_query(
        stream_df.sparkSession, writer, f"{folder}/_checkpoint/store", every
    )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with defaults(spark, _ROCKSDB_STATE_CONFIG):
        return writer.option("checkpointLocation", checkpoint_path).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def replay(
    spark: SparkSession, data_dir: str, table: str, *start_fns: StreamStarter
) -> str:
    """Replay a full table through the given streaming queries and return their output directory."""
    stream_df = replay_table(spark, data_dir, table)
    folder = new_scratch_path(spark, "stream")
    # Every state partition costs a commit per batch, and Spark cannot coalesce small ones as it does in batch queries.
    with defaults(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        queries = [start_fn(stream_df, folder) for start_fn in start_fns]
    await_all(queries)
    return folder


def replay_and_read_report(
    spark: SparkSession, data_dir: str, table: str, *start_fns: StreamStarter
) -> DataFrame:
    """Replay a full table through the given streaming queries and return the resulting ``report`` table."""
    return BatchStore(spark, replay(spark, data_dir, table, *start_fns)).read("report")
