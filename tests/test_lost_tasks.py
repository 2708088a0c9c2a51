"""Test results and row counts when tasks fail after processing their rows and are retried."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from forecourt.scratch import store
from forecourt.statements import load_statements


def inject_task_failure(df: DataFrame) -> DataFrame:
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost for the test")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_store_counts_each_row_once_after_task_retry(spark):
    stored = store(
        inject_task_failure(spark.range(100, numPartitions=2)), total=F.sum("id")
    )
    assert (stored.rows, stored.frame.count(), stored.figures["total"]) == (
        100,
        100,
        4950,
    )
