"""Size thresholds at which a job switches from its fast path to a plan that scales to any size.

Each threshold is a Spark session setting. They affect only the execution plan, never the results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a broadcast lookup table. Larger tables use a salted join.
BROADCAST_BYTES = ConfigLimit("spark.forecourt.broadcastBytes", 64 << 20)

# Maximum rows that one task processes as a unit, e.g. graph edges, a group's prices or a file's lines.
MAX_ROWS_PER_TASK = ConfigLimit("spark.forecourt.taskRows", 250_000)

# Maximum size of a multiline CSV file read by one task. Larger files are first split at record boundaries.
WHOLE_FILE_BYTES = ConfigLimit("spark.forecourt.wholeFileBytes", 1 << 30)

# Maximum size of a stored table that a batch fully rewrites. For larger tables, it writes a delta.
REWRITE_BYTES = ConfigLimit("spark.forecourt.rewriteBytes", 1 << 30)


def get_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that uses all cores and keeps each task within ``MAX_ROWS_PER_TASK`` rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / MAX_ROWS_PER_TASK.of(spark)),
    )
