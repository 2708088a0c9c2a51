"""Read plain text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    min_by,
    monotonically_increasing_id,
    when,
)

from forecourt.functions.text import trim


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` under ``path``, with its ``source`` file, ``file_size`` and ``split_start``.

    Lines are split on line feeds only, so carriage returns inside fields are preserved.
    """
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS line",
        "_metadata.file_path AS source",
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split_start",
    )


def read_first_line(lines_df: DataFrame) -> str | None:
    """Return the first line of an arbitrary input file without a full scan."""
    row = lines_df.where("split_start = 0").select("line").first()
    return row.line if row else None


def get_header_lines(lines_df: DataFrame, count_lines: bool = False) -> DataFrame:
    """Return each file's first non-blank ``line``, with its ``source`` and ``file_size``.

    With ``count_lines``, the same pass computes each file's ``line_count``, and all-blank files get a null ``line``.
    """
    # ``collect_set`` makes Spark use hash aggregation. On its own, ``min_by`` on strings would sort all lines.
    file_size = array_max(collect_set("file_size"))
    is_header_candidate = (col("split_start") == 0) & (trim("line") != "")
    position = monotonically_increasing_id()
    agg_exprs = [file_size.alias("file_size"), min_by("line", "position").alias("line")]
    if count_lines:
        indexed_df = lines_df.withColumn(
            "position", when(is_header_candidate, position)
        )
        indexed_df = indexed_df.withColumn(
            "line", when(col("position").isNotNull(), col("line"))
        )
        agg_exprs.append(count("*").alias("line_count"))
    else:
        indexed_df = lines_df.where(is_header_candidate).withColumn(
            "position", position
        )
    return indexed_df.groupBy("source").agg(*agg_exprs)
