"""Export line tables as text files, split into pieces that tasks can process independently.

A line table has one row per physical line: ``file_id``, ``line_no`` and ``line``, where line 1 is the
header. Large files are split into pieces that each start with the header and end on a record
boundary, so no single task reads or writes a large share of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    pmod,
    regexp_substr,
    when,
    xxhash64,
)

from forecourt.functions.csv_lines import ends_in_quotes
from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.operators.joins import lookup_join
from forecourt.scratch import new_scratch_path, store
from forecourt.sources.tables import read_table, ensure_min_parallelism

# Files up to this many lines are not worth splitting, regardless of their share of the table.
_SHORT_FILE_LINES = 20_000
# Spark assigns small files to tasks by count rather than size, so pieces must be small to balance the load.
_PIECES_PER_CORE = 8


def export_as_files(
    spark: SparkSession, data_dir: str, table: str, multiline: bool = True
) -> str:
    """Export a line table as text files in the shared scratch directory and return the output path."""
    output_dir = new_scratch_path(spark, table)
    write_files(read_table(spark, data_dir, table), output_dir, multiline)
    return output_dir


def export_as_unordered_lines(spark: SparkSession, data_dir: str, table: str) -> str:
    """Like ``export_as_files``, but unsorted, for jobs that parse each line independently."""
    output_dir = new_scratch_path(spark, table)
    ensure_min_parallelism(
        read_table(spark, data_dir, table).select("line")
    ).write.text(output_dir)
    return output_dir


def export_as_raw_pieces(spark: SparkSession, data_dir: str, table: str) -> str:
    """Like ``export_as_files``, but split at any line without repeating headers, so pieces concatenate to the original."""
    output_dir = new_scratch_path(spark, table)
    blocks_df = _assign_blocks(
        read_table(spark, data_dir, table), MAX_ROWS_PER_TASK.of(spark)
    )
    _write_in_order(blocks_df.withColumn("piece", col("block")), output_dir)
    return output_dir


def write_files(lines_df: DataFrame, output_dir: str, multiline: bool = True) -> None:
    """Write a line table as text files under ``<output_dir>/file_id=<id>/piece=<n>``.

    If ``multiline`` is false, a file may be split after any line.
    """
    spark = lines_df.sparkSession
    total_lines, max_file_lines = lines_df.agg(count("*"), F.max("line_no")).first()
    max_task_rows = MAX_ROWS_PER_TASK.of(spark)
    lines_per_core = max(
        _SHORT_FILE_LINES, total_lines // spark.sparkContext.defaultParallelism
    )
    if (max_file_lines or 0) <= min(max_task_rows, lines_per_core):
        _write_in_order(
            _assign_blocks(lines_df, max_task_rows).withColumn("piece", col("block")),
            output_dir,
        )
    else:
        blocks_df = _assign_blocks(
            lines_df, min(max_task_rows, lines_per_core // _PIECES_PER_CORE)
        )
        write_pieces(
            blocks_df,
            lines_df.where("line_no = 1").select("file_id", "line"),
            output_dir,
            multiline,
        )


def write_pieces(
    blocks_df: DataFrame, headers_df: DataFrame, output_dir: str, multiline: bool = True
) -> None:
    """Write roughly one piece per block of lines, moving each split point forward to a record boundary.

    ``block`` orders the blocks within a file and ``line_no`` the lines within a block. ``headers_df``
    holds the header ``line`` for each ``file_id``, which is prepended to every piece after the first.
    """
    splits = store(_plan_splits(blocks_df, multiline))
    is_before_split = coalesce(col("line_no") <= col("cut_after"), lit(False))
    body_df = lookup_join(blocks_df, splits, ["file_id", "block"]).withColumn(
        "piece", col("piece") - is_before_split.cast("int")
    )
    repeated_headers_df = (
        splits.frame.where("piece > 0")
        .select("file_id", "piece")
        .distinct()
        .join(headers_df, "file_id")
    )
    _write_in_order(
        body_df.unionByName(repeated_headers_df, allowMissingColumns=True), output_dir
    )


def file_id_of(path: Column | str) -> Column:
    """Extract the file ID from a path written by this module, falling back to a hash for any other path."""
    parsed_id = regexp_substr(
        path, lit(r"(?<=/file_id=)-?[0-9]+(?=/piece=[0-9]+/[^/]+\z)")
    )
    return coalesce(parsed_id.try_cast("bigint"), xxhash64(path))


def piece_of(path: Column | str) -> Column:
    """Extract the piece number from a path written by this module."""
    return regexp_substr(path, lit(r"(?<=/piece=)[0-9]+(?=/[^/]+\z)")).cast("bigint")


def _assign_blocks(lines_df: DataFrame, lines_per_block: int) -> DataFrame:
    return lines_df.withColumn("block", expr(f"(line_no - 1) div {lines_per_block}"))


def _plan_splits(blocks_df: DataFrame, multiline: bool) -> DataFrame:
    """For each block, return the piece that starts in it and the last line of the previous piece.

    Whether a block starts inside a quoted field depends on all preceding lines. However, a line can
    only preserve the quote state, toggle it, or reset it to a fixed value, and the same holds for a
    block. Blocks are therefore aggregated independently, and only their summaries are scanned in order.
    """
    line, line_no = col("line"), col("line_no")
    transitions_df = blocks_df.select(
        "file_id",
        "block",
        "line_no",
        (
            ends_in_quotes(line, starts_in_quotes=False) if multiline else lit(False)
        ).alias("opens"),
        (
            ends_in_quotes(line, starts_in_quotes=True) if multiline else lit(False)
        ).alias("stays_open"),
    )
    opens = col("opens")
    stays_open = col("stays_open")
    summaries_df = transitions_df.groupBy("file_id", "block").agg(
        F.max(when(opens == stays_open, line_no)).alias("settled_at"),
        max_by(opens.cast("int"), when(opens == stays_open, line_no)).alias(
            "settled_as"
        ),
        collect_list(when(opens & ~stays_open, line_no)).alias("flipped_at"),
        F.min(when(~stays_open, line_no)).alias("first_record_end"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    cumulative_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flip_count = expr(
        "size(filter(flipped_at, at -> settled_at IS NULL OR at > settled_at))"
    )
    last_reset_offset = last(
        expr("settled_as + flips - flips_so_far"), ignorenulls=True
    ).over(cumulative_window)
    return (
        summaries_df.withColumn("flips", flip_count)
        .withColumn("flips_so_far", F.sum("flips").over(cumulative_window))
        .withColumn(
            "ends_open",
            pmod(coalesce(last_reset_offset, lit(0)) + col("flips_so_far"), 2) == 1,
        )
        .withColumn("starts_open", lag("ends_open", 1, False).over(file_window))
        .select(
            "file_id",
            "block",
            when(col("starts_open"), col("first_record_end")).alias("cut_after"),
            (
                count_if(expr("NOT starts_open OR first_record_end IS NOT NULL")).over(
                    cumulative_window
                )
                - 1
            ).alias("piece"),
        )
    )


def _write_in_order(lines_df: DataFrame, output_dir: str) -> None:
    sorted_df = lines_df.repartition("file_id", "piece").sortWithinPartitions(
        "file_id", "piece", "block", "line_no"
    )
    # Disable maxRecordsPerFile, which could split a piece in the middle of a CSV record.
    writer = sorted_df.select("file_id", "piece", "line").write.option(
        "maxRecordsPerFile", 0
    )
    writer.partitionBy("file_id", "piece").text(output_dir)
