"""Validate input file headers against the columns each report requires."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from forecourt.files import require_disjoint_paths
from forecourt.operators.parsing import PRICE_FIELDS, SEGMENT_FIELDS
from forecourt.plans.outcome import Outcome, job, publish
from forecourt.sources.headers import misplaced_columns, missing_columns, read_headers
from forecourt.sources.line_tables import file_id_of, piece_of, export_as_raw_pieces
from forecourt.sources.sinks import require_format

_REQUIRED_COLUMNS = {"price": PRICE_FIELDS, "segment": SEGMENT_FIELDS}
_LINE_TABLES = ("extract_lines", "price_lines", "segment_lines")


def inspect_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each non-empty file's ``path``, ``line_count`` and ``header`` (null if all its lines are blank)."""
    # If file_size is unused, Spark prunes its aggregate and falls back from hash to sort aggregation of all lines.
    non_empty_files = read_headers(spark, path, count_lines=True).where("file_size > 0")
    return non_empty_files.selectExpr("source AS path", "line_count", "header")


def validate_headers(file_headers: DataFrame, *keys: str) -> DataFrame:
    """Return a ``status`` per file and report, along with any missing or misplaced required columns."""
    report_checks = (
        struct(
            lit(report).alias("report"),
            missing_columns(required_columns).alias("missing_columns"),
            misplaced_columns(required_columns).alias("misplaced_columns"),
        )
        for report, required_columns in _REQUIRED_COLUMNS.items()
    )
    status = """CASE WHEN size(missing_columns) > 0 THEN 'missing'
                     WHEN size(misplaced_columns) > 0 THEN 'reordered' ELSE 'ok' END AS status"""
    check_results = file_headers.withColumn(
        "header", coalesce("header", array())
    ).select("*", inline(array(*report_checks)))
    return check_results.selectExpr(
        *keys, "report", status, "missing_columns", "misplaced_columns", "line_count"
    )


@job
def run_header_check(
    spark: SparkSession, input_path: str, output_path: str, file_format: str = "json"
) -> Outcome:
    """Validate each CSV file's header against the column names and positions the two reports require."""
    require_format(file_format)
    require_disjoint_paths(spark, input_path, output_path)
    return publish(
        validate_headers(inspect_files(spark, input_path), "path"),
        output_path,
        file_format,
    )


def input_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived file has each report's required columns in the expected order.

    The ``reordered`` status only affects reports that read columns by position.
    """

    def inspect_archive(table_name: str) -> DataFrame:
        part_files = inspect_files(
            spark, export_as_raw_pieces(spark, data_dir, table_name)
        )
        first_header = min_by(
            "header", when(col("header").isNotNull(), piece_of("path"))
        ).alias("header")
        by_file = part_files.groupBy(
            lit(table_name).alias("source"), file_id_of("path").alias("file_id")
        )
        return by_file.agg(first_header, F.sum("line_count").alias("line_count"))

    return validate_headers(
        reduce(DataFrame.unionByName, map(inspect_archive, _LINE_TABLES)),
        "source",
        "file_id",
    )
