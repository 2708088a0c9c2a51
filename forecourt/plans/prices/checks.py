"""Data quality checks for price lines that comma splitting drops or parses incorrectly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from forecourt.operators.listings import MODEL_KEY
from forecourt.operators.parsing import parse_price_lines, with_header_flag
from forecourt.scratch import new_scratch_path
from forecourt.sources.sinks import write_table
from forecourt.sources.tables import read_table


def quarantine_price_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write every line rejected by the comma-separated report to ``quarantine_path``, with the reason."""
    validated = parse_price_lines(with_header_flag(lines)).withColumn(
        "reason", expr("IF(is_header, 'header', problem)")
    )
    rejects = validated.where("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )
    return write_table(rejects, quarantine_path)


def compare_readers(lines: DataFrame) -> DataFrame:
    """Compare each model's car count and mean price between comma splitting and CSV parsing.

    The two parsers can only differ on lines that contain a quote, so only those lines are parsed twice.
    """
    has_quote = col("line").contains('"')
    raw_lines = lines.select("line")
    split_rows = parse_price_lines(raw_lines).withColumns(
        {"by_split": lit(True), "by_csv": ~has_quote}
    )
    csv_rows = parse_price_lines(raw_lines.where(has_quote), quoted=True).withColumns(
        {"by_split": lit(False), "by_csv": lit(True)}
    )
    status = expr("""CASE WHEN split_count = 0 THEN 'only_csv'
                WHEN csv_count = 0 THEN 'only_split'
                WHEN split_count = csv_count THEN 'same_count'
                ELSE 'other_count' END""")
    return (
        split_rows.unionByName(csv_rows)
        .where("problem IS NULL")
        .groupBy(*MODEL_KEY)
        .agg(
            count_if("by_split").alias("split_count"),
            count_if("by_csv").alias("csv_count"),
            expr("avg(price) FILTER (WHERE by_split) AS split_avg_price"),
            expr("avg(price) FILTER (WHERE by_csv) AS csv_avg_price"),
        )
        .withColumn("status", status)
    )


def price_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the price lines rejected by the comma-separated report.

    Each row includes its file, line number and the first ``reason`` that applies: header, blank,
    too_few_fields, bad_price or bad_year.
    """
    return quarantine_price_lines(
        read_table(spark, data_dir, "price_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def price_reader_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's car count and mean price between comma splitting and CSV parsing.

    Comma splitting breaks quoted names that contain a comma. ``status`` identifies the affected models.
    """
    return compare_readers(read_table(spark, data_dir, "price_lines"))
