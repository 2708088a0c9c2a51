"""Two-stage jobs that clean the extract and build a report, and can resume between stages.

Cleaned files are written to ``<output>/cleaned`` and the report to ``<output>/report``. On completion,
the cleaning stage writes a marker file with a fingerprint of its input. A later run skips cleaning if
the marker matches, and reruns it if the extract has changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from forecourt import files
from forecourt.operators.listings import (
    filter_price_report_rows,
    filter_segment_report_rows,
)
from forecourt.operators.parsing import with_parsed_numbers
from forecourt.operators.price_totals import price_statistics
from forecourt.operators.tallies import summarise_segments
from forecourt.plans.extract import cleaning
from forecourt.plans.outcome import Counts, Outcome, job, log
from forecourt.scratch import new_scratch_path, materialize
from forecourt.sources.line_tables import export_as_files
from forecourt.sources.sinks import read_output, write_table


@job
def run_extract_to_price_report(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Clean the extract, build the flat price report from the cleaned files and write it as Parquet."""
    cleaned, cleaning_counts = _prepare_cleaned_input(
        spark, input_path, output_path, cleaning.PRICE_INPUT
    )
    report = price_statistics(filter_price_report_rows(with_parsed_numbers(cleaned)))
    return _write_report(report, "car_count", output_path, cleaning_counts)


@job
def run_extract_to_segment_report(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Clean the extract, build the segment report from the cleaned files and write it as Parquet."""
    cleaned, cleaning_counts = _prepare_cleaned_input(
        spark, input_path, output_path, cleaning.SEGMENT_INPUT
    )
    report = summarise_segments(
        materialize(filter_segment_report_rows(with_parsed_numbers(cleaned).dropna()))
    )
    return _write_report(report, "num_cars", output_path, cleaning_counts)


def _prepare_cleaned_input(
    spark: SparkSession, input_path: str, output_path: str, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    files.require_disjoint_paths(spark, input_path, output_path)
    cleaned_dir = f"{output_path}/cleaned"
    marker_path = f"{cleaned_dir}/_cleaned.json"
    input_fingerprint = {"columns": list(columns), **_fingerprint(spark, input_path)}
    marker = files.read_marker(spark, marker_path)
    if marker and marker["made_from"] == input_fingerprint:
        log.info("%s is up to date; cleaning is skipped", cleaned_dir)
    else:
        marker = {
            "made_from": input_fingerprint,
            "counts": cleaning.clean(spark, input_path, cleaned_dir, columns).counts,
        }
        files.write_marker(spark, marker_path, marker)
    return (
        read_output(
            spark, cleaned_dir, "csv", ", ".join(f"{name} string" for name in columns)
        ),
        marker["counts"],
    )


def _fingerprint(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the number of files under ``path`` and a digest of their paths, sizes and modification times."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return (
        files.list_files(spark, path)
        .agg(count("*").alias("files"), digest.alias("digest"))
        .first()
        .asDict()
    )


def _write_report(
    report: DataFrame,
    car_count_column: str,
    output_path: str,
    cleaning_counts: dict[str, int],
) -> Outcome:
    counts = Counts()
    output_df = write_table(
        counts.of(report, "result_rows", parsed_rows=car_count_column),
        f"{output_path}/report",
    )
    return Outcome(output_df, cleaning_counts | counts.taken())


def extract_to_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flat price report from the archived extract using the resumable two-stage job."""
    extract_path = export_as_files(spark, data_dir, "extract_lines")
    return run_extract_to_price_report(
        spark, extract_path, new_scratch_path(spark, "price_run")
    ).rows


def extract_to_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment report from the archived extract using the resumable two-stage job."""
    extract_path = export_as_files(spark, data_dir, "extract_lines")
    return run_extract_to_segment_report(
        spark, extract_path, new_scratch_path(spark, "segment_run")
    ).rows
