"""Clean the raw extract into report inputs, or load it as a typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, size, sort_array

from forecourt.files import require_disjoint_paths
from forecourt.functions.csv_lines import null_if_missing
from forecourt.functions.text import trim
from forecourt.operators.listings import CAR_COLUMNS, with_band
from forecourt.operators.parsing import (
    NUMBER_TYPES,
    parse_number,
    prevent_filter_pushdown,
)
from forecourt.plans.outcome import Counts, Outcome, job
from forecourt.scratch import new_scratch_path
from forecourt.sources.csv_files import CsvFiles
from forecourt.sources.line_tables import file_id_of, export_as_files
from forecourt.sources.sinks import write_table

# Columns of the two cleaned datasets, in output order.
PRICE_INPUT = ("model_name", "make_name", "year", "price")
SEGMENT_INPUT = ("city", "year", "price", "daysonmarket", "description", "model_name")


def read_extract(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``source`` and the given columns of the extract as raw strings, with missing values as null."""
    records = CsvFiles(spark, path).by_name(columns)
    return prevent_filter_pushdown(
        records.withColumns({name: null_if_missing(col(name)) for name in columns})
    )


def clean(
    spark: SparkSession, input_path: str, output_path: str, columns: Sequence[str]
) -> Outcome:
    """Write records with no missing values in ``columns`` as CSV with a header, overwriting existing output.

    Values are not trimmed or validated, so free text reaches the reports unchanged.
    """
    require_disjoint_paths(spark, input_path, output_path)
    counts = Counts()
    raw_df = counts.of(
        read_extract(spark, input_path, columns).drop("source"), "raw_rows"
    )
    output_df = write_table(
        counts.of(raw_df.dropna(), "cleaned_rows"), output_path, "csv"
    )
    return Outcome(output_df, counts.taken())


@job
def run_price_cleaning(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Select the price report's four input columns from a raw CSV extract and drop incomplete rows."""
    return clean(spark, input_path, output_path, PRICE_INPUT)


@job
def run_segment_cleaning(
    spark: SparkSession, input_path: str, output_path: str
) -> Outcome:
    """Select the segment report's six input columns from a raw CSV extract and drop incomplete rows."""
    return clean(spark, input_path, output_path, SEGMENT_INPUT)


def typed_records(records: DataFrame) -> DataFrame:
    """Trim names and parse numbers. Invalid numbers become null and their columns are listed in ``bad_columns``."""
    parsed_df = records.withColumns(
        {f"parsed_{name}": parse_number(name, name) for name in NUMBER_TYPES}
    )
    parse_failures = (
        expr(f"IF({name} IS NOT NULL AND parsed_{name} IS NULL, '{name}', NULL)")
        for name in NUMBER_TYPES
    )
    typed_df = parsed_df.select(
        file_id_of("source").alias("file_id"),
        col("parsed_listing_id").alias("listing_id"),
        *(trim(name).alias(name) for name in ("make_name", "model_name", "city")),
        *(
            col(f"parsed_{name}").alias(name)
            for name in ("year", "price", "daysonmarket")
        ),
        "description",
        sort_array(array_compact(array(*parse_failures))).alias("bad_columns"),
    )
    return with_band(typed_df).select(
        "file_id", "listing_id", *CAR_COLUMNS, "band", "bad_columns"
    )


@job
def run_typed_load(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Load the extract into a Parquet table without dropping any records, overwriting existing output."""
    require_disjoint_paths(spark, input_path, output_path)
    counts = Counts()
    typed_df = typed_records(
        read_extract(spark, input_path, ["listing_id", *CAR_COLUMNS])
    )
    has_bad_values = (size("bad_columns") > 0).cast("int")
    output_df = write_table(
        counts.of(typed_df, "result_rows", rows_with_bad_values=has_bad_values),
        output_path,
    )
    return Outcome(output_df, counts.taken())


def clean_price_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived extract to produce the price report's input.

    Records missing a model, make, year or price are dropped. The rest keep those four values as
    raw strings and are read back from the output CSV.
    """
    extract_path = export_as_files(spark, data_dir, "extract_lines")
    return run_price_cleaning(
        spark, extract_path, new_scratch_path(spark, "price_input")
    ).rows


def clean_segment_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived extract to produce the segment report's input.

    Records missing any of the report's six columns are dropped. The rest are read back from the output
    CSV; quotes, commas and line breaks in descriptions survive the round trip.
    """
    extract_path = export_as_files(spark, data_dir, "extract_lines")
    return run_segment_cleaning(
        spark, extract_path, new_scratch_path(spark, "segment_input")
    ).rows


def extract_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived extract into a typed Parquet table without dropping any records.

    A number that fails to parse becomes null and its column is listed in ``bad_columns``, which
    distinguishes it from a missing value.
    """
    extract_path = export_as_files(spark, data_dir, "extract_lines")
    return run_typed_load(
        spark, extract_path, new_scratch_path(spark, "typed_extract")
    ).rows
