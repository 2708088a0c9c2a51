"""Profile the raw extract: inferred types, missing values, and records dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    posexplode,
    split,
    when,
)

from forecourt.functions.csv_lines import null_if_missing
from forecourt.functions.numbers import DECIMAL_PATTERN, parse_integer
from forecourt.functions.text import trim
from forecourt.operators.listings import CAR_COLUMNS
from forecourt.plans.extract.cleaning import PRICE_INPUT, SEGMENT_INPUT, read_extract
from forecourt.sources.csv_files import CsvFiles
from forecourt.sources.line_tables import file_id_of, export_as_files

# One bit per type, narrowest first. A value's bitmask includes every type that can represent it.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def infer_types(extract: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits all of a column's values, per file and header position."""
    values = extract.records().select(
        file_id_of("source").alias("file_id"), posexplode("fields")
    )
    type_masks = (
        values.where(null_if_missing(col("col")).isNotNull())
        .groupBy("file_id", "pos")
        .agg(
            bit_and(_compatible_type_mask(col("col"))).alias("types"),
            count("*").alias("value_count"),
        )
    )
    columns = (
        extract.headers()
        .select(file_id_of("source").alias("file_id"), posexplode("header"))
        .distinct()
    )
    candidate_types = (
        when(col("types").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return columns.join(type_masks, ["file_id", "pos"], "left").select(
        "file_id",
        (col("pos") + 1).alias("position"),
        col("col").alias("column_name"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce("value_count", lit(0)).alias("value_count"),
    )


def _compatible_type_mask(value: Column) -> Column:
    integer = parse_integer(value, "bigint")
    text = trim(value)
    int_bit, bigint_bit, double_bit, boolean_bit = _TYPE_BITS.values()
    return (
        when(integer.between(-(2**31), 2**31 - 1), int_bit | bigint_bit | double_bit)
        .when(integer.isNotNull(), bigint_bit | double_bit)
        .when(text.rlike(DECIMAL_PATTERN + r"|^[+-]?(?i:inf|infinity)\z"), double_bit)
        .when(text.rlike(r"^(?i:true|false)\z"), boolean_bit)
        .otherwise(0)
    )


def profile_columns(extract: CsvFiles) -> DataFrame:
    """Compute record, missing and distinct counts, maximum length and most frequent value per column name."""
    cells = extract.records().select(
        "header", "fields", explode(array_distinct("header")).alias("column_name")
    )
    value = expr("fields[CAST(array_position(header, column_name) AS int) - 1]")
    frequencies = cells.groupBy(
        "column_name", null_if_missing(value).alias("value")
    ).agg(count("*").alias("copies"))
    # Include columns from files that have a header but no records.
    header_columns = extract.headers().select(
        explode("header").alias("column_name"), lit(0).cast("long").alias("copies")
    )
    return (
        frequencies.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("record_count"),
            expr("sum(IF(value IS NULL, copies, 0)) AS missing_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
            expr(
                "min(IF(value IS NULL, NULL, struct(-copies, value))).value AS top_value"
            ),
            expr("max(IF(value IS NULL, 0, copies)) AS top_count"),
        )
    )


def count_missing_patterns(records: DataFrame) -> DataFrame:
    """Count records per combination of missing columns and flag which cleaned inputs include them."""
    missing_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in sorted(CAR_COLUMNS))
    )
    patterns = records.groupBy(missing_columns.alias("missing_columns")).agg(
        count("*").alias("record_count")
    )
    missing_names = split("missing_columns", ",")
    return patterns.withColumns(
        {
            "in_price_input": ~arrays_overlap(missing_names, lit(list(PRICE_INPUT))),
            "in_segment_input": ~arrays_overlap(
                missing_names, lit(list(SEGMENT_INPUT))
            ),
        }
    )


def extract_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each column of each extract file.

    A price or year column inferred as ``string`` indicates a file with malformed values.
    """
    return infer_types(
        CsvFiles(spark, export_as_files(spark, data_dir, "extract_lines"))
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and distinct counts, maximum length and most frequent value for each extract column.

    Requiring a sparse column loses a lot of data, since cleaning drops every record where it is missing.
    """
    return profile_columns(
        CsvFiles(spark, export_as_files(spark, data_dir, "extract_lines"))
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extract records by their missing columns and flag whether each cleaning job keeps them."""
    return count_missing_patterns(
        read_extract(
            spark, export_as_files(spark, data_dir, "extract_lines"), CAR_COLUMNS
        )
    )
