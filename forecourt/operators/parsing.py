"""Parsers that turn price lines, segment lines and named string columns into typed car records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get, inline, split, struct

from forecourt.functions.csv_lines import decode_line
from forecourt.functions.numbers import parse_decimal, parse_integer
from forecourt.functions.text import strip_quotes, trim
from forecourt.operators.joins import lookup_join

PRICE_FIELDS = ("make_name", "model_name", "price", "year")
SEGMENT_FIELDS = ("city", "year", "price", "model_name", "daysonmarket", "description")

NUMBER_TYPES = {
    "daysonmarket": "int",
    "listing_id": "bigint",
    "price": "double",
    "year": "int",
}


def parse_number(column_name: str, text: Column | str) -> Column:
    """Parse ``text`` as the data type of ``column_name``; invalid values become null."""
    data_type = NUMBER_TYPES[column_name]
    return (
        parse_decimal(text) if data_type == "double" else parse_integer(text, data_type)
    )


def with_parsed_numbers(df: DataFrame) -> DataFrame:
    """Parse the string columns of ``df`` that are listed in ``NUMBER_TYPES``."""
    parsed_columns = {
        name: parse_number(name, name) for name in df.columns if name in NUMBER_TYPES
    }
    return prevent_filter_pushdown(df.withColumns(parsed_columns))


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below the parsing step.

    Spark pushes a filter below a projection by inlining the projected expression wherever the filter
    references it, which would parse each line many times. It does not push past a generator.
    """
    return df.select(inline(array(struct("*"))))


def with_header_flag(lines_df: DataFrame) -> DataFrame:
    """Add an ``is_header`` column that flags lines equal to the first line of their file."""
    headers_df = lines_df.where("line_no = 1").selectExpr("file_id", "line AS header")
    flagged_df = lookup_join(lines_df, headers_df, ["file_id"], "left").withColumn(
        "is_header", expr("line <=> header")
    )
    return flagged_df.drop("header")


def parse_price_lines(lines_df: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse each ``line``; add the four price fields, ``year_text`` and ``problem`` (first validation error, or null).

    Lines are parsed as CSV if ``quoted`` is true, and split on every comma otherwise.
    """
    fields_df = lines_df.withColumn(
        "fields", decode_line("line") if quoted else split("line", ",")
    )
    make, model, price, year = (
        get("fields", position) for position in range(len(PRICE_FIELDS))
    )
    parsed_df = fields_df.withColumns(
        {
            "make_name": trim(make),
            "model_name": trim(model),
            "price": parse_decimal(price),
            "year": parse_integer(year),
            "year_text": trim(year),
        }
    )
    validation_error = expr(
        """CASE WHEN size(fields) = 1 AND make_name = '' THEN 'blank'
                WHEN size(fields) < 4 THEN 'too_few_fields'
                WHEN price IS NULL THEN 'bad_price'
                WHEN year IS NULL THEN 'bad_year' END"""
    )
    return prevent_filter_pushdown(
        parsed_df.withColumn("problem", validation_error).drop("fields")
    )


def parse_segment_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` as one CSV record; add the six segment fields and ``problem`` (first validation error, or null)."""
    fields_df = lines_df.withColumn("fields", decode_line("line"))
    city, year, price, model, days, description = (
        get("fields", position) for position in range(len(SEGMENT_FIELDS))
    )
    parsed_df = fields_df.withColumns(
        {
            "city": trim(city),
            "year": parse_integer(year),
            "price": parse_decimal(price),
            "model_name": trim(model),
            "daysonmarket": parse_integer(days),
            "description": strip_quotes(trim(description)),
        }
    )
    validation_error = expr("""CASE WHEN size(fields) < 6 THEN 'too_few_fields'
                WHEN year IS NULL THEN 'bad_year'
                WHEN price IS NULL THEN 'bad_price'
                WHEN daysonmarket IS NULL THEN 'bad_days' END""")
    return prevent_filter_pushdown(
        parsed_df.withColumn("problem", validation_error).drop("fields")
    )
