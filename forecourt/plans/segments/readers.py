"""Header-based and positional CSV readers for the segment report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnull, when

from forecourt.functions.bands import DEFAULT_PRICE_BANDS, PriceBands
from forecourt.functions.numbers import parse_decimal, parse_integer
from forecourt.functions.text import trim
from forecourt.operators.listings import with_band
from forecourt.operators.parsing import (
    SEGMENT_FIELDS,
    prevent_filter_pushdown,
    with_parsed_numbers,
)
from forecourt.sources.csv_files import CsvFiles


def read_cars_by_header(
    files: CsvFiles, bands: PriceBands = DEFAULT_PRICE_BANDS
) -> DataFrame:
    """Read all records by header. Names are not trimmed, invalid numbers become null, and null prices get the lowest band."""
    cars = with_parsed_numbers(files.by_name(SEGMENT_FIELDS).drop("source"))
    return with_band(cars, bands).fillna({"band": bands.labels[0]})


def read_cars_by_position(
    files: CsvFiles, bands: PriceBands = DEFAULT_PRICE_BANDS
) -> DataFrame:
    """Read records by position, keeping those with a valid price and valid or empty days (treated as zero).

    The year is an unvalidated string and the description is optional. Header rows are dropped because
    they have no valid price.
    """
    return filter_valid_cars(parse_records_by_position(files), bands)


def filter_valid_cars(
    parsed: DataFrame, bands: PriceBands = DEFAULT_PRICE_BANDS
) -> DataFrame:
    """Keep the valid records from ``parse_records_by_position`` and add their price band."""
    return with_band(parsed.drop("text").dropna(), bands)


def parse_records_by_position(files: CsvFiles) -> DataFrame:
    """Parse all records, setting invalid numbers to null. Rows without a price may be headers, so they keep ``text``."""
    num_fields = len(SEGMENT_FIELDS)
    city, year, price, model, days, description = (
        get("fields", position) for position in range(num_fields)
    )
    # Counting fields is expensive and only needed when the days field is empty.
    has_days = (days != "") | (col("field_count") >= num_fields - 1)
    parsed = files.by_position(num_fields).select(
        trim(city).alias("city"),
        trim(year).alias("year"),
        parse_decimal(price).alias("price"),
        trim(model).alias("model_name"),
        when(trim(days) == "", when(has_days, 0))
        .otherwise(parse_integer(days))
        .alias("daysonmarket"),
        description.alias("description"),
        "text",
    )
    return prevent_filter_pushdown(parsed).withColumn(
        "text", when(isnull("price"), col("text"))
    )
