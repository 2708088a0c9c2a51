"""Listing filters, snapshot deduplication and grouping keys for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from forecourt.functions.bands import DEFAULT_PRICE_BANDS, PriceBands
from forecourt.functions.numbers import is_finite
from forecourt.functions.text import trim
from forecourt.operators.ranking import first_row_per_group

CAR_COLUMNS = (
    "make_name",
    "model_name",
    "city",
    "year",
    "price",
    "daysonmarket",
    "description",
)

SNAPSHOT_KEY = ("listing_id", "scraped_at")
MODEL_KEY = ("make_name", "model_name")
MODEL_YEAR_KEY = ("make_name", "model_name", "year")
SEGMENT_KEY = ("city", "year", "band")

_NAME_COLUMNS = ("make_name", "model_name", "city")


def drop_incomplete_rows(cars_df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any required column and trim the name columns. A required price must be finite."""
    for column in required_columns:
        cars_df = cars_df.where(
            is_finite(column) if column == "price" else f"{column} IS NOT NULL"
        )
    existing_columns = cars_df.columns
    return cars_df.withColumns(
        {name: trim(name) for name in _NAME_COLUMNS if name in existing_columns}
    )


def with_band(cars_df: DataFrame, bands: PriceBands = DEFAULT_PRICE_BANDS) -> DataFrame:
    return cars_df.withColumn("band", bands.of("price"))


def filter_price_report_rows(listings_df: DataFrame) -> DataFrame:
    """Return the rows that are valid for the price report."""
    return drop_incomplete_rows(listings_df, "make_name", "model_name", "year", "price")


def filter_segment_report_rows(
    listings_df: DataFrame, bands: PriceBands = DEFAULT_PRICE_BANDS
) -> DataFrame:
    """Return the rows that are valid for the segment report, with their price ``band``."""
    return with_band(
        drop_incomplete_rows(listings_df, "city", "model_name", "year", "price"), bands
    )


def deduplicate_snapshots(listings_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per listing and crawl time. Rows sharing that key are duplicates, so only ``columns`` are compared."""
    return listings_df.select(*SNAPSHOT_KEY, *columns).distinct()


def get_latest_snapshots(listings_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot of each listing, projected to the snapshot key and ``columns``."""
    return first_row_per_group(
        listings_df.select(*SNAPSHOT_KEY, *columns),
        ["listing_id"],
        [desc("scraped_at")],
    )
