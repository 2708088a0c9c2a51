"""Additional breakdowns of the segment metrics: subtotals and slow-moving listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from forecourt.functions.numbers import rounded_mean
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    SEGMENT_KEY,
    drop_incomplete_rows,
    get_latest_snapshots,
    filter_segment_report_rows,
    with_band,
)
from forecourt.scratch import materialize
from forecourt.sources.tables import read_listings


def cube_segments(cars: DataFrame) -> DataFrame:
    """Cube the metrics by city, year and band, pre-aggregating so that only totals are expanded eightfold."""
    per_model = cars.groupBy(*SEGMENT_KEY, "model_name").agg(
        count("*").alias("cars"),
        F.sum("daysonmarket").alias("days_sum"),
        count("daysonmarket").alias("days_count"),
    )
    return per_model.cube(*SEGMENT_KEY).agg(
        count_distinct("model_name").alias("num_models"),
        F.sum("cars").alias("num_cars"),
        rounded_mean(F.sum("days_sum"), F.sum("days_count")).alias("avg_daysonmarket"),
    )


def find_slow_movers(listings: DataFrame, factor: int = 2) -> DataFrame:
    """Return listings whose latest days on market exceed ``factor`` times their segment's mean."""
    latest = get_latest_snapshots(
        listings, "city", "year", "price", "daysonmarket"
    ).where("daysonmarket >= 0")
    valid_listings = with_band(drop_incomplete_rows(latest, "city", "year", "price"))
    cars = materialize(
        valid_listings.select("listing_id", *SEGMENT_KEY, "daysonmarket")
    )
    totals = cars.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("segment_cars"), F.sum("daysonmarket").alias("days_sum")
    )
    return (
        lookup_join(cars, totals, SEGMENT_KEY)
        .where(f"daysonmarket > {factor} * days_sum div segment_cars")
        .withColumn("segment_avg_days", expr("days_sum / segment_cars"))
        .drop("days_sum")
    )


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model count, car count and mean days on market for every grouping set of city, year and band.

    A null dimension marks a subtotal over that column. Each model is counted once per subtotal, even if
    it appears in several of the subtotal's segments.
    """
    return cube_segments(filter_segment_report_rows(read_listings(spark, data_dir)))


def slow_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose latest snapshot has more than twice their segment's mean days on market."""
    return find_slow_movers(read_listings(spark, data_dir))
