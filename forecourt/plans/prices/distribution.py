"""Price distribution per model: extremes, quartiles and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct, when

from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    MODEL_KEY,
    MODEL_YEAR_KEY,
    SNAPSHOT_KEY,
    deduplicate_snapshots,
    filter_price_report_rows,
)
from forecourt.operators.quantiles import exact_quantiles, value_counts
from forecourt.operators.skew import is_skewed
from forecourt.scratch import materialize, store
from forecourt.sources.tables import read_listings


def find_price_extremes(cars: DataFrame) -> DataFrame:
    """Return each model's min and max price, with the number of tied rows and the first by snapshot key."""
    bounds = cars.groupBy(*MODEL_KEY).agg(
        F.min("price").alias("lowest"), F.max("price").alias("highest")
    )
    sides = expr(
        "array_compact(array(IF(price = lowest, 'min', NULL), IF(price = highest, 'max', NULL)))"
    )
    return (
        lookup_join(cars, bounds, MODEL_KEY)
        .where("price = lowest OR price = highest")
        .withColumn("side", explode(sides))
        .groupBy(*MODEL_KEY, "side", "price")
        .agg(
            count("*").alias("tied_rows"),
            F.min(struct(*SNAPSHOT_KEY, "year", "city")).alias("earliest"),
        )
        .select(
            *MODEL_KEY,
            "side",
            "price",
            "tied_rows",
            "earliest.listing_id",
            "earliest.year",
            "earliest.city",
        )
    )


def compute_price_quartiles(cars: DataFrame) -> DataFrame:
    """Compute the exact quartiles and median absolute deviation (MAD) of price per model."""
    price_counts = materialize(value_counts(cars, MODEL_KEY, "price"))
    skewed = is_skewed(price_counts, MODEL_KEY)
    probabilities = {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
    quartiles = store(
        exact_quantiles(price_counts, MODEL_KEY, "price", probabilities, skewed)
    )
    deviations = (
        lookup_join(price_counts, quartiles, MODEL_KEY)
        .groupBy(
            *MODEL_KEY, F.abs(col("price") - col("median_price")).alias("distance")
        )
        .agg(F.sum("copies").alias("copies"))
    )
    mad = exact_quantiles(
        deviations, MODEL_KEY, "distance", {"median_deviation": 0.5}, skewed
    ).drop("group_size")
    return quartiles.frame.withColumnRenamed("group_size", "car_count").join(
        mad, list(MODEL_KEY)
    )


def find_price_outliers(
    cars: DataFrame, iqr_multiplier: float = 1.5, min_group_size: int = 8
) -> DataFrame:
    """Return snapshots priced more than ``iqr_multiplier`` IQRs below Q1 or above Q3 of their model year."""
    price_counts = value_counts(
        deduplicate_snapshots(cars, *MODEL_YEAR_KEY, "price"), MODEL_YEAR_KEY, "price"
    )
    probabilities = {"q1_price": 0.25, "q3_price": 0.75}
    quartiles = exact_quantiles(
        price_counts,
        MODEL_YEAR_KEY,
        "price",
        probabilities,
        is_skewed(cars, MODEL_YEAR_KEY),
    )
    price = col("price")
    q1 = col("q1_price")
    q3 = col("q3_price")
    side = when(price < q1 - iqr_multiplier * (q3 - q1), "low").when(
        price > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    flagged = lookup_join(
        cars, quartiles.where(col("group_size") >= min_group_size), MODEL_YEAR_KEY
    ).withColumn("side", side)
    return deduplicate_snapshots(
        flagged.where("side IS NOT NULL"),
        *MODEL_YEAR_KEY,
        "price",
        *probabilities,
        "side",
    )


def model_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an example listing at each model's min and max price, for investigating suspicious values."""
    return find_price_extremes(filter_price_report_rows(read_listings(spark, data_dir)))


def model_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact quartiles and median absolute deviation of price.

    Unlike the mean, these are robust to placeholder prices such as 1 or 999999.
    """
    return compute_price_quartiles(
        filter_price_report_rows(read_listings(spark, data_dir))
    )


def price_outlier_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots priced outside the Tukey fences (1.5 * IQR) for their make, model and year.

    These rows determine the price report's minimum and maximum. Small groups are skipped.
    """
    return find_price_outliers(filter_price_report_rows(read_listings(spark, data_dir)))
