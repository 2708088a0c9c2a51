"""Price analyses by model year. Window functions run on yearly aggregates, never on individual cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    expr,
    lag,
    last,
    ln,
    regr_slope,
    row_number,
    when,
)

from forecourt.operators.listings import (
    MODEL_KEY,
    MODEL_YEAR_KEY,
    filter_price_report_rows,
)
from forecourt.sources.tables import read_listings


def _aggregate_by_model_year(cars: DataFrame) -> DataFrame:
    return cars.groupBy(*MODEL_YEAR_KEY).agg(
        count("*").alias("car_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
    )


def roll_up_prices(cars: DataFrame) -> DataFrame:
    """Roll up price statistics by model year, model, make and overall. Subtotals reuse the yearly aggregates."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'model' WHEN 3 THEN 'make' ELSE 'total' END"
    )
    measures = {
        "car_count": F.sum("car_count"),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
        "avg_price": F.sum("price_sum") / F.sum("car_count"),
        "num_years": count_distinct("year"),
    }
    totals = (
        _aggregate_by_model_year(cars)
        .rollup(*MODEL_YEAR_KEY)
        .agg(level.alias("level"), *(col.alias(name) for name, col in measures.items()))
    )
    return totals.select("level", *MODEL_YEAR_KEY, *measures)


def compute_price_curves(cars: DataFrame) -> DataFrame:
    """Compare each model year's mean price with the model's previous and newest listed years."""
    year_window = Window.partitionBy(*MODEL_KEY).orderBy("year")
    unbounded_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean = F.col("avg_price")
    previous_year = lag("year").over(year_window)
    newest_mean = last(mean).over(unbounded_window)
    yearly_stats = cars.groupBy(*MODEL_YEAR_KEY).agg(
        count("*").alias("car_count"), avg("price").alias("avg_price")
    )
    return yearly_stats.withColumns(
        {
            "previous_year": previous_year,
            "change_per_year": (mean - lag(mean).over(year_window))
            / (F.col("year").cast("long") - previous_year),
            "share_of_newest": when(newest_mean > 0, mean / newest_mean),
        }
    )


def find_consecutive_year_ranges(cars: DataFrame) -> DataFrame:
    """Find each model's consecutive year ranges (gaps and islands). Year minus row number is constant in a range."""
    run_id = F.col("year").cast("long") - row_number().over(
        Window.partitionBy(*MODEL_KEY).orderBy("year")
    )
    return (
        _aggregate_by_model_year(cars)
        .withColumn("run", run_id)
        .groupBy(*MODEL_KEY, "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("car_count").alias("car_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .drop("run")
    )


def fit_depreciation(
    cars: DataFrame, year_range: tuple[int, int] = (1950, 2030), min_cars: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log price on model year for each model, in a single aggregation."""
    moments = (
        cars.where(F.col("year").between(*year_range) & (F.col("price") > 0))
        .groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("car_count"),
            F.min("year").alias("oldest_year"),
            F.max("year").alias("newest_year"),
            avg("year").alias("mean_year"),
            avg(ln("price")).alias("mean_log_price"),
            regr_slope(ln("price"), "year").alias("slope"),
        )
    )
    return moments.where(
        (F.col("car_count") >= min_cars) & expr("oldest_year < newest_year")
    ).selectExpr(
        *MODEL_KEY,
        "car_count",
        "newest_year",
        "exp(-slope) AS yearly_retention",
        "exp(mean_log_price + slope * (newest_year - mean_year)) AS newest_price",
    )


def price_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics at four aggregation levels, identified by ``level``: year, model, make and total."""
    return roll_up_prices(filter_price_report_rows(read_listings(spark, data_dir)))


def model_year_price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model year's mean price, annual change, and ratio to the newest year's mean price.

    The change is measured from the nearest earlier listed year and divided by the difference in years.
    """
    return compute_price_curves(
        filter_price_report_rows(read_listings(spark, data_dir))
    )


def model_year_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each model's years into consecutive ranges, such as 2015 to 2019, with car counts and price ranges."""
    return find_consecutive_year_ranges(
        filter_price_report_rows(read_listings(spark, data_dir))
    )


def model_depreciation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential depreciation curve for each model with enough cars.

    A ``yearly_retention`` of 0.88 means that a car one year older costs 88% as much. ``newest_price``
    is the fitted price for the newest model year.
    """
    return fit_depreciation(filter_price_report_rows(read_listings(spark, data_dir)))
