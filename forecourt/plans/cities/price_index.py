"""City price index, adjusted for each city's mix of models and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, ln

from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import MODEL_YEAR_KEY, drop_incomplete_rows
from forecourt.scratch import store
from forecourt.sources.tables import read_listings


def fit_price_index(cars: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit log price as the sum of model-year and city fixed effects, using alternating means.

    Each iteration sweeps over data pre-aggregated to one row per city and model-year. Even a model-year
    with a third of all cars therefore has at most one row per city, and those rows are never shuffled to a
    single task. As long as the effects are small enough to broadcast, only partial sums are shuffled.
    """
    if num_iterations < 1:
        raise ValueError("At least one sweep is needed")
    aggregates = store(
        cars.where("price > 0")
        .groupBy("city", *MODEL_YEAR_KEY)
        .agg(
            count("*").alias("cars"),
            F.sum("price").alias("price_sum"),
            F.sum(ln("price")).alias("log_sum"),
        )
    )
    residual_sum = F.sum(col("log_sum") - col("cars") * col("effect"))
    car_count = F.sum("cars")
    with_effect = aggregates.frame.withColumn("effect", lit(0.0))
    for keys in [MODEL_YEAR_KEY, ("city",)] * num_iterations:
        effects = store(
            with_effect.groupBy(*keys).agg((residual_sum / car_count).alias("effect"))
        )
        with_effect = lookup_join(aggregates.frame, effects, keys)
    mean_price = F.sum("price_sum") / car_count
    city_totals = aggregates.frame.groupBy("city").agg(
        car_count.alias("car_count"), mean_price.alias("avg_price")
    )
    return city_totals.join(
        effects.frame.select("city", exp("effect").alias("price_index")), "city"
    )


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mix-adjusted price index and its unadjusted mean price.

    A city that mostly lists trucks has a high mean price even if comparable cars cost no more there.
    An index of 1.03 means that the same model and year costs about 3% more in that city.
    """
    return fit_price_index(
        drop_incomplete_rows(
            read_listings(spark, data_dir), "city", *MODEL_YEAR_KEY, "price"
        )
    )
