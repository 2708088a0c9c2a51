"""Price statistics after iterative sigma clipping, which removes outliers such as typos and placeholders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pandas_udf, sqrt

from forecourt.operators.histograms import build_price_histograms
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import MODEL_KEY, filter_price_report_rows
from forecourt.scratch import MaterializedTable, store
from forecourt.session import register_pickle_by_value
from forecourt.sources.tables import read_listings

register_pickle_by_value(__name__)

_RESULT_SCHEMA = {
    "kept_count": "bigint",
    "removed_count": "bigint",
    "rounds": "int",
    "min_price": "double",
    "max_price": "double",
    "avg_price": "double",
}

# Keep prices that are exactly on the threshold, regardless of floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-12


def clip_prices(cars: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Iteratively remove prices more than ``num_stddevs`` standard deviations from their model's mean."""
    if num_stddevs < 1:
        raise ValueError(
            "With less than one deviation, clipping could remove every price"
        )
    z_threshold = num_stddevs * _TOLERANCE_FACTOR

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_SCHEMA.items())
    )
    def clip_udf(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip(*hist, z_threshold) for hist in zip(prices, counts)],
            columns=list(_RESULT_SCHEMA),
        )

    packed, distributed = build_price_histograms(cars, MODEL_KEY)
    clipped = packed.select(
        *MODEL_KEY, clip_udf("prices", "copies").alias("result")
    ).select(*MODEL_KEY, "result.*")
    return (
        clipped
        if distributed is None
        else clipped.unionByName(_clip_distributed(distributed, z_threshold))
    )


def _clip(prices: np.ndarray, counts: np.ndarray, z_threshold: float) -> tuple:
    total, iterations = counts.sum(), 0
    while len(prices) > 1:
        # Scaling by a power of two is exact and prevents overflow when squaring extreme prices.
        _, exponent = np.frexp(np.abs(prices).max())
        scaled = np.ldexp(prices, -exponent) - np.ldexp(prices[0], -exponent)
        distance = np.abs(scaled - np.average(scaled, weights=counts))
        is_inlier = distance <= z_threshold * np.sqrt(
            (counts * distance**2).sum() / (counts.sum() - 1)
        )
        if is_inlier.all():
            break
        prices = prices[is_inlier]
        counts = counts[is_inlier]
        iterations = iterations + 1
    return (
        counts.sum(),
        total - counts.sum(),
        iterations,
        prices[0],
        prices[-1],
        prices @ (counts / counts.sum()),
    )


def _clip_distributed(price_counts: DataFrame, z_threshold: float) -> DataFrame:
    """Run sigma clipping with Spark aggregations. Inliers form a contiguous range, so state is one row per model."""
    inlier_aggs = (
        F.sum("copies").alias("kept_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    scale_factor = expr(
        "pow(2, least(floor(log2(greatest(abs(min_price), abs(max_price), 1e-300))), 1023))"
    )
    scaled = col("price") / scale_factor - col("min_price") / scale_factor
    scaled_mean = (F.sum(col("copies") * scaled) / F.sum("copies")).alias("centre")
    distance = F.abs(scaled - col("centre"))
    stddev = sqrt(
        F.sum(col("copies") * distance * distance)
        / greatest(F.sum("copies") - 1, lit(1))
    )

    def filter_to_bounds(bounds: MaterializedTable) -> DataFrame:
        return lookup_join(price_counts, bounds, MODEL_KEY).where(
            "price BETWEEN min_price AND max_price"
        )

    state = store(
        price_counts.groupBy(*MODEL_KEY).agg(
            *inlier_aggs, F.sum("copies").alias("total"), lit(0).alias("rounds")
        )
    )
    while True:
        state_with_mean = store(
            filter_to_bounds(state).groupBy(*state.frame.columns).agg(scaled_mean)
        )
        if not state.figures.get("shrunk", True):
            mean = (col("centre") + col("min_price") / scale_factor) * scale_factor
            result = state_with_mean.frame.withColumns(
                {"removed_count": expr("total - kept_count"), "avg_price": mean}
            )
            return result.select(*MODEL_KEY, *_RESULT_SCHEMA)
        prices = filter_to_bounds(state_with_mean)
        next_state = (
            lookup_join(
                prices,
                prices.groupBy(*MODEL_KEY).agg(
                    (z_threshold * stddev).alias("farthest")
                ),
                MODEL_KEY,
            )
            .where(distance <= col("farthest"))
            .groupBy(
                *MODEL_KEY, "total", "rounds", col("kept_count").alias("kept_before")
            )
            .agg(*inlier_aggs)
            .withColumn("rounds", expr("rounds + int(kept_count < kept_before)"))
        )
        state = store(next_state, shrunk=expr("bool_or(kept_count < kept_before)"))


def clipped_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's price statistics after sigma clipping removes outliers such as typos and placeholders.

    ``rounds`` counts the iterations that removed at least one price.
    """
    return clip_prices(filter_price_report_rows(read_listings(spark, data_dir)))
