"""Fit price bands per model year with one-dimensional k-medians, initialized from the fixed band boundaries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, transform

from forecourt.functions.bands import DEFAULT_PRICE_BANDS, PriceBands
from forecourt.functions.numbers import is_positive, whole_part
from forecourt.operators.histograms import build_price_histograms
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import positions
from forecourt.scratch import materialize
from forecourt.session import register_pickle_by_value
from forecourt.sources.tables import read_listings

register_pickle_by_value(__name__)

_RESULT_SCHEMA = {
    "year": "int",
    "band": "string",
    "centre": "double",
    "car_count": "bigint",
    "min_price": "double",
    "max_price": "double",
}


def fit_bands(
    listings: DataFrame, initial_bands: PriceBands = DEFAULT_PRICE_BANDS
) -> DataFrame:
    """Reassign each year's truncated prices to the band with the nearest median until convergence.

    Ties go to the lower band, and empty bands are dropped permanently.
    """

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for year, prices, counts, bands in batch.itertuples(index=False):
                yield _fit(prices, counts, bands).assign(year=year)[
                    list(_RESULT_SCHEMA)
                ]

    valid_listings = listings.where(col("year").isNotNull() & is_positive("price"))
    packed, distributed = build_price_histograms(
        valid_listings.withColumn("price", whole_part(col("price"))), ["year"]
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_SCHEMA.items()
    )
    fitted = packed.withColumn(
        "bands", transform("prices", initial_bands.of)
    ).mapInPandas(fit_partition, schema)
    return (
        fitted
        if distributed is None
        else fitted.unionByName(_fit_bands_distributed(distributed, initial_bands))
    )


def _fit(prices: np.ndarray, counts: np.ndarray, bands: np.ndarray) -> pd.DataFrame:
    cumulative_counts = np.cumsum(counts)
    first_idx = np.flatnonzero(np.r_[True, bands[1:] != bands[:-1]])
    labels = bands[first_idx]
    while True:
        last_idx = np.r_[first_idx[1:], len(prices)] - 1
        counts_below = cumulative_counts[first_idx] - counts[first_idx]
        band_sizes = cumulative_counts[last_idx] - counts_below
        centres = prices[
            np.searchsorted(cumulative_counts, counts_below + (band_sizes + 1) // 2)
        ]
        # Each median stays in its own band, so no band becomes empty once the initial medians are computed.
        new_first_idx = np.r_[
            0, np.searchsorted(prices, _midpoints(centres), side="right")
        ]
        if np.array_equal(new_first_idx, first_idx):
            bounds = {"min_price": prices[first_idx], "max_price": prices[last_idx]}
            return pd.DataFrame(
                {"band": labels, "centre": centres, "car_count": band_sizes, **bounds}
            )
        first_idx = new_first_idx


def _midpoints(centres: np.ndarray) -> np.ndarray:
    lower, upper = centres[:-1], centres[1:]
    return np.minimum(lower / 2 + upper / 2, np.nextafter(upper, 0))


def _fit_bands_distributed(
    price_counts: DataFrame, initial_bands: PriceBands
) -> DataFrame:
    """Run k-medians with Spark aggregations. Prices are ranked once, so each median is a lookup by rank."""
    ranked_prices = materialize(positions(price_counts, ["year"], "price"))
    nearest_band = expr(
        "array_min(transform(centres, c -> struct(abs(price - c.centre), c.centre, c.band))).band"
    )
    bands = _summarize_bands(ranked_prices, initial_bands.of("price"))
    while True:
        centres = bands.groupBy("year").agg(
            collect_list(struct("centre", "band")).alias("centres")
        )
        new_bands = _summarize_bands(
            lookup_join(ranked_prices, centres, ["year"]), nearest_band
        )
        if new_bands.exceptAll(bands).isEmpty():
            return new_bands.select(*_RESULT_SCHEMA)
        bands = new_bands


def _summarize_bands(ranked_prices: DataFrame, band: Column) -> DataFrame:
    assigned = ranked_prices.withColumn("band", band)
    ranges = assigned.groupBy("year", "band").agg(
        F.sum("copies").alias("car_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        expr("min(smaller) + (sum(copies) + 1) div 2 AS middle"),
    )
    medians = lookup_join(assigned, ranges, ["year", "band"]).where(
        "middle > smaller AND middle <= smaller + copies"
    )
    return materialize(
        medians.withColumnRenamed("price", "centre").select(*_RESULT_SCHEMA)
    )


def fitted_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit price bands to each model year's price distribution and return their medians and ranges.

    The fixed boundaries are uninformative for old cars, nearly all of which fall into one band.
    """
    return fit_bands(read_listings(spark, data_dir))
