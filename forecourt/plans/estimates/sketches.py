"""Approximate distinct counts, quantiles and frequent words using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from forecourt.functions.text import STANDARD_TOKENIZER, WordTokenizer
from forecourt.operators.listings import (
    SEGMENT_KEY,
    drop_incomplete_rows,
    filter_price_report_rows,
    filter_segment_report_rows,
    with_band,
)
from forecourt.operators.skew import repartition_by_group
from forecourt.operators.terms import explode_words
from forecourt.scratch import new_scratch_path
from forecourt.sources.sinks import write_table
from forecourt.sources.tables import read_listing_texts, read_listings

# 2^13 HyperLogLog registers: about 1% standard error in at most 8 KB.
_HLL_LOG_REGISTERS = 13
# A KLL sketch of this size has a normalised rank error below 0.15% at 99% confidence.
_KLL_SIZE = 2048
# A hot group's per-task sketches are pre-merged into this many buckets before the final merge in one task.
_MERGE_BUCKETS = 64

_DISTINCT_METRICS = ("models", "listings", "words")
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketch_segments(
    cars: DataFrame, tokenizer: WordTokenizer = STANDARD_TOKENIZER
) -> DataFrame:
    """Compute each segment's car count and HyperLogLog sketches of its models, listings and words."""
    is_sentinel = col("word").isNull()
    # Hash the model name because sketches ignore the empty string, which is a valid model name.
    values = (
        when(is_sentinel, xxhash64("model_name")),
        when(is_sentinel, col("listing_id")),
        col("word"),
    )
    sketches = (
        hll_sketch_agg(value, _HLL_LOG_REGISTERS).alias(name)
        for name, value in zip(_DISTINCT_METRICS, values)
    )
    descriptions = repartition_by_group(
        cars, SEGMENT_KEY, "model_name", "listing_id", "description"
    )
    words = explode_words(descriptions, tokenizer, repeats=False)
    return words.groupBy(*SEGMENT_KEY).agg(
        count_if(is_sentinel).alias("num_cars"), *sketches
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per segment, per city and overall, using only the segment sketches."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'segment' WHEN 3 THEN 'city' ELSE 'total' END AS level"
    )
    estimates = {
        f"approx_{name}": hll_sketch_estimate(hll_union_agg(name))
        for name in _DISTINCT_METRICS
    }
    return (
        sketches.groupingSets([list(SEGMENT_KEY), ["city"], []], *SEGMENT_KEY)
        .agg(
            level,
            F.sum("num_cars").alias("num_cars"),
            *(value.alias(name) for name, value in estimates.items()),
        )
        .select("level", *SEGMENT_KEY, "num_cars", *estimates)
    )


def estimate_quantiles(cars: DataFrame) -> DataFrame:
    """Estimate price quantiles per make and year, per make and overall. Each price is sketched only once."""
    partial_sketches = (
        cars.select("make_name", "year", "price", _merge_bucket())
        .groupBy("make_name", "year", "lane")
        .agg(
            count("*").alias("car_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            kll_sketch_agg_double("price", _KLL_SIZE).alias("sketch"),
        )
    )
    merged_sketches = partial_sketches.rollup("make_name", "year").agg(
        F.sum("car_count").alias("car_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(q))
        for name, q in _QUANTILES.items()
    }
    return merged_sketches.withColumns(quantiles).drop("sketch")


def estimate_frequent_words(
    cars: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.001,
    tokenizer: WordTokenizer = STANDARD_TOKENIZER,
) -> DataFrame:
    """Find all words with at least ``min_share`` of a band's occurrences, and none more than ``max_error`` below it.

    A frequent-items sketch with ``m`` counters has an error of at most 3.5/m of the total. It is sized to
    stay within ``max_error / 2``, and the threshold is set to ``min_share - max_error / 2``.
    """
    threshold = min_share - max_error / 2
    max_items = math.ceil(1 / threshold)
    num_counters = math.ceil(8 / max_error)
    partial_sketches = (
        explode_words(cars.select("band", "description", _merge_bucket()), tokenizer)
        .where("word IS NOT NULL")
        .groupBy("band", "lane")
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        )
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_items})"
    )
    band_estimates = partial_sketches.groupBy("band").agg(
        F.sum("words").alias("total_words"), top_items.alias("leaders")
    )
    return (
        band_estimates.select("band", "total_words", inline("leaders"))
        .where(col("count") >= threshold * col("total_words"))
        .selectExpr("band", "item AS word", "total_words", "count AS approx_count")
    )


def _merge_bucket() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct model, listing and word counts per segment, per city and overall.

    Distinct counts are not additive, but their sketches are mergeable, so only segment-level sketches are stored.
    """
    sketches = sketch_segments(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )
    return estimate_distinct(
        write_table(sketches, new_scratch_path(spark, "segment_sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th price percentiles per make and year, per make and overall."""
    return estimate_quantiles(filter_price_report_rows(read_listings(spark, data_dir)))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.5% of a band's text, using bounded memory."""
    return estimate_frequent_words(
        with_band(drop_incomplete_rows(read_listing_texts(spark, data_dir), "price"))
    )
