"""Analysis of comma-separated description phrases, which identify equipment better than single words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
)

from forecourt.functions.text import phrases
from forecourt.operators.itemsets import find_frequent_itemsets
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    MODEL_KEY,
    MODEL_YEAR_KEY,
    SEGMENT_KEY,
    filter_price_report_rows,
    filter_segment_report_rows,
)
from forecourt.operators.skew import repartition_by_group
from forecourt.operators.terms import collect_top_terms
from forecourt.sources.tables import read_listing_texts, read_listings


def get_top_phrases(cars: DataFrame, k: int = 3) -> DataFrame:
    """Return each segment's ``k`` most frequent phrases and their counts."""

    def count_phrases(descriptions: DataFrame) -> DataFrame:
        return (
            descriptions.select(
                *SEGMENT_KEY, explode_outer(phrases("description")).alias("phrase")
            )
            .groupBy(*SEGMENT_KEY, "phrase")
            .agg(count("phrase").alias("occurrences"))
        )

    return collect_top_terms(
        repartition_by_group(cars, SEGMENT_KEY, "description", then=count_phrases),
        SEGMENT_KEY,
        "phrase",
        k,
    )


def compute_phrase_premiums(cars: DataFrame, min_cars: int = 20) -> DataFrame:
    """For each phrase, average the ratio of price to model-year mean price over the cars that mention it."""
    priced = cars.where("price > 0").select(*MODEL_YEAR_KEY, "price", "description")
    mean_prices = priced.groupBy(*MODEL_YEAR_KEY).agg(avg("price").alias("mean_price"))
    return (
        lookup_join(priced, mean_prices, MODEL_YEAR_KEY)
        .withColumn("phrase", explode(array_distinct(phrases("description"))))
        .groupBy("phrase")
        .agg(
            count("*").alias("car_count"),
            count_distinct(*MODEL_KEY).alias("num_models"),
            expr("avg(price / mean_price) AS avg_price_ratio"),
        )
        .where(col("car_count") >= min_cars)
    )


def find_frequent_phrase_sets(
    listings: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Return frequent itemsets of two or more phrases with a support of at least ``min_support``."""
    baskets = listings.select(array_distinct(phrases("description")).alias("items"))
    itemsets = find_frequent_itemsets(baskets, min_support)
    return itemsets.selectExpr(
        "items AS phrases", "size(items) AS set_size", "holders AS car_count", "support"
    )


def segment_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's three most frequent equipment phrases, with their counts.

    A phrase is one comma-separated item in a description.
    """
    return get_top_phrases(filter_segment_report_rows(read_listings(spark, data_dir)))


def phrase_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each common phrase's price premium relative to the mean for the same make, model and year.

    An ``avg_price_ratio`` of 1.05 means that cars advertised with the phrase are priced 5% higher.
    """
    return compute_phrase_premiums(
        filter_price_report_rows(read_listing_texts(spark, data_dir))
    )


def frequent_phrase_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment packages: phrase combinations that appear in at least 2% of all listings."""
    return find_frequent_phrase_sets(read_listing_texts(spark, data_dir))
