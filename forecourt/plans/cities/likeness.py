"""City similarity by model overlap, and clustering by market profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    stddev_pop,
    when,
)

from forecourt.functions.bands import DEFAULT_PRICE_BANDS
from forecourt.operators.listings import MODEL_KEY, drop_incomplete_rows
from forecourt.operators.similar_sets import find_nearest_sets
from forecourt.scratch import store
from forecourt.sources.tables import read_listings

_FEATURE_COLUMNS = ("bassa_share", "alta_share", "avg_days")
_MAX_ATTEMPTS = 10


def find_similar_cities(cars: DataFrame, k: int = 3) -> DataFrame:
    """Find each city's ``k`` nearest neighbours by the Jaccard similarity of their model sets."""
    # Prefix the length of the make so that ("ab", "c") and ("a", "bc") do not collide.
    model_id = concat_ws(":", length("make_name"), concat(*MODEL_KEY))
    neighbours = find_nearest_sets(
        cars.select(col("city").alias("owner"), model_id.alias("item")), k
    )
    return neighbours.toDF("city", "rank", "other_city", "shared_models", "similarity")


def cluster_markets(
    cars: DataFrame, k: int = 5, min_cars: int = 20, seed: int = 42
) -> DataFrame:
    """Cluster cities with k-means on standardised low- and high-price band shares and mean days on market."""
    price = col("price")
    profiles = cars.groupBy("city").agg(
        count("*").alias("num_cars"),
        (count_if(price < DEFAULT_PRICE_BANDS.lower_edge) / count("*")).alias(
            "bassa_share"
        ),
        (count_if(price > DEFAULT_PRICE_BANDS.upper_edge) / count("*")).alias(
            "alta_share"
        ),
        (F.sum("daysonmarket") / count("*")).alias("avg_days"),
    )
    cities = store(
        profiles.where(col("num_cars") >= min_cars),
        **{
            feature: array(
                avg(feature), when(F.min(feature) < F.max(feature), stddev_pop(feature))
            )
            for feature in _FEATURE_COLUMNS
        },
    )
    feature_array = array(*_FEATURE_COLUMNS)
    distinct_points = sorted(
        row[0]
        for row in cities.frame.select(feature_array).distinct().limit(k + 1).collect()
    )
    if len(distinct_points) <= k:
        position = array_position(
            lit(distinct_points).cast("array<array<double>>"), feature_array
        )
        return cities.frame.withColumn("cluster", position.cast("int") - 1)

    z_scores = {
        f"z_{feature}": (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in cities.figures.items()
    }
    features_df = VectorAssembler(
        inputCols=list(z_scores), outputCol="features"
    ).transform(cities.frame.withColumns(z_scores))
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=k, seed=seed + attempt, maxIter=200, tol=1e-3, predictionCol="cluster"
        ).fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and min(cluster_sizes) > 0:
            return model.transform(features_df).select(*cities.frame.columns, "cluster")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} attempts"
    )


def city_model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar cities for each city, by the overlap of their listed models."""
    return find_similar_cities(
        drop_incomplete_rows(read_listings(spark, data_dir), "city", *MODEL_KEY)
    )


def city_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five market clusters by price mix and mean days on market.

    Cities with fewer than 20 cars are excluded. Cluster IDs are arbitrary.
    """
    return cluster_markets(
        drop_incomplete_rows(
            read_listings(spark, data_dir), "city", "daysonmarket", "price"
        )
    )
