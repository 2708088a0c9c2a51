"""Compare iterative fitting algorithms with pure Python reference implementations."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from fractions import Fraction

import numpy as np

from forecourt.plans.cities.likeness import city_market_clusters, cluster_markets
from forecourt.plans.cities.price_index import city_price_index
from forecourt.plans.prices.band_fitting import fitted_price_bands
from forecourt.plans.prices.clipping import clip_prices, clipped_price_stats
from tests.brute_force import band_of, load_listings, filter_valid_rows
from tests.comparing import assert_same_rows, group_rows, records


def clipped(prices: list[float]) -> tuple:
    remaining, passes = [Fraction(price) for price in prices], 0
    while len(remaining) > 1:
        mean, variance = statistics.mean(remaining), statistics.variance(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    return (
        len(remaining),
        len(prices) - len(remaining),
        passes,
        *map(float, (min(remaining), max(remaining), statistics.mean(remaining))),
    )


def fit_bands_reference(prices: list[int]) -> list[tuple]:
    labels = [band_of(price) for price in prices]
    while True:
        bands = defaultdict(list)
        for label, price in zip(labels, prices):
            bands[label].append(float(price))
        centres = {
            label: statistics.median_low(members) for label, members in bands.items()
        }
        new_labels = [
            min(
                (abs(price - centre), centre, label)
                for label, centre in centres.items()
            )[2]
            for price in prices
        ]
        if new_labels == labels:
            return [
                (label, centres[label], len(members), min(members), max(members))
                for label, members in bands.items()
            ]
        labels = new_labels


def test_clipping_matches_exact_arithmetic(any_spark, odd_dir):
    models = group_rows(
        filter_valid_rows(load_listings(odd_dir), "make_name", "model_name", "year"),
        "make_name",
        "model_name",
    )
    expected = [
        (*model, *clipped([car["price"] for car in cars]))
        for model, cars in models.items()
    ]
    assert max(row[4] for row in expected) > 1
    assert_same_rows(clipped_price_stats(any_spark, odd_dir), expected)


def test_clipping_keeps_boundary_prices_and_handles_extreme_values(any_spark):
    models = {
        "on the limit": [100.0] * 17 + [97.0, 103.0],
        "absurd": [5.0, 6.0] * 10 + [1e300],
        "wider than a double": [5.0, 6.0] * 10 + [1.7e308, -1.7e308],
        "many and absurd": [*map(float, range(1000, 1100)), 1e308, 1.5e308],
        "all absurd": [1e308 + 1e305 * step for step in range(40)],
    }
    rows = [
        ("Arvo", model, price) for model, prices in models.items() for price in prices
    ]
    result = clip_prices(
        any_spark.createDataFrame(
            rows, "make_name string, model_name string, price double"
        )
    )
    assert_same_rows(
        result, [("Arvo", model, *clipped(prices)) for model, prices in models.items()]
    )


def test_fitted_bands_match_reference_k_medians(any_spark, odd_dir):
    years = group_rows(
        (
            car
            for car in filter_valid_rows(load_listings(odd_dir), "year")
            if car["price"] > 0
        ),
        "year",
    )
    expected = [
        (*year, *band)
        for year, cars in years.items()
        for band in fit_bands_reference([int(car["price"]) for car in cars])
    ]
    assert_same_rows(fitted_price_bands(any_spark, odd_dir), expected)


def test_price_index_matches_row_level_alternating_means(any_spark, odd_dir):
    cars = [
        car
        for car in filter_valid_rows(
            load_listings(odd_dir), "city", "make_name", "model_name", "year"
        )
        if car["price"] > 0
    ]
    cities = group_rows(cars, "city")
    types = group_rows(cars, "make_name", "model_name", "year")
    for groups, effect_key, other_effect_key in [
        (types, "type_effect", "city_effect"),
        (cities, "city_effect", "type_effect"),
    ] * 10:
        for members in groups.values():
            effect = statistics.fmean(
                math.log(car["price"]) - car.get(other_effect_key, 0) for car in members
            )
            for car in members:
                car[effect_key] = effect
    expected = [
        (
            *city,
            len(members),
            statistics.fmean(car["price"] for car in members),
            math.exp(members[0]["city_effect"]),
        )
        for city, members in cities.items()
    ]
    assert_same_rows(city_price_index(any_spark, odd_dir), expected)


def test_market_clusters_cover_eligible_cities_and_converge(spark, training_dir):
    result = records(city_market_clusters(spark, training_dir))
    expected = []
    for city, cars in group_rows(
        filter_valid_rows(load_listings(training_dir), "city", "daysonmarket"), "city"
    ).items():
        features = [
            [car["band"] == "bassa", car["band"] == "alta", car["daysonmarket"]]
            for car in cars
        ]
        if len(cars) >= 20:
            expected.append((*city, len(cars), *np.mean(features, axis=0).tolist()))
    assert_same_rows([list(row.values())[:-1] for row in result], expected)

    points = np.array(
        [[row["bassa_share"], row["alta_share"], row["avg_days"]] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster"] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_each_distinct_market_gets_own_cluster_when_fewer_than_k(spark):
    cars = [("a", 100.0, 5), ("b", 200.0, 5), ("c", 100.0, 9)]
    result = cluster_markets(
        spark.createDataFrame(cars, "city string, price double, daysonmarket int"),
        min_cars=1,
    )
    assert_same_rows(result.select("city", "cluster"), [("a", 0), ("b", 0), ("c", 1)])
