"""Compare sketches and samples with exact results on edge-case rows and on data exceeding sketch capacity."""

from __future__ import annotations

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from forecourt.operators.listings import (
    SEGMENT_KEY,
    SNAPSHOT_KEY,
    filter_segment_report_rows,
)
from forecourt.plans.estimates import sampling, sketches
from forecourt.sources.tables import read_listings
from tests import odd_tables
from tests.brute_force import load_listings, filter_valid_rows, words_of
from tests.comparing import assert_same_rows, group_rows, records


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case listings plus a large market with high-cardinality prices, models and words."""
    rng = random.Random(11)
    synthetic_listings = [
        {
            "listing_id": listing_id,
            "scraped_at": odd_tables.START,
            "make_name": "Arvo",
            "model_name": f"Tel {rng.randrange(5000)}",
            "city": "Oxby",
            "year": rng.choice([2019, 2020]),
            "price": rng.lognormvariate(10, 0.5),
            "description": f"stock{listing_id} code{listing_id} word{int(rng.paretovariate(0.4))}",
        }
        for listing_id in range(1000, 41_000)
    ]
    return odd_tables.write_folder(
        tmp_path_factory.mktemp("crowded"),
        {"listings": odd_tables.make_listings() + synthetic_listings},
    )


def test_distinct_counts_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    cars = filter_valid_rows(load_listings(data_dir), "city", "model_name", "year")
    groups = {
        (level, *key, *[None] * (3 - len(key))): members
        for level, keys in (("segment", SEGMENT_KEY), ("city", ["city"]), ("total", []))
        for key, members in group_rows(cars, *keys).items()
    }
    result = group_rows(
        records(sketches.approx_distinct_rollup(spark, data_dir)), "level", *SEGMENT_KEY
    )
    assert result.keys() == groups.keys()
    for key, (row,) in result.items():
        members = groups[key]
        exact = (
            len(group_rows(members, "model_name")),
            len(group_rows(members, "listing_id")),
            len(set(words_of(members))),
        )
        estimates = row["approx_models"], row["approx_listings"], row["approx_words"]
        assert row["num_cars"] == len(members)
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    cars = filter_valid_rows(load_listings(data_dir), "make_name", "model_name", "year")
    groups = {
        (*key, *[None] * (2 - len(key))): sorted(car["price"] for car in members)
        for keys in (["make_name", "year"], ["make_name"], [])
        for key, members in group_rows(cars, *keys).items()
    }
    result = group_rows(
        records(sketches.approx_price_quantiles(spark, data_dir)), "make_name", "year"
    )
    assert result.keys() == groups.keys()
    for key, (row,) in result.items():
        prices = groups[key]
        tolerance = 0.005 * len(groups[key]) + 1
        assert (row["car_count"], row["min_price"], row["max_price"]) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert row["p10"] <= row["p50"] <= row["p90"] <= row["p99"]
        for percent in (10, 50, 90, 99):
            min_rank = bisect_left(prices, row[f"p{percent}"]) + 1
            max_rank = bisect_right(prices, row[f"p{percent}"])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percent / 100 * len(prices)
                <= max_rank + tolerance
            )


def test_frequent_words_have_full_recall_and_bounded_count_error(spark, data_dir):
    result = group_rows(
        records(sketches.approx_frequent_words(spark, data_dir)), "band"
    )
    for band, cars in group_rows(
        filter_valid_rows(load_listings(data_dir)), "band"
    ).items():
        exact = Counter(words_of(cars))
        total = exact.total()
        assert {word for word in exact if exact[word] >= 0.005 * total} <= {
            row["word"] for row in result[band]
        }
        for row in result[band]:
            assert row["total_words"] == total
            assert exact[row["word"]] >= 0.004 * total
            assert abs(row["approx_count"] - exact[row["word"]]) <= 0.001 * total


def test_sample_covers_every_segment_without_bias(spark, data_dir):
    sample = group_rows(records(sampling.segment_sample(spark, data_dir)), *SEGMENT_KEY)
    segments = group_rows(
        filter_valid_rows(load_listings(data_dir), "city", "model_name", "year"),
        *SEGMENT_KEY,
    )
    assert sample.keys() == segments.keys()
    relative_ranks = []
    for segment, cars in segments.items():
        snapshots, sampled = sorted(group_rows(cars, *SNAPSHOT_KEY)), group_rows(
            sample[segment], *SNAPSHOT_KEY
        )
        assert (
            len(sample[segment])
            == len(sampled.keys() & set(snapshots))
            == min(10, len(snapshots))
        )
        assert sum(row["weight"] for row in sample[segment]) == pytest.approx(
            len(snapshots)
        )
        if len(snapshots) > 10:
            relative_ranks += [
                (snapshots.index(snapshot) + 0.5) / len(snapshots)
                for snapshot in sampled
            ]
    assert statistics.fmean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_dir):
    cars = filter_segment_report_rows(read_listings(spark, odd_dir))
    assert_same_rows(
        sampling.sample_segments(cars.repartition(7)), sampling.sample_segments(cars)
    )
    assert (
        not sampling.sample_segments(cars, seed=1)
        .exceptAll(sampling.sample_segments(cars))
        .isEmpty()
    )
