"""Test model accuracy on held-out listings and prediction validity on edge cases."""

from __future__ import annotations

import math
import random
import statistics
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.operators.listings import SNAPSHOT_KEY
from forecourt.plans.learning import predictors, topics
from forecourt.sources.tables import read_listings, table_path
from tests.brute_force import load_listings
from tests.comparing import group_rows, records
from tests.odd_tables import write_parquet


@pytest.fixture
def learn(spark, training_dir, odd_dir, tmp_path):
    """Return a helper that fits a predictor and returns scored training, held-out and edge-case rows."""

    def fit_and_score(
        predictor: predictors.Predictor,
    ) -> tuple[list[dict], list[dict], list[dict]]:
        model_path = str(tmp_path / "model")
        scored = records(
            predictor.fit_and_score(read_listings(spark, training_dir), model_path)
        )
        edge_cases = records(predictor.score(read_listings(spark, odd_dir), model_path))
        for rows, data_dir in ((scored, training_dir), (edge_cases, odd_dir)):
            assert (
                len(rows)
                == len(group_rows(rows, *SNAPSHOT_KEY))
                == len(group_rows(load_listings(data_dir), *SNAPSHOT_KEY))
            )
        labelled_splits = group_rows(
            (row for row in scored if row[predictor.target] is not None), "held_out"
        )
        return labelled_splits[(False,)], labelled_splits[(True,)], edge_cases

    return fit_and_score


def test_fair_price_predictor_halves_median_baseline_error(learn):
    training, held_out, edge_cases = learn(predictors.FairPricePredictor())
    median = statistics.median(row["price"] for row in training)
    error = statistics.median(
        abs(row["predicted_price"] / row["price"] - 1) for row in held_out
    )
    assert (
        error
        <= statistics.median(abs(median / row["price"] - 1) for row in held_out) / 2
    )
    assert all(0 < row["predicted_price"] < math.inf for row in edge_cases)


def test_text_band_predictor_beats_majority_class_baseline(learn):
    training, held_out, edge_cases = learn(predictors.TextBandPredictor())
    majority_band = statistics.mode(row["band"] for row in training)
    accuracy = statistics.fmean(
        row["predicted_band"] == row["band"] for row in held_out
    )
    assert (
        accuracy
        >= statistics.fmean(row["band"] == majority_band for row in held_out) + 0.15
    )
    assert {row["predicted_band"] for row in edge_cases} <= {"bassa", "media", "alta"}


def test_slow_sale_predictor_meets_auc_and_calibration_thresholds(learn):
    _, held_out, edge_cases = learn(predictors.SlowSalePredictor())
    probabilities, is_slow = (
        np.array([row[name] for row in held_out])
        for name in ("slow_probability", "is_slow")
    )
    assert (probabilities[is_slow, None] > probabilities[~is_slow]).mean() >= 0.65
    assert probabilities.mean() == pytest.approx(is_slow.mean(), abs=0.05)
    assert all(0 <= row["slow_probability"] <= 1 for row in edge_cases)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("price", "predicted_price"),
        ("band", "predicted_band"),
        ("slow-sale", "slow_probability"),
    ],
)
def test_held_out_rows_do_not_leak_and_equal_features_get_equal_predictions(
    spark, odd_dir, tmp_path, name, column
):
    wrong_target = {"daysonmarket": 999} if name == "slow-sale" else {"price": 1.0}
    mislabelled = [
        row | wrong_target if row["listing_id"] % 5 == 0 else row
        for row in load_listings(odd_dir)
    ]
    held_out_copies = [
        row | wrong_target | {"listing_id": 5 * (row["listing_id"] + 1000)}
        for row in load_listings(odd_dir)
    ]
    inputs = table_path(odd_dir, "listings"), write_parquet(
        tmp_path / "other.parquet", "listings", mislabelled + held_out_copies
    )
    predictions = []
    for i, source in enumerate(inputs):
        paths = (
            "--input",
            source,
            "--model",
            f"{tmp_path}/model{i}",
            "--output",
            f"{tmp_path}/scores",
        )
        cli.main(["predict", name, "--fit", "--format", "parquet", *paths])
        rows = pq.read_table(tmp_path / "scores").to_pylist()
        predictions.append(
            {(row["listing_id"], row["scraped_at"]): row[column] for row in rows}
        )
    for (listing_id, scraped_at), predicted in predictions[0].items():
        expected = predicted if name == "band" else pytest.approx(predicted, rel=1e-4)
        assert predictions[1][listing_id, scraped_at] == expected
        assert (
            predictions[1][listing_id, scraped_at]
            == predictions[1][5 * (listing_id + 1000), scraped_at]
        )


def test_topic_model_recovers_two_synthetic_topics(spark):
    words_by_city = {
        "Farmland": ["trailer", "diesel", "payload", "hitch", "flatbed", "winch"],
        "Uptown": ["leather", "sunroof", "walnut", "massage", "chrome", "stereo"],
    }
    rng = random.Random(12)
    cars = [
        (city, 2020, "media", " ".join(rng.sample(words, 5)))
        for city, words in [*words_by_city.items()] * 100
    ]
    cars_without_tokens = [
        ("Quiet", 2020, "media", None),
        ("Quiet", 2020, "media", "a b 123"),
    ]
    df = spark.createDataFrame(
        cars + cars_without_tokens,
        "city string, year int, band string, description string",
    )

    mixes = group_rows(
        records(topics.compute_topic_mix(df, topics=2, words_per_topic=6)), "city"
    )
    assert [(row["described_cars"], row["share"]) for row in mixes.pop(("Quiet",))] == [
        (0, 0.5)
    ] * 2
    assert mixes.keys() == {(city,) for city in words_by_city}
    for (city,), mix in mixes.items():
        dominant_topic = max(mix, key=lambda row: row["share"])
        assert sum(row["share"] for row in mix) == pytest.approx(1)
        assert (
            dominant_topic["described_cars"],
            sorted(dominant_topic["topic_words"]),
        ) == (100, sorted(words_by_city[city]))
        assert dominant_topic["share"] > 0.8


def test_topic_model_recovers_rare_topic_in_large_vocabulary(spark):
    word = "concat(city, pmod(xxhash64(id, place), IF(city = 'rare', 1500, 2500)))"
    cars = spark.range(24_000).selectExpr(
        "id", "IF(id % 4 = 0, 'rare', 'common') AS city", "1 AS year", "'' AS band"
    )
    documents_df = cars.selectExpr(
        "*",
        f"array_join(transform(sequence(1, 20), place -> {word}), ' ') AS description",
    )

    mixes = group_rows(
        records(topics.compute_topic_mix(documents_df, topics=2)), "city"
    )
    for city, document_count in (("rare", 6_000), ("common", 18_000)):
        dominant_topic = max(mixes[city,], key=lambda row: row["share"])
        assert (
            dominant_topic["described_cars"] == document_count
            and dominant_topic["share"] > 0.8
        )
        assert all(word.startswith(city) for word in dominant_topic["topic_words"])


def test_topic_pass_collects_one_row_per_word_slot(spark, monkeypatch):
    cars = spark.range(40).selectExpr(
        "'' AS city", "1 AS year", "'' AS band", "'tidy roomy wagon' AS description"
    )
    collected = []
    original_to_arrow = type(cars).toArrow
    monkeypatch.setattr(
        type(cars),
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    topics.compute_topic_mix(cars, passes=2)
    assert [table.num_rows for table in collected] == [3, 3]


def test_topic_word_counting_is_complete_memory_bounded_and_block_size_invariant(
    monkeypatch,
):
    rng = np.random.default_rng(13)
    documents = [
        rng.integers(500, size=length)
        for length in (0, 1, 20_000, *rng.integers(200, size=10_000), 0)
    ]
    batch = pa.record_batch(
        {"slots": topics._pack_slots(pa.array(documents, pa.list_(pa.int32())))}
    )
    probabilities = topics._compute_word_probabilities(rng.gamma(1, size=(8, 500)))

    def compute_counts() -> np.ndarray:
        (sums,) = topics._count_topic_words(probabilities, iter([batch[:1], batch[1:]]))
        return np.array(sums.columns[1:])

    tracemalloc.start()
    blockwise_counts, (_, peak_bytes) = (
        compute_counts(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert peak_bytes < 4 * batch.nbytes
    assert blockwise_counts.sum(axis=0) == pytest.approx(
        np.bincount(np.concatenate(documents))
    )

    monkeypatch.setattr(topics, "_BLOCK_WORDS", 1 << 30)
    assert blockwise_counts == pytest.approx(compute_counts(), rel=1e-12)
