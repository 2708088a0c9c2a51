"""Test report options, stop-word tuning and header warnings. The listing descriptions are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.operators.parsing import PRICE_FIELDS, SEGMENT_FIELDS
from forecourt.plans.segments.tuning import run_tuning
from tests.comparing import assert_same_rows, read_output_lines
from tests.odd_tables import write_parquet
from tests.test_cli import read_json_rows, write_cars


def test_stop_word_tuning_matches_iterative_reference(spark, tmp_path):
    rng = random.Random(14)
    vocabulary = [f"word{i}" for i in range(40)]
    texts = {
        f"c{n}": rng.choices(vocabulary, [60, 40, 25, 15, 9] + [1] * 35, k=2 * n)
        for n in range(60)
    }
    cars = [
        dict(city=c, model_name="m", year=1, price=5.0, description=" ".join(words))
        for c, words in texts.items()
    ]
    (tmp_path / "own.txt").write_text(" WORD1\n\n")

    stop_words, expected, totals = (
        {"word1"},
        [],
        Counter(word for words in texts.values() for word in words),
    )
    for i in count(1):
        ranked = {
            c: sorted(set(words) - stop_words, key=lambda w: (-words.count(w), w))[:2]
            for c, words in texts.items()
        }
        segment_counts = Counter(
            word for top_words in ranked.values() for word in top_words
        )
        if not (
            new_stop_words := {
                word
                for word, num_segments in segment_counts.items()
                if num_segments >= 10
            }
        ):
            break
        expected += [
            (word, i, segment_counts[word], totals[word]) for word in new_stop_words
        ]
        stop_words |= new_stop_words
    assert i > 2

    listings = write_parquet(tmp_path / "listings.parquet", "listings", cars)
    result = run_tuning(
        spark,
        listings,
        str(tmp_path / "tuned"),
        k=2,
        stop_words=str(tmp_path / "own.txt"),
    )
    assert_same_rows(result.rows, expected)
    assert read_output_lines(tmp_path / "tuned/stop_words") == sorted(stop_words)
    assert {
        row["city"]: row["top_words"]
        for row in pq.read_table(tmp_path / "tuned/report").to_pylist()
    } == ranked


@pytest.mark.parametrize(
    "command", ["segment-report", "segment-ascii-lines", "segment-padded-lines"]
)
def test_segment_reports_accept_band_k_and_stop_word_options(spark, tmp_path, command):
    (tmp_path / "own.txt").write_text("rear\ncafé\nmore\n", encoding="utf-8")
    paths = (
        "--input",
        str(write_cars(tmp_path / "cars.csv", SEGMENT_FIELDS)),
        "--output",
        str(tmp_path / "report"),
    )
    options = (
        "--band-edges",
        "30000",
        "47000",
        "--band-labels",
        "low",
        "mid",
        "top",
        "--k",
        "1",
    )
    cli.main([command, *paths, *options, "--stop-words", str(tmp_path / "own.txt")])
    (fields,) = (
        line.split(",")
        for line in read_output_lines(tmp_path / "report")
        if line.startswith("Bayamon")
    )
    assert (fields[2], fields[6:]) == ("low", ["camera"])


@pytest.mark.parametrize(
    ("command", "columns", "warning"),
    [
        (
            "clean-price-input",
            ("make_name", "city", "year"),
            "missing: model_name, price",
        ),
        (
            "price-comma-lines",
            ("make_name", "model_name", "year", "price"),
            "price,year: price, year",
        ),
        ("price-comma-lines", PRICE_FIELDS, None),
    ],
)
def test_jobs_warn_on_missing_and_reordered_columns(
    spark, tmp_path, caplog, command, columns, warning
):
    cli.main(
        [
            command,
            "--input",
            str(write_cars(tmp_path / "cars.csv", columns)),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert warning in caplog.text if warning else "Required columns" not in caplog.text


def test_header_check_validates_each_file_for_both_reports(spark, tmp_path):
    (tmp_path / "cars.csv").write_text(
        ' \n"make_name",price,model_name,year\r\n1,2,3,4\n'
    )
    cli.main(
        [
            "check-headers",
            "--input",
            str(tmp_path / "cars.csv"),
            "--output",
            str(tmp_path / "check"),
        ]
    )
    assert_same_rows(
        [list(row.values())[1:] for row in read_json_rows(tmp_path / "check")],
        [
            ("price", "reordered", [], ["model_name", "price"], 3),
            (
                "segment",
                "missing",
                ["city", "daysonmarket", "description"],
                ["year", "price", "model_name"],
                3,
            ),
        ],
    )
