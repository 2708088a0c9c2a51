"""Compare column expressions with pure Python equivalents."""

from __future__ import annotations

import csv
import math
import random
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from forecourt.functions import csv_lines, dates, numbers, text
from forecourt.functions.bands import DEFAULT_PRICE_BANDS, PriceBands


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on a list of values, preserving input order."""

    def evaluate_expression(
        expression: Callable[[Column], Column],
        values: Sequence,
        data_type: str = "string",
    ) -> list:
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(expression(col("value"))).collect()]

    return evaluate_expression


def test_middle_band_includes_both_boundaries(evaluate):
    bands = {
        -1.0: "bassa",
        19999.99: "bassa",
        20000.0: "media",
        50000.0: "media",
        50000.001: "alta",
    }
    invalid_prices = dict.fromkeys([math.nan, math.inf, -math.inf, None])
    assert evaluate(DEFAULT_PRICE_BANDS.of, [*bands, *invalid_prices], "double") == [
        *bands.values(),
        *invalid_prices.values(),
    ]


def test_bands_accept_custom_boundaries_and_labels(evaluate):
    assert evaluate(
        PriceBands(1, 2, ("s", "m", "l")).of, [0.5, 2.0, 2.5], "double"
    ) == ["s", "m", "l"]


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    valid = {
        "+27400": 27400.0,
        "1.85e4": 18500.0,
        "8995.": 8995.0,
        "-.5": -0.5,
        "\xa0 12\t": 12.0,
    }
    invalid = [
        "",
        ".",
        "e5",
        "1e",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "12d",
        "0x1p3",
        "1_000",
        "$5",
        "１２",
        None,
    ]
    assert evaluate(numbers.parse_decimal, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


def test_parse_integer_accepts_only_32_bit_integers(evaluate):
    valid = {"+2019": 2019, " 007\xa0": 7, "-2147483648": -(2**31)}
    invalid = ["", "-", "2019.0", "2e3", "30+", "2147483648", "20 19", "١٢", None]
    assert evaluate(numbers.parse_integer, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)


@pytest.mark.parametrize("rule", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_means_are_rounded_from_their_exact_value(evaluate, rule):
    rng = random.Random(4)
    cases = [(Decimal(7754), 16), (Decimal("2.675"), 1), (Decimal(-101), 8)]
    for count, offset in product(
        [1, 3, 8, 200, 10**6 + 1, 10**12], ["0", "1e-12", "-1e-12"] * 5
    ):
        midpoint = Decimal(rng.randrange(-(10**7), 10**7) * 10 + 5) / 1000
        with localcontext(prec=60):
            cases.append((midpoint * count + Decimal(offset), count))
    with localcontext(prec=60):
        expected = [
            float((total / count).quantize(Decimal("0.01"), rule))
            for total, count in cases
        ]

    def mean(pair: Column) -> Column:
        return numbers.rounded_mean(
            pair["total"], pair["n"], half_even=rule == ROUND_HALF_EVEN
        )

    assert evaluate(
        mean, [*cases, (None, 0)], "struct<total: decimal(38,12), n: bigint>"
    ) == [*expected, None]


def test_number_formats_never_use_scientific_notation(evaluate):
    values = [900.0, 19999.99, 2.675, 2.665, -0.125, 1e-5, 1.5e21]
    fixed = [
        "900.00",
        "19999.99",
        "2.68",
        "2.66",
        "-0.12",
        "0.00",
        "1500000000000000000000.00",
    ]
    shortest = [
        "900.0",
        "19999.99",
        "2.675",
        "2.665",
        "-0.125",
        "0.00001",
        "1500000000000000000000.0",
    ]
    assert evaluate(numbers.two_decimals, values, "double") == fixed
    assert evaluate(numbers.shortest_decimals, values, "double") == shortest


def test_whole_part_rounds_down_beyond_64_bits(evaluate):
    assert evaluate(numbers.whole_part, [2.9, -2.1, 3.0, 1e300], "double") == [
        2.0,
        -3.0,
        3.0,
        1e300,
    ]


def test_trim_strips_only_unicode_whitespace(evaluate):
    assert evaluate(text.trim, ["\t\xa0a b\u3000\n", "\u200ba", " \x85", None]) == [
        "a b",
        "\u200ba",
        "",
        None,
    ]


def test_words_match_unicode_word_characters(evaluate):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("abZé_1²Ж中\U00020000\u0301🚗 ,'\n", k=60))
        for _ in range(300)
    ]
    assert evaluate(text.ALL_WORDS_TOKENIZER.words, texts) == [
        re.findall(r"\w{4,}", sample.lower()) for sample in texts
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (text.STANDARD_TOKENIZER, ["café", "naïve_x", "front", "front", "seat2"]),
        (
            text.SHORT_STOP_LIST_TOKENIZER,
            ["café", "naïve_x", "front", "front", "more", "seat2"],
        ),
        (text.ASCII_TOKENIZER, ["front", "front"]),
    ],
)
def test_tokenizer_rules(evaluate, rule, expected):
    assert evaluate(
        rule.words, ["4wd café naïve_x don't FRONT Front with more seat2", None]
    ) == [expected, []]


def test_phrases_preserve_inner_whitespace_and_duplicates(evaluate):
    assert evaluate(text.phrases, [' A  b,,\xa0,17" rims , a  B']) == [
        ["a  b", '17" rims', "a  b"]
    ]


def test_decode_line_matches_csv_module_for_all_short_lines(evaluate):
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a", ', repeat=length)
    ]
    assert evaluate(csv_lines.decode_line, lines) == [
        next(csv.reader([line])) for line in lines
    ]


@pytest.mark.parametrize("opening", ["", '"'])
def test_ends_in_quotes_matches_csv_module_for_all_short_lines(evaluate, opening):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a",', repeat=length)
    ]
    expected = [
        len(list(csv.reader([f"{opening}{line}\n", "next\n"]))) == 1 for line in lines
    ]
    assert (
        evaluate(lambda line: csv_lines.ends_in_quotes(line, bool(opening)), lines)
        == expected
    )


def test_decodes_very_long_lines(evaluate):
    field = 'a"b,' * 50_000
    line = '1,"' + field.replace('"', '""') + '"' + ",x" * 50_000
    assert evaluate(csv_lines.decode_line, [line]) == [["1", field] + ["x"] * 50_000]
    assert evaluate(lambda value: csv_lines.ends_in_quotes(value, False), [line]) == [
        False
    ]


def test_utc_date_and_month_ignore_session_time_zone(evaluate):
    timestamps = [
        datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate(dates.utc_date, timestamps, "timestamp") == [
        date(2024, 2, 29),
        date(1969, 12, 31),
    ]
    assert evaluate(dates.utc_month, timestamps, "timestamp") == [
        date(2024, 2, 1),
        date(1969, 12, 1),
    ]
