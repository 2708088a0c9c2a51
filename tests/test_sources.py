"""Tests for file readers and writers. Randomly generated strings exercise CSV dialect edge cases."""

from __future__ import annotations

import csv
import gzip
import random
from itertools import product
from pathlib import Path

import pytest

from forecourt.sources.csv_files import CsvFiles
from forecourt.sources.line_tables import write_files
from forecourt.sources.sinks import FORMATS, write_lines, write_table
from forecourt.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, read_output_lines
from tests.odd_tables import csv_text


def make_random_records(count: int, alphabet: str = 'ab",\n \\#é') -> list[list[str]]:
    rng = random.Random(6)
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3)]
        for _ in range(count)
    ]


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n1,2\n\n   \na,b\n3\n4,5,surplus\n,\n")
    (tmp_path / "windows.csv").write_bytes(b'\xef\xbb\xbfb,c,a\r\n6,x,"7,8"\r\n')
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"c,b\ny,9\n"))
    (tmp_path / "header_only.csv").write_text("a,b\n")
    (tmp_path / "empty.csv").touch()
    expected = [
        ("1", "2"),
        ("3", None),
        ("4", "5"),
        (None, None),
        ("7,8", "6"),
        (None, "9"),
    ]
    assert_same_rows(
        CsvFiles(spark, str(tmp_path)).by_name(["a", "b"]).drop("source"), expected
    )


def test_reads_random_records_from_whole_or_chunked_files(any_spark, tmp_path):
    records = make_random_records(400) + [["long", "line\n" * 120, "x"]]
    (tmp_path / "large.csv").write_text(
        csv_text([["a", "b", "c"], *records]), encoding="utf-8"
    )
    (tmp_path / "small.csv").write_text("c,b,a\n3,2,1\n")
    expected = [[field or None for field in record] for record in records] + [
        ["1", "2", "3"]
    ]
    assert_same_rows(
        CsvFiles(any_spark, str(tmp_path)).by_name(["a", "b", "c"]).drop("source"),
        expected,
    )


@pytest.mark.parametrize(
    ("session", "alphabet"),
    [
        ("spark", 'ab",\r\n '),
        ("large_scale_spark", 'ab",\r '),
        ("large_scale_spark", 'ab",\r\n '),
    ],
    ids=["whole", "in place", "cut"],
)
def test_all_read_modes_handle_line_endings_consistently(
    request, tmp_path, session, alphabet
):
    rng = random.Random(13)
    for name, endings in {
        "unix": ["\n"],
        "windows": ["\r\n"],
        "mixed": ["\n", "\r\n"],
    }.items():
        ragged = [
            [name, *record, "x"][: rng.choice([2, 3, 3, 4, 5])]
            for record in make_random_records(400, alphabet)
        ]
        lines = [
            " \t",
            *(csv_text([record], "\r\n")[:-2] for record in [["a", "b", "c"], *ragged]),
            "",
        ]
        (tmp_path / f"{name}.csv").write_bytes(
            "".join(line + rng.choice(endings) for line in lines).encode()
        )
    records = [
        record
        for path in tmp_path.iterdir()
        for record in read_csv_records(path)
        if len(record) > 1
    ]
    assert len(records) == 3 * 401

    csv_files = CsvFiles(request.getfixturevalue(session), str(tmp_path))
    expected_by_position = [(len(record), [*record, ""][:3]) for record in records]
    assert_same_rows(
        csv_files.by_position(3).select("field_count", "fields"), expected_by_position
    )
    expected_by_name = [
        [field or None for field in fields]
        for _, fields in expected_by_position
        if fields[0] != "a"
    ]
    assert_same_rows(
        csv_files.by_name(["a", "b", "c"]).drop("source"), expected_by_name
    )


def test_quoted_carriage_return_does_not_end_record_in_single_line_mode(
    spark, tmp_path
):
    (tmp_path / "cars.csv").write_bytes(b'make,model\nArvo,"Te\rl"\n')
    assert_same_rows(
        CsvFiles(spark, str(tmp_path), multiline=False)
        .by_name(["model"])
        .drop("source"),
        [("Te\rl",)],
    )


def test_malformed_quoting_does_not_consume_next_record(spark, tmp_path):
    texts = (
        "".join(characters)
        for length in range(7)
        for characters in product('a", ', repeat=length)
    )
    lines = [f"{number},{text}\n" for number, text in enumerate(texts)]
    complete_lines = [
        line for line in lines if len(list(csv.reader([line, "next\n"]))) == 2
    ]
    (tmp_path / "cars.csv").write_text("".join(["number,text\n", *complete_lines]))
    numbers_df = CsvFiles(spark, str(tmp_path)).by_name(["number"]).drop("source")
    assert_same_rows(numbers_df, [(line.partition(",")[0],) for line in complete_lines])


def test_ignores_extra_fields_from_long_unquoted_text(spark, tmp_path):
    (tmp_path / "cars.csv").write_text("a,b\n1," + "word," * 50_000 + "\n2,text\n")
    assert_same_rows(
        CsvFiles(spark, str(tmp_path)).by_name(["a", "b"]).drop("source"),
        [("1", "word"), ("2", "text")],
    )


def test_quote_inside_unquoted_field_is_literal(any_spark, tmp_path):
    (tmp_path / "cars.csv").write_text("a,b\n" + '1,17" rims\n2,"two\nlines"\n' * 100)
    expected = [("1", '17" rims'), ("2", "two\nlines")] * 100
    assert_same_rows(
        CsvFiles(any_spark, str(tmp_path)).by_name(["a", "b"]).drop("source"), expected
    )


@pytest.mark.parametrize(
    ("value", "in_place"), [("a, b", True), ("a\rb", True), ("a\nb", False)]
)
def test_large_file_is_read_in_place_unless_field_contains_newline(
    large_scale_spark, tmp_path, value, in_place
):
    (tmp_path / "cars.csv").write_bytes(b"name\n" + f'"{value}"\n'.encode() * 400)
    df = CsvFiles(large_scale_spark, str(tmp_path)).by_name(["name"]).drop("source")
    assert (df.inputFiles() == [(tmp_path / "cars.csv").as_uri()]) == in_place
    assert_same_rows(df, [(value,)] * 400)


@pytest.mark.parametrize("multiline", [True, False])
def test_by_position_distinguishes_missing_from_empty_fields(
    spark, tmp_path, multiline
):
    (tmp_path / "cars.csv").write_text('1\n\n1,\n"1,2",,\n1,2,3,4\n')
    df = (
        CsvFiles(spark, str(tmp_path), multiline)
        .by_position(3)
        .select("field_count", "fields")
    )
    assert_same_rows(
        df,
        [
            (1, ["1", "", ""]),
            (2, ["1", "", ""]),
            (3, ["1,2", "", ""]),
            (4, ["1", "2", "3"]),
        ],
    )


def test_large_file_is_split_into_self_contained_chunks(large_scale_spark, tmp_path):
    header = ["a", "b", "c"]
    records = make_random_records(200)
    lines = csv_text([header, *records]).removesuffix("\n").split("\n")
    line_rows = [(5, line_no, line) for line_no, line in enumerate(lines, start=1)]
    write_files(
        large_scale_spark.createDataFrame(line_rows[::-1], SCHEMAS["extract_lines"]),
        str(tmp_path / "files"),
    )

    paths = sorted(
        tmp_path.glob("files/file_id=5/*/part-*"),
        key=lambda path: int(path.parent.name.split("=")[1]),
    )
    chunks = [read_csv_records(path) for path in paths]
    assert len(chunks) > 5
    assert all(chunk[0] == header for chunk in chunks)
    assert [record for chunk in chunks for record in chunk[1:]] == records


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_table_round_trips_records(spark, tmp_path, file_format):
    records = make_random_records(500, 'ab",\n\r\t \\#é') + [
        [None, "", None],
        [None, None, None],
    ]
    df = spark.createDataFrame(records, "a string, b string, c string")
    assert_same_rows(write_table(df, str(tmp_path / "table"), file_format), records)


def test_csv_output_is_compatible_with_python_csv_reader(spark, tmp_path):
    records = make_random_records(500, 'ab",\n\r\t \\#é')
    write_table(
        spark.createDataFrame(records, "a string, b string, c string"),
        str(tmp_path / "table"),
        "csv",
    )
    assert_same_rows(
        [
            record
            for part in tmp_path.glob("table/part-*")
            for record in read_csv_records(part)[1:]
        ],
        records,
    )


def test_lines_are_sorted_across_part_files(large_scale_spark, tmp_path):
    names = [f"{letter}{number}" for letter in "zZé\U00020000ﬃ" for number in range(20)]
    df = large_scale_spark.createDataFrame(
        [(name, name) for name in names], "key string, line string"
    )
    write_lines(df, str(tmp_path / "report"), order_by=["key"])
    assert len(list(tmp_path.glob("report/part-*"))) > 1
    assert read_output_lines(tmp_path / "report") == sorted(names)
