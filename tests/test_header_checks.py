"""Test single-pass header detection and line counting on synthetic files."""

from __future__ import annotations

from forecourt.plans.extract.header_checks import inspect_files
from tests.comparing import assert_same_rows


def test_files_are_scanned_once_without_join_or_sort(spark, tmp_path, capsys):
    (tmp_path / "cars.csv").write_text("city,year\nOxby,2019\n")
    inspect_files(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "Join" not in plan and "Sort" not in plan


def test_counts_all_lines_and_uses_first_non_blank_line_as_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    file_contents = {
        "empty": "",
        "blank": "\n \t\n\xa0\n",
        "late": '\n\u3000\r\n"city",year\r\nOxby,2019\r\n',
        "repeated": "year\nyear\n\n2019\n2019",
        "several_splits": "year,city\n" + "2019,Oxby\n" * 100,
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    files = inspect_files(session, str(tmp_path)).selectExpr(
        "substring_index(path, '/', -1)", "line_count", "header"
    )
    expected = [
        ("blank", 3, None),
        ("late", 4, ["city", "year"]),
        ("repeated", 5, ["year"]),
        ("several_splits", 101, ["year", "city"]),
    ]
    assert_same_rows(files, expected)
