"""End-to-end tests that run jobs on input files through the CLI and check the output files."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.operators.parsing import PRICE_FIELDS, SEGMENT_FIELDS
from forecourt.plans.extract import end_to_end
from forecourt.queries import QUERIES
from forecourt.sources.tables import table_path
from forecourt.statements import load_statements
from tests import odd_tables
from tests.comparing import (
    assert_matches_statement,
    assert_same_rows,
    read_output_lines,
)

COLUMNS = (
    "make_name",
    "model_name",
    "price",
    "year",
    "city",
    "daysonmarket",
    "description",
)
# Nine cars with known report results. The descriptions are synthetic.
CARS = [
    (
        "Jeep",
        "Renegade",
        23141,
        2019,
        "Bayamon",
        500,
        'Rear camera, "rear" seats, more more more',
    ),
    ("Mazda", "MAZDA3", 23695, 2019, "Bayamon", 469, "café café café"),
    ("Land Rover", "Discovery", 67430, 2020, "San Juan", 176, "black pack"),
    ("Land Rover", "Range Rover Velar", 66903, 2020, "San Juan", 176, "PACK"),
    ("Land Rover", "Range Rover Velar", 68520, 2020, "San Juan", 176, "4wd"),
    ("Land Rover", "Discovery Sport", 51245, 2020, "San Juan", 176, "with this"),
    ("Land Rover", "Discovery Sport", 46500, 2020, "San Juan", 172, "wheel front"),
    ("Land Rover", "Discovery Sport", 48880, 2020, "San Juan", 172, "cargo alloy"),
    ("Subaru", "WRX STI", 46995, 2016, "Guaynabo", 1233, ""),
]


def write_cars(path: Path, columns=COLUMNS, extra_lines: str = "") -> Path:
    records = [[car[COLUMNS.index(name)] for name in columns] for car in CARS]
    path.write_text(
        odd_tables.csv_text([columns, *records]) + extra_lines, encoding="utf-8"
    )
    return path


def read_json_rows(folder: Path) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(folder)]


def read_csv_rows(folder: Path) -> list[dict]:
    parts = (
        part.read_text(encoding="utf-8").splitlines(keepends=True)
        for part in folder.glob("part-*")
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def taken_output(output) -> Path:
    output.mkdir()
    (output / "part-old").write_text("earlier\n")
    return output


@pytest.fixture
def run(spark, output):
    def run_command(
        command: str, source: Path | str, *options: str, target: Path = output
    ) -> None:
        cli.main(
            [
                *command.split(),
                "--input",
                str(source),
                "--output",
                str(target),
                *options,
            ]
        )

    return run_command


@pytest.fixture
def price_file(tmp_path) -> Path:
    return write_cars(tmp_path / "prices.csv", PRICE_FIELDS)


@pytest.fixture
def segment_file(tmp_path) -> Path:
    return write_cars(tmp_path / "segments.csv", SEGMENT_FIELDS)


def test_price_report_nests_models_and_overwrites_existing_output(
    spark, run, price_file, taken_output
):
    run("price-report", price_file)
    models_by_make = {
        document["make_name"]: document["models"]
        for document in read_json_rows(taken_output)
    }
    assert sorted(models_by_make) == ["Jeep", "Land Rover", "Mazda", "Subaru"]
    assert [list(model.values()) for model in models_by_make["Land Rover"]] == [
        ["Discovery", 1, 67430.0, 67430.0, 67430.0, [2020]],
        ["Discovery Sport", 3, 46500.0, 51245.0, 48875.0, [2020]],
        ["Range Rover Velar", 2, 66903.0, 68520.0, 67711.5, [2020]],
    ]
    assert spark.sql("SELECT max(price), min(year) FROM cars").first() == (
        68520.0,
        2016,
    )


def test_price_report_is_flat_in_csv(run, tmp_path, output):
    source = write_cars(
        tmp_path / "prices.csv", PRICE_FIELDS, "Jeep,Renegade,100,2017\n"
    )
    run("price-report", source, "--format", "csv", "--single-line")
    (jeep,) = (
        list(row.values())
        for row in read_csv_rows(output)
        if row["make_name"] == "Jeep"
    )
    assert jeep == ["Jeep", "Renegade", "2", "100.0", "23141.0", "11620.5", "2017|2019"]


def test_listings_price_report_defaults_to_json(run, tmp_path, taken_output):
    source = odd_tables.write_parquet(
        tmp_path / "cars.parquet", "listings", [dict(zip(COLUMNS, car)) for car in CARS]
    )
    run("listings-price-report", source)
    model_counts = {
        document["make_name"]: len(document["models"])
        for document in read_json_rows(taken_output)
    }
    assert model_counts == {"Jeep": 1, "Land Rover": 3, "Mazda": 1, "Subaru": 1}


def test_comma_lines(run, price_file, output, caplog):
    run("price-comma-lines", price_file)
    assert len(read_output_lines(output)) == 6
    assert (
        "Land Rover,Range Rover Velar,2,66903.00,68520.00,67711.50,2020"
        in read_output_lines(output)
    )
    assert "result_rows=6" in caplog.text


def test_tab_lines_are_sorted(run, price_file, output):
    run("price-tab-lines", price_file)
    assert read_output_lines(output) == [
        "Jeep\tRenegade\t1\t23141.0\t23141.0\t23141.00\t2019",
        "Land Rover\tDiscovery\t1\t67430.0\t67430.0\t67430.00\t2020",
        "Land Rover\tDiscovery Sport\t3\t46500.0\t51245.0\t48875.00\t2020",
        "Land Rover\tRange Rover Velar\t2\t66903.0\t68520.0\t67711.50\t2020",
        "Mazda\tMAZDA3\t1\t23695.0\t23695.0\t23695.00\t2019",
        "Subaru\tWRX STI\t1\t46995.0\t46995.0\t46995.00\t2016",
    ]


def test_segment_report(spark, run, segment_file, taken_output, caplog):
    run("segment-report", segment_file)
    rows = read_csv_rows(taken_output)
    assert list(rows[0]) == [
        "city",
        "year",
        "fascia",
        "num_modelli",
        "num_auto",
        "avg_daysonmarket",
        "top3_str",
    ]
    expected = [
        ("Bayamon", "2019", "media", "2", "2", "484.5", "café,rear,camera"),
        ("Guaynabo", "2016", "media", "1", "1", "1233.0", ""),
        ("San Juan", "2020", "alta", "3", "4", "176.0", "pack,black"),
        ("San Juan", "2020", "media", "1", "2", "172.0", "alloy,cargo,front"),
    ]
    assert_same_rows(rows, expected)
    assert "result_rows=4 elapsed_seconds=" in caplog.text
    assert spark.sql("SELECT count(*) FROM cars WHERE fascia = 'alta'").first() == (4,)


def test_padded_lines_are_sorted_and_have_three_word_fields(run, segment_file, output):
    run("segment-padded-lines", segment_file)
    assert read_output_lines(output) == [
        "Bayamon,2019,Media,2,2,484.5,café,more,rear",
        "Guaynabo,2016,Media,1,1,1233.0,n/a,n/a,n/a",
        "San Juan,2020,Alta,3,4,176.0,pack,black,n/a",
        "San Juan,2020,Media,1,2,172.0,alloy,cargo,front",
    ]


def test_ascii_lines_job_logs_unparsable_records(run, tmp_path, output, caplog):
    extra_lines = f"Oxby,2019,call us,Tel,3,text\n\n{','.join(SEGMENT_FIELDS)}\n"
    run(
        "segment-ascii-lines",
        write_cars(tmp_path / "segments.csv", SEGMENT_FIELDS, extra_lines),
    )
    assert sorted(read_output_lines(output)) == [
        "Bayamon,2019,media,2,2,484.50,rear,camera,seats",
        "Guaynabo,2016,media,1,1,1233.00,",
        "San Juan,2020,alta,3,4,176.00,pack,black",
        "San Juan,2020,media,1,2,172.00,alloy,cargo,front",
    ]
    parse_errors = {
        entry["line"]: entry["reason"]
        for entry in read_json_rows(output / "_unparsable")
    }
    assert parse_errors == {
        "Oxby,2019,call us,Tel,3,text": "bad_price",
        "": "too_few_fields",
    }
    assert "raw_lines=11 parsed_lines=9 groups=4" in caplog.text


@pytest.mark.parametrize(
    ("command", "header", "kept"),
    [
        ("clean-price-input", ["model_name", "make_name", "year", "price"], CARS),
        (
            "clean-segment-input",
            ["city", "year", "price", "daysonmarket", "description", "model_name"],
            CARS[:-1],
        ),
    ],
)
def test_cleaning_keeps_complete_rows(
    run, tmp_path, taken_output, command, header, kept
):
    run(
        command,
        write_cars(
            tmp_path / "extract.csv", extra_lines="Arvo,Tel,N/A,2019,Oxby,3,text\n"
        ),
    )
    rows = read_csv_rows(taken_output)
    assert list(rows[0]) == header
    assert_same_rows(
        rows, [[str(car[COLUMNS.index(name)]) for name in header] for car in kept]
    )


def test_typed_load_keeps_all_records_and_flags_invalid_columns(
    run, tmp_path, taken_output, caplog
):
    run(
        "typed-load",
        write_cars(
            tmp_path / "extract.csv",
            extra_lines=" Arvo,Tel,call us,2019.0,Oxby,NA,text\n",
        ),
    )
    (arvo,) = pq.read_table(
        taken_output, filters=[("make_name", "=", "Arvo")]
    ).to_pylist()
    assert (arvo["bad_columns"], arvo["band"], arvo["daysonmarket"]) == (
        ["price", "year"],
        None,
        None,
    )
    assert "rows_with_bad_values=1 result_rows=10" in caplog.text


def test_two_stage_job_skips_cleaning_on_restart(
    run, tmp_path, output, caplog, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    extract_path = write_cars(
        tmp_path / "extract.csv", extra_lines="Arvo,Tel,call us,2019,Oxby,3,text\n"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "summarise_segments", raise_interrupted)
        run("extract-to-segment-report", extract_path)
    cleaned_files = set((output / "cleaned").iterdir())

    run("extract-to-segment-report", extract_path)
    assert set((output / "cleaned").iterdir()) == cleaned_files
    assert "raw_rows=10 cleaned_rows=9 parsed_rows=8 result_rows=3" in caplog.text


def test_two_stage_job_reruns_cleaning_when_extract_changes(run, tmp_path, output):
    run("extract-to-price-report", write_cars(tmp_path / "extract.csv"))
    run(
        "extract-to-price-report",
        write_cars(tmp_path / "extract.csv", extra_lines="Arvo,Tel,900,2019\n"),
    )
    assert pq.read_table(output / "report").num_rows == 7


@pytest.mark.parametrize(
    ("options", "price_type"), [([], "double"), (["--infer-types"], "int")]
)
def test_custom_sql_uses_declared_or_inferred_schema(
    run, price_file, output, options, price_type
):
    statement = "SELECT typeof(price) AS kind, sort_array(collect_set(year)) AS years FROM cars GROUP BY 1"
    run("sql", price_file, "--statement", statement, "--format", "csv", *options)
    assert read_csv_rows(output) == [{"kind": price_type, "years": "[2016,2019,2020]"}]


def test_export_of_merged_batches_matches_named_query(run, odd_dir, tmp_path, output):
    listings = odd_tables.make_listings()
    for batch_id, rows in [
        ("monday", listings[:100]),
        ("tuesday", listings[100:]),
        ("monday", listings[:100]),
    ]:
        batch_path = odd_tables.write_parquet(
            tmp_path / f"{batch_id}.parquet", "listings", rows
        )
        run(
            "merge price-report",
            batch_path,
            "--batch-id",
            batch_id,
            target=tmp_path / "store",
        )
    run("export", tmp_path / "store")
    run("query price_stats", odd_dir, target=tmp_path / "at_once")
    assert read_json_rows(output)
    assert_same_rows(read_json_rows(output), read_json_rows(tmp_path / "at_once"))


def test_crawl_can_be_merged_after_feed(run, odd_dir, tmp_path, output):
    for kind, table in (("feed", "listing_updates"), ("crawl", "listings")):
        run(
            f"merge {kind}",
            table_path(odd_dir, table),
            "--batch-id",
            kind,
            target=tmp_path / "store",
        )
    run("export", tmp_path / "store", "--table", "listings", "--format", "parquet")
    active_listings = pq.read_table(
        output, columns=["listing_id", "update_id"], filters=[("removed", "=", False)]
    )
    assert_matches_statement(
        active_listings,
        f"SELECT listing_id, update_id FROM ({load_statements()['listing_upsert']})",
        odd_dir,
    )


@pytest.mark.parametrize(
    "command",
    [
        "price-comma-lines",
        "price-tab-lines",
        "segment-ascii-lines",
        "segment-padded-lines",
    ],
)
def test_text_reports_do_not_overwrite_existing_output(
    run, price_file, taken_output, command
):
    with pytest.raises(SystemExit, match="already exists"):
        run(command, price_file)
    assert [path.name for path in taken_output.iterdir()] == ["part-old"]


def test_rejects_output_path_containing_input(run, price_file):
    with pytest.raises(SystemExit, match="would replace the input"):
        run("price-report", price_file, target=price_file.parent)
    assert price_file.exists()


def test_rejects_output_path_inside_input(run, price_file):
    with pytest.raises(SystemExit, match="would become part of the input"):
        run("price-report", price_file.parent, target=price_file.parent / "report")


def test_rejects_unknown_format_before_writing(run, price_file, taken_output):
    with pytest.raises(SystemExit):
        run("listings-price-report", price_file, "--format", "xml")
    assert read_output_lines(taken_output) == ["earlier"]


def test_path_options_are_required_and_accept_aliases():
    args = cli.build_parser().parse_args(
        ["price-report", "--input_path", "a", "--output_path", "b"]
    )
    assert (args.input_path, args.output_path) == ("a", "b")
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["price-report", "--input", "a"])


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.split())
