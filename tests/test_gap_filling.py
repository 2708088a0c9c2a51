"""Test scan counts and edge cases for group-based imputation. All names in the test data are fictional."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, DataFrameWriter

from forecourt.operators.quantiles import positions
from forecourt.plans.upkeep.gap_filling import impute_missing_values
from forecourt.sources.tables import SCHEMAS, read_listings
from tests.comparing import assert_same_rows
from tests.odd_tables import START

COLUMNS = (
    "listing_id",
    "make_name",
    "model_name",
    "city",
    "year",
    "price",
    "daysonmarket",
    "dealer_id",
    "description",
)


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_imputation_scans_source_once_and_snapshots_three_times(
    spark, odd_dir, monkeypatch, capsys
):
    session = spark.newSession()
    write_plans = {}
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        write_plans[path] = capture_query_plan(writer._df, capsys)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    imputed_df = impute_missing_values(read_listings(session, odd_dir))
    plans = "".join([*write_plans.values(), capture_query_plan(imputed_df, capsys)])
    snapshots_path = next(iter(write_plans))
    assert (plans.count("listings.parquet"), plans.count(snapshots_path)) == (1, 3)


def test_positions_uses_one_sort_and_one_window(spark, capsys):
    counts = spark.range(9).selectExpr(
        "id % 2 AS key", "id AS value", "id + 1 AS copies"
    )
    plan = capture_query_plan(positions(counts, ["key"], "value", skewed=False), capsys)
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 1)


def test_imputation_skips_null_keys_and_drops_only_exact_duplicates(any_spark):
    unchanged = [
        (1, "Arvo", "Tel", "Oxby", 2019, 100.0, 2**31 - 1, 1, "one text"),
        (2, "Arvo", "Tel", "Pell", 2019, 300.0, 5, 1, "same id and time"),
        (2, "Arvo", "Tel", "Pell", 2019, 300.0, 5, 1, None),
        (3, "Arvo", "Tel", "Oxby", 2020, 50.0, 2**31 - 1, 1, ""),
        (None, "Arvo", None, "Quär", 2001, 7.0, None, None, None),
        (5, None, None, None, None, None, None, None, None),
        (6, "Arvo", None, None, None, None, 3, 2, None),
    ]
    incomplete = [
        (7, "Arvo", " Tel", "", 2019, math.nan, None, 1, None),
        (8, "Arvo", "Tel", "Oxby", None, math.inf, None, None, None),
        (9, "\t", "Tel", "Pell", None, None, 5, None, None),
    ]
    imputed = [
        (7, "Arvo", "Tel", "Oxby", 2019, 300.0, None, 1, None, ["city", "price"]),
        (
            8,
            "Arvo",
            "Tel",
            "Oxby",
            2019,
            100.0,
            2**31 - 1,
            None,
            None,
            ["daysonmarket", "price", "year"],
        ),
        (9, "Arvo", "Tel", "Pell", None, None, 5, None, None, ["make_name"]),
    ]
    rows = [
        {**dict(zip(COLUMNS, row)), "scraped_at": START}
        for row in [*unchanged, *incomplete, *unchanged[:1] * 3]
    ]
    result = impute_missing_values(any_spark.createDataFrame(rows, SCHEMAS["listings"]))
    assert_same_rows(
        result.select(*COLUMNS, "filled_columns"),
        [*((*row, []) for row in unchanged), *imputed],
    )
