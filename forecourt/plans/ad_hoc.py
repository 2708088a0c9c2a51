"""Ad hoc SQL queries over listing CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.files import require_disjoint_paths
from forecourt.operators.listings import CAR_COLUMNS, with_band
from forecourt.operators.parsing import with_parsed_numbers
from forecourt.plans.outcome import Outcome, job, publish
from forecourt.sources.csv_files import CsvFiles, read_with_inferred_types
from forecourt.sources.sinks import require_format


def register_cars(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Register CSV files as the temporary view ``cars``.

    The view has the seven listing columns and ``band``; invalid numbers and missing columns are null. With
    ``infer_types`` it uses the schema that Spark infers from the files instead.
    """
    if infer_types:
        cars = read_with_inferred_types(spark, path)
    else:
        cars = with_band(
            with_parsed_numbers(
                CsvFiles(spark, path).by_name(CAR_COLUMNS).drop("source")
            )
        )
    cars.createOrReplaceTempView("cars")
    return cars


@job
def run_sql(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    statement: str,
    file_format: str = "json",
    infer_types: bool = False,
) -> Outcome:
    """Run a SQL statement against CSV files registered as the view ``cars``, and write the result."""
    require_format(file_format)
    require_disjoint_paths(spark, input_path, output_path)
    register_cars(spark, input_path, infer_types)
    return publish(spark.sql(statement), output_path, file_format)
