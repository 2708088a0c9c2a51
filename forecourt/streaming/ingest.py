"""Streaming validation of price lines.

Both outputs are append-only, so they use Spark's built-in file sink, whose metadata log makes
batch retries idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.parsing import PRICE_FIELDS, parse_price_lines
from forecourt.sources.sinks import read_output
from forecourt.streaming.runner import replay, start_append_stream

CARS_SCHEMA = "file_id bigint, line_no bigint, make_name string, model_name string, price double, year int"


def start_car_ingest(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the valid lines as typed rows to the Parquet table ``<folder>/cars``."""
    valid_df = (
        _parse_data_lines(lines)
        .where("problem IS NULL")
        .select("file_id", "line_no", *PRICE_FIELDS)
    )
    return start_append_stream(valid_df, folder, "cars", every)


def start_quarantine(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append invalid lines and their rejection reasons to ``<folder>/quarantine``, skipping blank lines and headers."""
    rejected_df = (
        _parse_data_lines(lines)
        .where("problem != 'blank'")
        .selectExpr("file_id", "line_no", "line", "problem AS reason")
    )
    return start_append_stream(rejected_df, folder, "quarantine", every)


def _parse_data_lines(lines: DataFrame) -> DataFrame:
    return parse_price_lines(lines.where(col("line") != ",".join(PRICE_FIELDS)))


def stream_price_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all price lines through validation and return the valid, typed rows."""
    folder = replay(spark, data_dir, "price_lines", start_car_ingest, start_quarantine)
    return read_output(spark, f"{folder}/cars", "parquet", CARS_SCHEMA)
