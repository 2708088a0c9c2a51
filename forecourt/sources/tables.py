"""Schemas and readers for the Parquet tables in a listings data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CAR_SCHEMA = "make_name string, model_name string, city string, year int, price double, daysonmarket int, description string"
_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "listings": (
        f"listing_id bigint, {_CAR_SCHEMA}, mileage double, dealer_id bigint, relisted_from bigint, scraped_at timestamp"
    ),
    "listing_updates": (
        f"update_id bigint, listing_id bigint, op string, {_CAR_SCHEMA}, updated_at timestamp, received_at timestamp"
    ),
    "extract_lines": _LINES_SCHEMA,
    "price_lines": _LINES_SCHEMA,
    "segment_lines": _LINES_SCHEMA,
    "model_catalog": (
        "catalog_id bigint, make_name string, model_name string, body_type string, first_year int, last_year int"
    ),
    "stop_words": "word string, list_name string",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_as(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory using the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return read_as(spark, table_path(data_dir, table), table)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_listing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings with enough partitions for jobs dominated by parsing descriptions."""
    return ensure_min_parallelism(read_listings(spark, data_dir))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few partitions to keep the cores busy. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
