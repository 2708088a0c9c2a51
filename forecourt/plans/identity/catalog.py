"""Validate listed makes, models and years against the model catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count, expr, lit, struct

from forecourt.functions.text import normalise_name
from forecourt.operators.listings import MODEL_YEAR_KEY, drop_incomplete_rows
from forecourt.sources.tables import read_listings, read_table


def match_catalog(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog match status and latest matching generation per make, model and year.

    Listings are aggregated first, so the joins process one row per combination.
    """
    join_keys = {
        "make_key": normalise_name("make_name"),
        "model_key": normalise_name("model_name"),
    }
    keyed_catalog = catalog.withColumns(join_keys)
    makes = keyed_catalog.select("make_key", lit(True).alias("make_known")).distinct()
    generation = struct("first_year", "catalog_id", "last_year", "body_type")
    models = keyed_catalog.groupBy(*join_keys).agg(
        collect_list(generation).alias("generations")
    )
    latest_match_sql = "array_max(filter(generations, g -> year >= g.first_year AND year <= nvl(g.last_year, year)))"
    status = """CASE WHEN make_name IS NULL OR model_name IS NULL OR year IS NULL THEN 'incomplete'
                     WHEN make_known IS NULL THEN 'unknown_make'
                     WHEN generations IS NULL THEN 'unknown_model'
                     WHEN covering IS NULL THEN 'unknown_year'
                     ELSE 'ok' END AS status"""
    return (
        drop_incomplete_rows(listings)
        .groupBy(*MODEL_YEAR_KEY)
        .agg(count("*").alias("car_count"))
        .withColumns(join_keys)
        .join(makes, "make_key", "left")
        .join(models, list(join_keys), "left")
        .withColumn("covering", expr(latest_match_sql))
        .selectExpr(
            *MODEL_YEAR_KEY,
            "car_count",
            status,
            "covering.catalog_id",
            "covering.body_type",
        )
    )


def catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listed make, model and year in the catalog and report the matching generation.

    ``status`` is incomplete, unknown_make, unknown_model, unknown_year or ok. Matching is case-insensitive.
    """
    return match_catalog(
        read_listings(spark, data_dir), read_table(spark, data_dir, "model_catalog")
    )
