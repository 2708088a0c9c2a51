"""Cluster spelling variants of model names, which otherwise form separate groups in the price report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lower,
)

from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import MODEL_KEY, drop_incomplete_rows
from forecourt.scratch import materialize
from forecourt.sources.tables import read_listings


def group_spellings(cars: DataFrame, min_length: int = 5) -> DataFrame:
    """Map each make and model name to the most frequent name in its connected component.

    Names within a make are linked if they differ only in case, or if both have at least ``min_length``
    characters, the same digits and an edit distance of one. The digit check separates ``Tel 250`` from ``Tel 350``.
    """
    name_counts = materialize(
        cars.groupBy(*MODEL_KEY)
        .agg(count("*").alias("car_count"))
        .withColumn("form", lower("model_name"))
        .withColumn(
            "node", concat_ws(":", length("make_name"), concat("make_name", "form"))
        )
    )
    normalised_names = (
        name_counts.where(length("form") >= min_length)
        .select("node", "make_name", "form")
        .distinct()
    )
    members = materialize(
        name_counts.join(
            connected_components(_build_one_edit_edges(normalised_names)),
            "node",
            "left",
        ).select(
            *MODEL_KEY, "car_count", coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        expr("min_by(model_name, struct(-car_count, model_name)) AS main_name"),
        count("*").alias("group_names"),
        F.sum("car_count").alias("group_cars"),
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def _build_one_edit_edges(normalised_names: DataFrame) -> DataFrame:
    """Build edges that connect names at edit distance one, without pairwise comparison.

    Each name expands to every pattern with one wildcard, either replacing a character or inserted at any position.
    Names that share a pattern are exactly one edit apart, so linking each to the smallest node is
    sufficient. The number of names per pattern is bounded by the size of the alphabet.
    """
    prefix_sql = "left(form, hole div 2)"
    suffix_sql = "substr(form, (hole + 1) div 2 + 1)"
    pattern_sql = f"array(make_name, regexp_replace(form, '[^0-9]+', ''), {prefix_sql}, {suffix_sql})"
    return (
        normalised_names.withColumn(
            "hole", explode(expr("sequence(0, 2 * length(form))"))
        )
        .select("node", expr(f"unhex(md5(to_json({pattern_sql}))) AS pattern"))
        .select(F.min("node").over(Window.partitionBy("pattern")), "node")
    )


def model_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each model name to its canonical spelling, the most frequent of its variants."""
    return group_spellings(
        drop_incomplete_rows(read_listings(spark, data_dir), *MODEL_KEY)
    )
