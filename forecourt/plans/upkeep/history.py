"""Price history reconstructed from crawl snapshots and feed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lead,
    struct,
    when,
)

from forecourt.functions.dates import utc_month
from forecourt.functions.numbers import is_finite
from forecourt.operators.listings import MODEL_KEY, filter_price_report_rows, with_band
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.skew import is_skewed
from forecourt.operators.versions import union_versions, latest_versions
from forecourt.scratch import new_scratch_path
from forecourt.sources.sinks import write_table
from forecourt.sources.tables import read_listings, read_table


def build_price_periods(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per listing and period of constant price.

    ``valid_to`` is exclusive, or null for an open period. A removal or an invalid price also ends a period.
    """
    price = when(~col("removed") & is_finite("price"), col("price"))
    prices = latest_versions(versions, "as_of").select(
        "listing_id", "as_of", price.alias("price")
    )
    changes = (
        OrderedGroups.of(
            prices, ["listing_id"], ["as_of"], is_skewed(versions, ["listing_id"])
        )
        .with_previous(struct("price"), "previous")
        .where(expr("NOT price <=> previous.price"))
        .with_next(col("as_of"), "valid_to")
        .rows()
    )
    periods = changes.where("price IS NOT NULL").selectExpr(
        "listing_id", "as_of AS valid_from", "valid_to", "price"
    )
    return with_band(periods)


def compute_month_end_statistics(versions: DataFrame) -> DataFrame:
    """Compute month-end price statistics per model for every month with at least one listing version.

    A listing's last version in a month is valid until its next month-end version. Versions with the same
    validity interval are pre-aggregated, so only their totals are exploded into one row per month.
    """
    with_month = versions.withColumn("since", utc_month("as_of"))
    # The collected set stays small: one entry per calendar month.
    months = with_month.agg(collect_set("since")).scalar()
    month_end_versions = latest_versions(with_month, "since").withColumn(
        "until", lead("since").over(Window.partitionBy("listing_id").orderBy("since"))
    )
    interval_totals = (
        filter_price_report_rows(month_end_versions.where("NOT removed"))
        .groupBy(*MODEL_KEY, "since", "until")
        .agg(
            count("*").alias("cars"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
            F.sum("price").alias("price_sum"),
        )
    )
    active_months = expr(
        "filter(months, month -> month >= since AND (until IS NULL OR month < until))"
    )
    return (
        interval_totals.withColumn("months", months)
        .withColumn("month", explode(active_months))
        .groupBy("month", *MODEL_KEY)
        .agg(
            F.sum("cars").alias("car_count"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            expr("sum(price_sum) / sum(cars) AS avg_price"),
        )
    )


def _read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_versions(
        read_listings(spark, data_dir), read_table(spark, data_dir, "listing_updates")
    )


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's periods of constant price, combining crawl and feed data."""
    return write_table(
        build_price_periods(_read_versions(spark, data_dir)),
        new_scratch_path(spark, "price_history"),
    )


def month_end_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car counts and price statistics per model for listings active at the end of each UTC month."""
    return compute_month_end_statistics(_read_versions(spark, data_dir))
