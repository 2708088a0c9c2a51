"""Survival analysis of time on market, with open listings right-censored (Kaplan and Meier, 1958)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, product, struct

from forecourt.functions.dates import MICROS_PER_DAY
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import drop_incomplete_rows, with_band
from forecourt.operators.ranking import first_row_per_group
from forecourt.scratch import store
from forecourt.sources.tables import read_table


def compute_offer_durations(updates: DataFrame) -> DataFrame:
    """Compute each listing's ``band``, duration in whole ``days`` and ``ended`` flag.

    The duration runs from the first add to the first subsequent removal. Without such a removal, it is
    censored at the feed's last update. Listings whose first add lacks a city or price are excluded.
    """
    first_adds = first_row_per_group(
        updates.where("op = 'add'"), ["listing_id"], ["updated_at", "update_id"]
    )
    event_order = struct("updated_at", "update_id")
    valid_adds = with_band(drop_incomplete_rows(first_adds, "city", "price"))
    offers = store(
        valid_adds.select("listing_id", "city", "band", event_order.alias("added"))
    )

    removals = updates.where("op = 'remove'").select(
        "listing_id", event_order.alias("removed")
    )
    later_removals = lookup_join(removals, offers, ["listing_id"]).where(
        "removed > added"
    )
    first_removals = later_removals.groupBy("listing_id").agg(
        F.min("removed.updated_at").alias("removed_at")
    )
    observation_end = coalesce("removed_at", updates.agg(F.max("updated_at")).scalar())
    days_expr = f"int((unix_micros(until) - unix_micros(added.updated_at)) div {MICROS_PER_DAY}) AS days"
    observations = offers.frame.join(first_removals, "listing_id", "left").withColumn(
        "until", observation_end
    )
    return observations.selectExpr(
        "city", "band", days_expr, "removed_at IS NOT NULL AS ended"
    )


def compute_survival_curves(durations: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves per city and band. Window functions run on daily counts, never on listings."""
    counts = durations.groupBy("city", "band", "days").agg(
        count_if("ended").alias("removed_count"),
        count_if(~col("ended")).alias("open_count"),
    )
    curve_window = Window.partitionBy("city", "band")
    at_risk = (
        F.sum(expr("removed_count + open_count"))
        .over(curve_window.orderBy(desc("days")))
        .alias("at_risk")
    )
    survival_probability = product(expr("1 - removed_count / at_risk")).over(
        curve_window.orderBy("days")
    )
    risk_table = counts.select(
        "city", "band", "days", at_risk, "removed_count", "open_count"
    )
    return risk_table.withColumn("share_remaining", survival_probability)


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still on the market after each day, per city and price band.

    Unlike mean days on market, this treats unsold cars as censored at the end of their observation period.
    """
    return compute_survival_curves(
        compute_offer_durations(read_table(spark, data_dir, "listing_updates"))
    )
