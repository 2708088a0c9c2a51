"""Volume and inventory metrics from the update feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, lit, unix_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import MICROS_PER_HOUR, utc_date
from forecourt.functions.numbers import to_exact_decimal, overflow_amount
from forecourt.operators.listings import SEGMENT_KEY, drop_incomplete_rows, with_band
from forecourt.operators.ranking import first_row_per_group
from forecourt.operators.versions import updates_to_versions, latest_versions
from forecourt.sources.batch_store import Tables
from forecourt.streaming.redeliveries import deduplicate_updates
from forecourt.streaming.runner import (
    replay_and_read_report,
    start_append_stream,
    start_store_stream,
)

LATE_THRESHOLD_HOURS = 48

_DAY_KEYS = ("day", "band")


def start_daily_band_volume(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``report`` of added and changed offers per UTC day and band, excluding duplicate and late updates."""
    offers_df = with_band(
        drop_incomplete_rows(
            updates.where(~_is_late() & col("op").isin("add", "change")), "price"
        )
    )
    deduplicated_df = deduplicate_updates(
        offers_df.select("update_id", "updated_at", "op", "band", "price")
    )
    daily_volume_df = deduplicated_df.groupBy(
        utc_date("updated_at").alias("day"), "band"
    ).agg(
        count_if(col("op") == "add").alias("add_count"),
        count_if(col("op") == "change").alias("change_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        avg("price").alias("avg_price"),
    )

    def get_latest_totals(totals_df: DataFrame) -> DataFrame:
        return first_row_per_group(
            totals_df, _DAY_KEYS, [desc("add_count"), desc("change_count")]
        )

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        tables.merge("report", batch_df, _DAY_KEYS, get_latest_totals)

    return start_store_stream(daily_volume_df, folder, process_batch, every)


def start_late_updates(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append updates that arrived too late for the daily volume report to the Parquet table ``<folder>/late``."""
    return start_append_stream(
        deduplicate_updates(updates.where(_is_late())), folder, "late", every
    )


def _is_late() -> Column:
    """Check lateness using the update's own timestamps rather than stream progress, so replays are deterministic."""
    return (
        unix_micros("received_at") - unix_micros("updated_at")
        > LATE_THRESHOLD_HOURS * MICROS_PER_HOUR
    )


def start_current_inventory(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``report`` of the inventory count and average price per segment.

    The latest update of every listing is stored. Once that table is too large for a full recompute, each
    batch subtracts the affected listings' previous state from the totals and adds their new state.
    """

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        listings = tables.merge("listings", batch_df, ["listing_id"], latest_versions)
        if listings.touched is None:
            tables.replace(
                "totals", _aggregate_inventory(_inventory_deltas(listings.rows, +1))
            )
            totals_df, touched = tables.read("totals"), None
        else:
            deltas_df = _inventory_deltas(listings.rows, +1).unionByName(
                _inventory_deltas(listings.previous, -1)
            )
            totals_df, touched, _ = tables.merge(
                "totals", deltas_df, SEGMENT_KEY, _aggregate_inventory
            )
        tables.replace("report", _build_inventory_report(totals_df), touched)

    versions_df = updates_to_versions(updates).select(
        "listing_id", "as_of", "update_id", "removed", "city", "year", "price"
    )
    return start_store_stream(versions_df, folder, process_batch, every)


def _inventory_deltas(listings_df: DataFrame, sign: int) -> DataFrame:
    """Return each active listing's signed contribution to its segment totals.

    Prices that overflow the exact decimal sum are counted separately, so every delta is exactly reversible.
    """
    price = col("price")
    return with_band(
        drop_incomplete_rows(listings_df.where("NOT removed"), "city", "year", "price")
    ).select(
        *SEGMENT_KEY,
        overflow_amount(price).alias("outsized_price"),
        lit(sign).cast("long").alias("cars"),
        to_exact_decimal(sign * price).alias("exact_sum"),
    )


def _aggregate_inventory(stock: DataFrame) -> DataFrame:
    agg_exprs = F.sum("cars").alias("cars"), F.sum("exact_sum").alias("exact_sum")
    return (
        stock.groupBy(*SEGMENT_KEY, "outsized_price").agg(*agg_exprs).where("cars != 0")
    )


def _build_inventory_report(totals_df: DataFrame) -> DataFrame:
    num_cars = F.sum("cars")
    exact_sum = F.sum("exact_sum")
    overflow_sum = F.sum(col("outsized_price") * col("cars"))
    avg_price = (
        zeroifnull(exact_sum).cast("double") + zeroifnull(overflow_sum)
    ) / num_cars
    return totals_df.groupBy(*SEGMENT_KEY).agg(
        num_cars.alias("num_cars"), avg_price.alias("avg_price")
    )


def stream_daily_band_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return add counts, change counts and price statistics per UTC day and band.

    An update that took over 48 hours to arrive goes to a side table instead.
    """
    return replay_and_read_report(
        spark, data_dir, "listing_updates", start_daily_band_volume, start_late_updates
    )


def stream_current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return the inventory count and average price per segment."""
    return replay_and_read_report(
        spark, data_dir, "listing_updates", start_current_inventory
    )
