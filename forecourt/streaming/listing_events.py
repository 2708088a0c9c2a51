"""Events that depend on the order of a listing's updates: price drops and removals.

An out-of-order update can change the results for adjacent updates. Each job therefore stores the
columns it needs in a ``history`` table, and every batch recomputes the results for the affected listings.
Unlike per-key streaming state, this never loads one listing's whole history into a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.bands import DEFAULT_PRICE_BANDS
from forecourt.functions.dates import MICROS_PER_DAY
from forecourt.functions.numbers import is_positive
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.skew import is_skewed
from forecourt.sources.batch_store import Tables
from forecourt.streaming.runner import replay_and_read_report, start_store_stream


def price_cuts(updates: DataFrame) -> DataFrame:
    """Return the updates priced below the listing's previous update. Expects deduplicated updates with prices."""
    ordered_groups = _group_by_listing(updates, "updated_at", "update_id")
    price_drops_df = (
        ordered_groups.with_previous(col("price"), "old_price")
        .rows()
        .where("price < old_price")
    )
    return price_drops_df.select(
        "update_id",
        "listing_id",
        "updated_at",
        "old_price",
        col("price").alias("new_price"),
        DEFAULT_PRICE_BANDS.of("old_price").alias("old_band"),
        DEFAULT_PRICE_BANDS.of("price").alias("new_band"),
    )


def match_removals(updates: DataFrame, within_days: int = 90) -> DataFrame:
    """Match each distinct add event to the listing's first removal at or after it, up to ``within_days`` later.

    This is a sort-based as-of join, which avoids a many-to-many join of a listing's adds and removals.
    """
    # "add" sorts before "remove" on ties, so an add can match a removal with the same timestamp.
    ordered_groups = _group_by_listing(updates, "updated_at", "op", "update_id")
    adds_df = (
        ordered_groups.with_next(expr("IF(op = 'remove', updated_at, NULL)"), "removal")
        .rows()
        .where("op = 'add'")
    )
    elapsed_micros = unix_micros("removal") - unix_micros("updated_at")
    is_within_limit = elapsed_micros <= within_days * MICROS_PER_DAY
    return adds_df.select(
        "update_id",
        "listing_id",
        col("updated_at").alias("added_at"),
        when(is_within_limit, col("removal")).alias("removed_at"),
        when(is_within_limit, elapsed_micros / MICROS_PER_DAY).alias("days_to_removal"),
    )


def _group_by_listing(updates: DataFrame, *order_by: str) -> OrderedGroups:
    return OrderedGroups.of(
        updates, ["listing_id"], order_by, is_skewed(updates, ["listing_id"])
    )


def start_price_drops(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``report`` of price drops. A late update can insert, correct or retract a row."""
    priced_df = updates.where((col("op") != "remove") & is_positive("price"))
    events_df = priced_df.select("update_id", "listing_id", "updated_at", "price")
    return _start_per_listing(events_df, price_cuts, folder, every)


def start_time_to_removal(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``report`` of every new offer and its removal, if any."""
    events_df = updates.where("op IN ('add', 'remove')").select(
        "update_id", "listing_id", "updated_at", "op"
    )
    return _start_per_listing(events_df, match_removals, folder, every)


def _start_per_listing(
    events_df: DataFrame,
    report_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        history = tables.merge("history", batch_df, ["listing_id"], DataFrame.distinct)
        tables.replace("report", report_fn(history.rows), history.touched)

    return start_store_stream(events_df, folder, process_batch, every)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return each price drop with its old and new price and band."""
    return replay_and_read_report(spark, data_dir, "listing_updates", start_price_drops)


def stream_time_to_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return each added offer with its removal, if one follows within 90 days.

    Unlike days on market, which is a snapshot, this measures an offer's total lifetime.
    """
    return replay_and_read_report(
        spark, data_dir, "listing_updates", start_time_to_removal
    )
