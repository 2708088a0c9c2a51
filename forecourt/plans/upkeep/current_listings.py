"""Maintain the current state of each listing and the stored segment metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from forecourt.operators.listings import SEGMENT_KEY, filter_segment_report_rows
from forecourt.operators.versions import (
    VERSION_ORDER,
    union_versions,
    listings_to_versions,
    updates_to_versions,
    latest_versions,
)
from forecourt.scratch import new_scratch_path
from forecourt.sources.batch_store import BatchStore, Tables
from forecourt.sources.replay import split_into_time_batches
from forecourt.sources.tables import read_listings, read_table

_METRIC_COLUMNS = ("cars", "models", "days_sum")


def add_crawl_batch(store: BatchStore, batch_id: str, listings: DataFrame) -> bool:
    """Upsert crawled rows into the stored ``listings``. Return False if the batch was already applied."""
    return _merge_versions(store, batch_id, listings_to_versions(listings))


def add_feed_batch(store: BatchStore, batch_id: str, updates: DataFrame) -> bool:
    """Upsert feed updates into the stored ``listings``. Return False if the batch was already applied."""
    return _merge_versions(store, batch_id, updates_to_versions(updates))


def _merge_versions(store: BatchStore, batch_id: str, versions: DataFrame) -> bool:
    def upsert_listings(tables: Tables) -> None:
        tables.merge(
            "listings",
            versions,
            ["listing_id"],
            latest_versions,
            latest_by=VERSION_ORDER,
        )

    return store.apply(batch_id, upsert_listings)


def filter_active_listings(states: DataFrame) -> DataFrame:
    """Filter out removed listings, which are only kept as tombstones to guard against late-arriving updates."""
    return states.where("NOT removed").drop("removed")


def compute_segment_metrics(listings: DataFrame) -> DataFrame:
    """Compute the car count, distinct model count and total days on market per segment."""
    return (
        filter_segment_report_rows(listings)
        .groupBy(*SEGMENT_KEY)
        .agg(
            count("*").alias("cars"),
            count_distinct("model_name").alias("models"),
            expr("nvl(sum(daysonmarket), 0) AS days_sum"),
        )
    )


def diff_segment_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the ``old`` segment metrics into the ``new`` ones."""
    before, after = (
        metrics.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in _METRIC_COLUMNS}
        )
        for prefix, metrics in (("old", old), ("new", new))
    )
    diff_columns = [
        f"{prefix}_{name}" for name in _METRIC_COLUMNS for prefix in ("old", "new")
    ]
    action = "CASE WHEN old_cars = 0 THEN 'insert' WHEN new_cars = 0 THEN 'delete' ELSE 'update' END AS action"
    return (
        before.join(after, list(SEGMENT_KEY), "full")
        .fillna(0, diff_columns)
        .where(" OR ".join(f"old_{name} != new_{name}" for name in _METRIC_COLUMNS))
        .selectExpr(*SEGMENT_KEY, action, *diff_columns)
    )


def apply_changes(tables: Tables, changes: DataFrame) -> None:
    """Apply changes to the stored report. This is idempotent because they hold new values rather than deltas."""
    upserts = changes.where("action != 'delete'").selectExpr(
        *SEGMENT_KEY, *(f"new_{name} AS {name}" for name in _METRIC_COLUMNS)
    )
    tables.replace("report", upserts, changes.select(*SEGMENT_KEY))


def refresh_segments(store: BatchStore, batch_id: str, listings: DataFrame) -> bool:
    """Refresh the stored ``report`` from the active ``listings`` and store the diff as ``changes``.

    The first batch only stores the report.
    """

    def refresh_report(tables: Tables) -> None:
        if "report" not in tables:
            tables.replace("report", compute_segment_metrics(listings))
            return
        tables.replace(
            "changes",
            diff_segment_metrics(
                tables.read("report"), compute_segment_metrics(listings)
            ),
        )
        apply_changes(tables, tables.read("changes"))

    return store.apply(batch_id, refresh_report)


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each active listing after merging the feed into the crawl batch by batch.

    ``as_of`` and ``update_id`` identify the retained version. The result is independent of arrival order.
    """
    store = BatchStore(spark, new_scratch_path(spark, "current_listings"))
    add_crawl_batch(store, "crawl", read_listings(spark, data_dir))
    for batch_id, batch in split_into_time_batches(
        read_table(spark, data_dir, "listing_updates"), "received_at"
    ).items():
        add_feed_batch(store, batch_id, batch)
    return filter_active_listings(store.read("listings"))


def segment_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that bring the crawl's stored segment metrics up to date.

    Each changed segment includes its car count, model count and total days before and after applying the feed.
    """
    listings = read_listings(spark, data_dir)
    updates = read_table(spark, data_dir, "listing_updates")
    store = BatchStore(spark, new_scratch_path(spark, "segment_figures"))
    refresh_segments(
        store,
        "crawl",
        filter_active_listings(latest_versions(listings_to_versions(listings))),
    )
    refresh_segments(
        store,
        "feed",
        filter_active_listings(latest_versions(union_versions(listings, updates))),
    )
    return store.read("changes")
