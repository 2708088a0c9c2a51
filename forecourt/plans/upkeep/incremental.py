"""Incremental reports that merge each new batch of listings without rereading earlier batches.

A store holds unrounded ``totals``, which can be summed exactly, and the ``report`` derived from them. The
result therefore matches a full recomputation, regardless of how the batches are split or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.listings import (
    MODEL_KEY,
    SEGMENT_KEY,
    filter_price_report_rows,
    filter_segment_report_rows,
)
from forecourt.operators.price_totals import (
    add_year_totals,
    statistics_from_totals,
    year_totals,
)
from forecourt.operators.tallies import add_tallies, report_from_tally, tally
from forecourt.scratch import new_scratch_path
from forecourt.sources.batch_store import BatchStore, Tables
from forecourt.sources.replay import split_into_time_batches
from forecourt.sources.tables import read_listings


def add_price_batch(store: BatchStore, batch_id: str, listings: DataFrame) -> bool:
    """Merge a batch into the stored price report. Return False if the batch was already applied."""

    def update_tables(tables: Tables) -> None:
        totals = tables.merge(
            "totals",
            year_totals(filter_price_report_rows(listings)),
            MODEL_KEY,
            add_year_totals,
        )
        tables.replace("report", statistics_from_totals(totals.rows), totals.touched)

    return store.apply(batch_id, update_tables)


def add_segment_batch(store: BatchStore, batch_id: str, listings: DataFrame) -> bool:
    """Merge a batch into the stored segment report. Return False if the batch was already applied.

    The totals keep counts for every word, since a later batch can move any word into the top three.
    """

    def update_tables(tables: Tables) -> None:
        totals = tables.merge(
            "totals",
            tally(filter_segment_report_rows(listings)),
            SEGMENT_KEY,
            add_tallies,
        )
        tables.replace("report", report_from_tally(totals.rows), totals.touched)

    return store.apply(batch_id, update_tables)


def price_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price report incrementally from batches of listings and return the stored result."""
    store = BatchStore(spark, new_scratch_path(spark, "price_report"))
    for batch_id, batch in split_into_time_batches(
        read_listings(spark, data_dir), "scraped_at"
    ).items():
        add_price_batch(store, batch_id, batch)
    return store.read("report")


def segment_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment report incrementally from batches of listings and return the stored result."""
    store = BatchStore(spark, new_scratch_path(spark, "segment_report"))
    for batch_id, batch in split_into_time_batches(
        read_listings(spark, data_dir), "scraped_at"
    ).items():
        add_segment_batch(store, batch_id, batch)
    return store.read("report")
