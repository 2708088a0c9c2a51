"""Reports maintained incrementally from a stream.

Spark keeps the price totals in its state store and emits the rows each batch changes. Counts only
increase, so the version of a row with the highest count is the latest. Word counts have too many keys
for per-key state lookups, so each batch is merged into a stored table instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when, window
from pyspark.sql.streaming import StreamingQuery

from forecourt.files import OutputPathError
from forecourt.operators.bundles import (
    merge_bundles,
    pack_bundles,
    get_top_k_candidates,
)
from forecourt.operators.listings import (
    MODEL_KEY,
    MODEL_YEAR_KEY,
    SEGMENT_KEY,
    drop_incomplete_rows,
    filter_price_report_rows,
    filter_segment_report_rows,
    with_band,
)
from forecourt.operators.price_totals import statistics_from_totals, year_totals
from forecourt.operators.ranking import first_row_per_group, collect_in_rank_order
from forecourt.operators.tallies import report_from_tally, tally
from forecourt.operators.terms import get_top_word_rows, explode_words
from forecourt.scratch import materialize
from forecourt.sources.batch_store import Tables
from forecourt.streaming.redeliveries import deduplicate_updates
from forecourt.streaming.runner import replay_and_read_report, start_store_stream

_WINDOW_KEYS = ("window_start", "band")


def start_price_report(
    listings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the price ``report`` from a stream of listings."""

    def get_latest_totals(totals_df: DataFrame) -> DataFrame:
        return first_row_per_group(totals_df, MODEL_YEAR_KEY, [desc("car_count")])

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        totals = tables.merge("totals", batch_df, MODEL_KEY, get_latest_totals)
        tables.replace("report", statistics_from_totals(totals.rows), totals.touched)

    return start_store_stream(
        year_totals(filter_price_report_rows(listings)), folder, process_batch, every
    )


def start_segment_report(
    listings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the segment ``report`` from a stream of listings."""
    cars_df = filter_segment_report_rows(listings).select(
        *SEGMENT_KEY, "model_name", "daysonmarket", "description"
    )
    return _start_top_words_stream(
        cars_df, tally, SEGMENT_KEY, report_from_tally, folder, every
    )


def start_window_top_words(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a ``report`` of new offer counts and top words per band, in 14-day windows starting each Monday."""
    offers = with_band(drop_incomplete_rows(updates.where("op = 'add'"), "price"))
    deduplicated_df = deduplicate_updates(
        offers.select("update_id", "updated_at", "band", "description")
    )
    return _start_top_words_stream(
        deduplicated_df,
        _count_window_words,
        _WINDOW_KEYS,
        _build_window_report,
        folder,
        every,
    )


def _count_window_words(offers: DataFrame) -> DataFrame:
    # Windows are aligned to 1970-01-01 UTC, a Thursday, so a 4-day offset starts them on Monday.
    sliding_window = window("updated_at", "14 days", "7 days", startTime="4 days")
    words_df = explode_words(offers).withColumn(
        "window_start", sliding_window.getField("start")
    )
    return words_df.groupBy(*_WINDOW_KEYS, "word").agg(count("*").alias("occurrences"))


def _build_window_report(counts: DataFrame) -> DataFrame:
    num_cars = F.sum(when(col("word").isNull(), col("occurrences")))
    ranked_df = get_top_word_rows(counts, _WINDOW_KEYS)
    return ranked_df.groupBy(*_WINDOW_KEYS).agg(
        num_cars.alias("num_cars"), collect_in_rank_order("word").alias("top_words")
    )


def _start_top_words_stream(
    cars_df: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Maintain a ``report`` of top words per group, merging each batch's ``count_fn`` output into ``counts``.

    Counts are stored for every word, since any word may enter the top k in a later batch.
    """

    def process_batch(tables: Tables, batch_df: DataFrame) -> None:
        if "report" in tables and "counts" not in tables:
            raise OutputPathError(
                f"{folder} holds a report without its word counts; stream into a new folder"
            )
        batch_counts_df = materialize(pack_bundles(count_fn(batch_df), keys))
        counts = tables.merge(
            "counts",
            batch_counts_df,
            keys,
            lambda bundles_df: merge_bundles(bundles_df, keys),
        )
        tables.replace(
            "report", report_fn(get_top_k_candidates(counts.rows)), counts.touched
        )

    return start_store_stream(cars_df, folder, process_batch, every)


def stream_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all listings as a stream and return the final price report."""
    return replay_and_read_report(spark, data_dir, "listings", start_price_report)


def stream_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all listings as a stream and return the final segment report."""
    return replay_and_read_report(spark, data_dir, "listings", start_segment_report)


def stream_window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the update feed and return new offer counts and top words per band and 14-day sliding window."""
    return replay_and_read_report(
        spark, data_dir, "listing_updates", start_window_top_words
    )
