"""Registry and entry point for streaming jobs that read a directory of incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.sources.replay import read_file_stream
from forecourt.streaming import ingest, listing_events, market, reports
from forecourt.streaming.runner import await_all

# Job name -> (table that defines the input schema, functions that start the job's streaming queries).
STREAMS = {
    "price-line-ingest": (
        "price_lines",
        [ingest.start_car_ingest, ingest.start_quarantine],
    ),
    "price-report": ("listings", [reports.start_price_report]),
    "segment-report": ("listings", [reports.start_segment_report]),
    "window-top-words": ("listing_updates", [reports.start_window_top_words]),
    "daily-band-volume": (
        "listing_updates",
        [market.start_daily_band_volume, market.start_late_updates],
    ),
    "current-inventory": ("listing_updates", [market.start_current_inventory]),
    "price-drops": ("listing_updates", [listing_events.start_price_drops]),
    "time-to-removal": ("listing_updates", [listing_events.start_time_to_removal]),
}


def run_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    name: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> None:
    """Incrementally update tables from incoming Parquet files, resuming from the last checkpoint."""
    table, start_fns = STREAMS[name]
    stream_df = read_file_stream(spark, input_path, table, files_per_batch)
    await_all([start_fn(stream_df, output_path, every) for start_fn in start_fns])
