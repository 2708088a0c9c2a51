"""Tests for streaming job restarts and side outputs."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forecourt import cli
from forecourt.sources.batch_store import BatchStore
from forecourt.statements import load_statements
from forecourt.streaming.jobs import STREAMS
from forecourt.streaming.redeliveries import deduplicate_locally
from tests import odd_tables
from tests.comparing import assert_matches_statement, assert_same_rows

# Maps each stream to the query that defines its expected final report.
REPORTS = {
    "price-report": "stream_price_stats",
    "segment-report": "stream_segment_report",
    "window-top-words": "stream_window_top_words",
    "daily-band-volume": "stream_daily_band_volume",
    "current-inventory": "stream_current_inventory",
    "price-drops": "stream_price_drops",
    "time-to-removal": "stream_time_to_removal",
}


def deliver_and_run(base_dir: Path, stream: str, half: int) -> None:
    """Write half of the edge-case rows to the input directory and run the stream until it catches up."""
    table, _ = STREAMS[stream]
    odd_tables.write_parquet(
        base_dir / "arrivals" / f"{half}.parquet",
        table,
        odd_tables.make_all_tables()[table][half::2],
    )
    cli.main(
        [
            "stream",
            stream,
            "--input",
            str(base_dir / "arrivals"),
            "--output",
            str(base_dir / "tables"),
        ]
    )


def stream_listing_with_description(
    base_dir: Path, file_index: int, description: str
) -> None:
    """Write one listing to the input directory and run the segment report stream until it catches up."""
    overrides = {
        "city": "Town",
        "model_name": "Tel",
        "year": 2020,
        "price": 100.0,
        "description": description,
    }
    listing = odd_tables.make_all_tables()["listings"][0] | overrides
    odd_tables.write_parquet(
        base_dir / "arrivals" / f"{file_index}.parquet", "listings", [listing]
    )
    cli.main(
        [
            "stream",
            "segment-report",
            "--input",
            str(base_dir / "arrivals"),
            "--output",
            str(base_dir / "tables"),
        ]
    )


def test_full_vocabulary_is_stored_compactly_and_rare_word_can_become_top_word(
    spark, tmp_path
):
    stream_listing_with_description(
        tmp_path,
        0,
        "tidy roomy quiet " * 2 + " ".join(f"word{number}" for number in range(5000)),
    )
    stream_listing_with_description(tmp_path, 1, "word4999 word4999")

    store = BatchStore(spark, str(tmp_path / "tables"))
    assert_same_rows(
        store.read("report").select("num_cars", "top_words"),
        [(2, ["word4999", "quiet", "roomy"])],
    )
    assert not (tmp_path / "tables" / "_checkpoint" / "store" / "state").exists()
    assert store.read("counts").count() < 100


def test_resuming_from_report_without_word_counts_raises(spark, tmp_path):
    BatchStore(spark, str(tmp_path / "tables")).apply(
        "older", lambda tables: tables.replace("report", spark.range(1))
    )
    with pytest.raises(StreamingQueryException, match="stream into a new folder"):
        stream_listing_with_description(tmp_path, 0, "tidy wagon")


def test_redeliveries_are_deduplicated_within_each_partition(spark):
    updates_df = spark.range(3000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, -1, id) AS update_id"
    )
    unique_rows = [(update_id,) for update_id in range(3000) if update_id % 3]
    assert_same_rows(deduplicate_locally(updates_df), [(-1,)] * 4 + unique_rows)


def test_each_late_update_is_written_to_side_output_once(spark, tmp_path):
    for half in (0, 1):
        deliver_and_run(tmp_path, "daily-band-volume", half)
    delays = {
        row["update_id"]: row["received_at"] - row["updated_at"]
        for row in odd_tables.make_updates()
    }
    late_ids = [
        (update_id,)
        for update_id, delay in delays.items()
        if delay > timedelta(hours=48)
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tables" / "late")).select("update_id"),
        late_ids,
    )


def test_each_line_is_accepted_or_quarantined_once(spark, odd_dir, tmp_path):
    for half in (0, 1):
        deliver_and_run(tmp_path, "price-line-ingest", half)
    cars_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "tables" / name))
        for name in ("cars", "quarantine")
    )
    assert_matches_statement(
        cars_df, load_statements()["stream_price_line_ingest"], odd_dir
    )

    skipped_lines = ("", "make_name,model_name,price,year")
    data_rows = [
        row
        for row in odd_tables.make_all_tables()["price_lines"]
        if row["line"].strip() not in skipped_lines
    ]
    output_keys_df = cars_df.select("file_id", "line_no").union(
        quarantine_df.select("file_id", "line_no")
    )
    assert_same_rows(
        output_keys_df, [(row["file_id"], row["line_no"]) for row in data_rows]
    )
    assert {row.reason for row in quarantine_df.collect()} == {
        "too_few_fields",
        "bad_price",
        "bad_year",
    }
