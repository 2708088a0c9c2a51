"""Test per-segment description chunking, with chunks small enough that duplicates span chunk boundaries."""

from __future__ import annotations

from forecourt.operators.listings import SEGMENT_KEY, filter_segment_report_rows
from forecourt.plans.segments.running_text import chunk_descriptions
from forecourt.sources.tables import read_listings
from tests.brute_force import load_listings, filter_valid_rows
from tests.comparing import assert_same_rows, group_rows


def test_chunks_match_slices_of_sorted_descriptions(any_spark, odd_dir):
    sorted_listings = sorted(
        load_listings(odd_dir), key=lambda car: (car["listing_id"], car["scraped_at"])
    )
    expected = []
    for segment, cars in group_rows(
        filter_valid_rows(sorted_listings, "city", "model_name", "year"), *SEGMENT_KEY
    ).items():
        descriptions = [
            car["description"] for car in cars if car["description"] is not None
        ]
        chunks = [
            descriptions[start : start + 2] for start in range(0, len(descriptions), 2)
        ] or [[]]
        expected += [
            (*segment, i, len(chunk), " ".join(chunk)) for i, chunk in enumerate(chunks)
        ]
    assert_same_rows(
        chunk_descriptions(
            filter_segment_report_rows(read_listings(any_spark, odd_dir)), piece_size=2
        ),
        expected,
    )
