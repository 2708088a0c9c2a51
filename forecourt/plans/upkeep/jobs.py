"""Jobs that merge a batch into a stored table or report and export stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from forecourt.files import require_disjoint_paths
from forecourt.plans.outcome import Outcome, job, publish
from forecourt.plans.upkeep import current_listings, incremental
from forecourt.sources.batch_store import BatchStore
from forecourt.sources.tables import read_as

# Job name -> (table that defines the input schema, merge function, output table).
INCREMENTAL_JOBS = {
    "price-report": ("listings", incremental.add_price_batch, "report"),
    "segment-report": ("listings", incremental.add_segment_batch, "report"),
    "crawl": ("listings", current_listings.add_crawl_batch, "listings"),
    "feed": ("listing_updates", current_listings.add_feed_batch, "listings"),
}


@job
def run_merge(
    spark: SparkSession, input_path: str, output_path: str, name: str, batch_id: str
) -> Outcome:
    """Merge a Parquet batch into a stored report or the current listings, skipping it if already applied."""
    input_table, add_batch, output_table = INCREMENTAL_JOBS[name]
    store = BatchStore(spark, output_path)
    applied = add_batch(store, batch_id, read_as(spark, input_path, input_table))
    return Outcome(store.read(output_table), {"applied_batches": int(applied)})


@job
def run_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table: str = "report",
    file_format: str = "json",
) -> Outcome:
    """Export the current rows of a table maintained by batch merges or a streaming query."""
    require_disjoint_paths(spark, input_path, output_path)
    return publish(BatchStore(spark, input_path).read(table), output_path, file_format)
