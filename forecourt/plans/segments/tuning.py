"""Iteratively extend the stop list until no word is among the top words of too many segments.

Word counts are computed once and reused in every iteration.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from forecourt.files import require_disjoint_paths
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import SEGMENT_KEY, filter_segment_report_rows
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.tallies import report_from_tally
from forecourt.plans.outcome import Outcome, job, publish
from forecourt.plans.segments.options import ReportOptions
from forecourt.scratch import MaterializedTable, new_scratch_path, materialize, store
from forecourt.sources.tables import read_as, table_path


def derive_stop_words(
    counts: DataFrame, k: int, min_segments: int = 10, share_threshold: float = 0.05
) -> MaterializedTable:
    """Derive stop words from word counts, with each word's ``round``, ``segment_count`` and total ``occurrences``.

    Each round adds the words that rank in the top ``k`` of at least ``min_segments`` segments and of more than
    ``share_threshold`` of all segments. ``segment_count`` is measured in the round that added the word.
    """
    num_segments = counts.where("word IS NULL").select(*SEGMENT_KEY).distinct().count()
    is_too_common = col("segment_count") >= max(
        min_segments, math.floor(Fraction(str(share_threshold)) * num_segments) + 1
    )
    words = counts.where("word IS NOT NULL").select(*SEGMENT_KEY, "word", "occurrences")

    def find_new_stop_words(remaining_words: DataFrame, iteration: int) -> DataFrame:
        segment_counts = (
            top_k_per_group(
                remaining_words, SEGMENT_KEY, [desc("occurrences"), "word"], k
            )
            .groupBy("word")
            .count()
        )
        return segment_counts.selectExpr(
            "word", f"{iteration} AS round", "count AS segment_count"
        ).where(is_too_common)

    iteration, previous_count, stop_words = 1, 0, store(find_new_stop_words(words, 1))
    while stop_words.rows > previous_count:
        iteration, previous_count = iteration + 1, stop_words.rows
        stop_words = store(
            stop_words.frame.union(
                find_new_stop_words(
                    lookup_join(words, stop_words, ["word"], "anti"), iteration
                )
            )
        )
    grouped = lookup_join(words, stop_words, ["word"]).groupBy(
        *stop_words.frame.columns
    )
    return store(grouped.agg(F.sum("occurrences").alias("occurrences")))


@job
def run_tuning(
    spark: SparkSession, input_path: str, output_path: str, **choices: Any
) -> Outcome:
    """Derive stop words from Parquet listings and build the segment report without them.

    The stop list, including any user-supplied words, is written to ``<output>/stop_words`` in the format that
    ``--stop-words`` reads. The report is written to ``<output>/report`` as Parquet. Both overwrite existing output.
    """
    require_disjoint_paths(spark, input_path, output_path)
    options = ReportOptions(**choices)
    # Materialize the supplied list first, since it may be read from the path that is about to be overwritten.
    supplied_words = materialize(options.listed_words(spark))
    counts = materialize(
        options.tally(
            filter_segment_report_rows(
                read_as(spark, input_path, "listings"), options.bands()
            )
        )
    )
    derived_words = derive_stop_words(counts, options.k)
    stop_list = (
        supplied_words.union(derived_words.frame.select("word"))
        .distinct()
        .orderBy("word")
    )
    stop_list.write.mode("overwrite").text(f"{output_path}/stop_words")
    report = report_from_tally(
        lookup_join(counts, derived_words, ["word"], "anti"), options.k
    )
    report_outcome = publish(report, f"{output_path}/report", "parquet")
    return Outcome(
        derived_words.frame,
        {"stopped_words": derived_words.rows, **report_outcome.counts},
    )


def stop_list_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top words too common to distinguish segments, with the round that added each to the stop list."""
    return run_tuning(
        spark, table_path(data_dir, "listings"), new_scratch_path(spark, "tuned")
    ).rows
