"""Registry of named queries by subject. Each takes ``(spark, data_dir)`` and reads its tables from ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.files import require_disjoint_paths
from forecourt.plans.cities import likeness, price_index, supply, survival
from forecourt.plans.estimates import sampling, sketches
from forecourt.plans.extract import cleaning, end_to_end, header_checks, profiling
from forecourt.plans.identity import catalog, relisting, spelling
from forecourt.plans.learning import predictors, topics
from forecourt.plans.prices import band_fitting, by_year, clipping, distribution, peers
from forecourt.plans.prices import checks as price_checks
from forecourt.plans.segments import breakdowns, phrases, running_text, tuning, words
from forecourt.plans.segments import checks as segment_checks
from forecourt.plans.upkeep import current_listings, gap_filling, history, incremental
from forecourt.sources.sinks import require_format
from forecourt.sources.tables import SCHEMAS, table_path
from forecourt.streaming import ingest, listing_events, market
from forecourt.streaming import reports as stream_reports

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_SUBJECT: dict[str, tuple[Query, ...]] = {
    "Raw extract": (
        cleaning.clean_price_input,
        cleaning.clean_segment_input,
        cleaning.extract_typed_load,
        end_to_end.extract_to_price_report,
        end_to_end.extract_to_segment_report,
        profiling.extract_inferred_types,
        profiling.extract_column_profile,
        profiling.cleaning_losses,
        header_checks.input_header_check,
    ),
    "Prices": (
        by_year.price_stats_rollup,
        by_year.model_year_price_curve,
        by_year.model_year_runs,
        by_year.model_depreciation_fit,
        distribution.model_price_extremes,
        distribution.model_price_quartiles,
        distribution.price_outlier_listings,
        peers.listing_price_rank,
        peers.comparable_listings,
        clipping.clipped_price_stats,
        band_fitting.fitted_price_bands,
    ),
    "Descriptions": (
        words.segment_word_counts,
        words.segment_top_words_first_seen,
        words.segment_top_words_custom_stops,
        words.segment_distinctive_words,
        words.listing_top_words,
        words.model_report_with_words,
        running_text.segment_description_text,
        phrases.segment_top_phrases,
        phrases.phrase_price_premium,
        phrases.frequent_phrase_sets,
        tuning.stop_list_tuning,
    ),
    "Cities": (
        supply.city_band_mix,
        supply.city_top_models,
        supply.daily_city_inventory,
        likeness.city_model_overlap,
        likeness.city_market_clusters,
        price_index.city_price_index,
        survival.time_on_market_survival,
    ),
    "Names and identities": (
        catalog.catalog_check,
        spelling.model_spelling_groups,
        relisting.relisting_groups,
    ),
    "Upkeep and history": (
        current_listings.listing_upsert,
        current_listings.segment_report_refresh,
        incremental.price_stats_incremental,
        incremental.segment_report_incremental,
        history.listing_price_history,
        history.month_end_price_stats,
        gap_filling.listing_gap_fill,
    ),
    "Streams": (
        ingest.stream_price_line_ingest,
        stream_reports.stream_price_stats,
        stream_reports.stream_segment_report,
        stream_reports.stream_window_top_words,
        market.stream_daily_band_volume,
        market.stream_current_inventory,
        listing_events.stream_price_drops,
        listing_events.stream_time_to_removal,
    ),
    "Estimates": (
        sketches.approx_distinct_rollup,
        sketches.approx_price_quantiles,
        sketches.approx_frequent_words,
        sampling.segment_sample,
    ),
    "Learned models": (
        predictors.price_prediction,
        predictors.band_from_description,
        predictors.slow_sale_prediction,
        topics.description_topics,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}
