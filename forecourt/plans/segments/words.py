"""Word frequencies and top-word rankings for listing descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    ln,
    posexplode_outer,
    rint,
    size,
    sort_array,
    when,
)

from forecourt.functions.numbers import rounded_mean
from forecourt.functions.text import (
    ALL_WORDS_TOKENIZER,
    STANDARD_TOKENIZER,
    WordTokenizer,
    normalise_name,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    MODEL_KEY,
    SEGMENT_KEY,
    SNAPSHOT_KEY,
    filter_price_report_rows,
    filter_segment_report_rows,
)
from forecourt.operators.price_totals import price_statistics
from forecourt.operators.ranking import collect_in_rank_order, top_k_per_group
from forecourt.operators.skew import repartition_by_group
from forecourt.operators.terms import (
    TOP_WORDS,
    count_words,
    count_words_with_first_seen,
    get_top_word_rows,
    collect_top_terms,
    explode_words,
)
from forecourt.scratch import store
from forecourt.sources.tables import read_listing_texts, read_listings, read_table


def count_word_frequencies(
    cars: DataFrame,
    keys: Sequence[str] = SEGMENT_KEY,
    tokenizer: WordTokenizer = STANDARD_TOKENIZER,
) -> DataFrame:
    """Count each word's occurrences per group and the number of cars whose description contains it.

    Each description's tokens are sorted, so a word's first occurrence is the one that differs from the previous token.
    """
    is_first_occurrence = ~col("word").eqNullSafe(get("runs", col("position") - 1))

    def count_tokens(descriptions: DataFrame) -> DataFrame:
        return (
            descriptions.select(
                *keys, sort_array(tokenizer.runs("description")).alias("runs")
            )
            .select("*", posexplode_outer("runs").alias("position", "word"))
            .where(tokenizer.keeps(col("word")))
            .groupBy(*keys, "word")
            .agg(
                count("*").alias("occurrences"),
                count_if(is_first_occurrence).alias("num_cars"),
            )
        )

    return repartition_by_group(cars, keys, "description", then=count_tokens)


def get_top_words_first_seen(
    cars: DataFrame, tokenizer: WordTokenizer = STANDARD_TOKENIZER, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top words per segment, breaking ties by first occurrence in listing and crawl time order."""
    return collect_top_terms(
        count_words_with_first_seen(cars, SEGMENT_KEY, SNAPSHOT_KEY, tokenizer),
        SEGMENT_KEY,
        "word",
        k,
        ties=["first_seen"],
    )


def get_top_words_excluding(
    cars: DataFrame, stop_words: DataFrame, k: int = TOP_WORDS
) -> DataFrame:
    """Return the top words per segment excluding ``stop_words``, with counts of kept and removed occurrences.

    Removed words are counted in the segment's null-word row, so a single aggregation produces both
    the totals and the top words.
    """
    word = col("word")
    stop_word_lookup = store(
        stop_words.select(
            normalise_name("word").alias("word"), lit(True).alias("stopped")
        ).distinct()
    )
    agg_exprs = (
        count(word).alias("occurrences"),
        F.sum("text_length").alias("all"),
        count("stopped").alias("removed"),
    )

    def count_tokens(descriptions: DataFrame) -> DataFrame:
        return (
            lookup_join(
                explode_words(descriptions, ALL_WORDS_TOKENIZER),
                stop_word_lookup,
                ["word"],
                "left",
            )
            .withColumn("text_length", when(word.isNull(), col("position")))
            .withColumn("word", when(col("stopped").isNull(), word))
            .groupBy(*SEGMENT_KEY, "word")
            .agg(*agg_exprs)
        )

    counts = repartition_by_group(cars, SEGMENT_KEY, "description", then=count_tokens)
    totals = (F.sum("all") - F.sum("removed")).alias("kept_count"), F.sum(
        "removed"
    ).alias("removed_count")
    return (
        get_top_word_rows(counts, SEGMENT_KEY, k)
        .groupBy(*SEGMENT_KEY)
        .agg(*totals, collect_in_rank_order("word").alias("top_words"))
    )


def find_distinctive_words(
    cars: DataFrame, tokenizer: WordTokenizer = STANDARD_TOKENIZER, k: int = TOP_WORDS
) -> DataFrame:
    """Return each segment's top words by TF-IDF, treating each segment as one document."""
    counts = store(
        count_words(cars, SEGMENT_KEY, tokenizer),
        segments=count_if(col("word").isNull()),
    )
    words = counts.frame.where("word IS NOT NULL")
    # Most of the vocabulary is stock numbers and typos that occur in one segment, so omit those from the lookup table.
    document_frequencies = (
        words.groupBy("word")
        .agg(count("*").alias("segment_count"))
        .where("segment_count > 1")
    )
    scored = (
        lookup_join(words, document_frequencies, ["word"], "left")
        .fillna({"segment_count": 1})
        .withColumn(
            "score",
            col("occurrences") * ln(counts.figures["segments"] / col("segment_count")),
        )
    )
    # Rank on scores rounded to nine decimal places so that floating-point noise does not break ties.
    top_words = top_k_per_group(
        scored, SEGMENT_KEY, [rint(col("score") * 1e9).desc(), "word"], k
    )
    return top_words.select(
        *SEGMENT_KEY, "rank", "word", "occurrences", "segment_count", "score"
    )


def with_keywords(
    df: DataFrame, tokenizer: WordTokenizer = STANDARD_TOKENIZER, k: int = TOP_WORDS
) -> DataFrame:
    """Replace each row's description with its ``word_count``, ``distinct_words`` and ``top_words``.

    Words are sorted and run-length encoded within each row, which avoids a shuffle.
    """
    run_starts = "filter(transform(words, (word, at) -> IF(word <=> get(words, at - 1), -1, at)), at -> at >= 0)"
    runs = "transform(starts, (at, run) -> struct(at - nvl(get(starts, run + 1), size(words)), words[at] AS word))"
    return (
        df.withColumn("words", sort_array(tokenizer.words("description")))
        .withColumn("starts", expr(run_starts))
        .withColumns(
            {
                "word_count": size("words"),
                "distinct_words": size("starts"),
                "top_words": expr(f"slice(sort_array({runs}), 1, {k}).word"),
            }
        )
        .drop("description", "words", "starts")
    )


def describe_models(cars: DataFrame) -> DataFrame:
    """Return each model's price statistics joined with its city count, mean days on market and top words."""
    market_metrics = cars.groupBy(*MODEL_KEY).agg(
        count_distinct("city").alias("num_cities"),
        rounded_mean(F.sum("daysonmarket"), count("daysonmarket")).alias(
            "avg_daysonmarket"
        ),
    )
    top_words = collect_top_terms(count_words(cars, MODEL_KEY), MODEL_KEY, "word").drop(
        "top_counts"
    )
    return (
        price_statistics(cars)
        .join(market_metrics, list(MODEL_KEY))
        .join(top_words, list(MODEL_KEY))
    )


def segment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrences per segment and the number of descriptions that contain it."""
    return count_word_frequencies(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )


def segment_top_words_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top words and their counts, breaking ties by first occurrence."""
    return get_top_words_first_seen(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )


def segment_top_words_custom_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top words, using the ``stop_words`` table instead of the built-in stop words.

    The counts of kept and removed occurrences show how much of the text the stop lists filter out.
    """
    cars = filter_segment_report_rows(read_listings(spark, data_dir))
    return get_top_words_excluding(cars, read_table(spark, data_dir, "stop_words"))


def segment_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top three words by TF-IDF: frequent in that segment and rare in others."""
    return find_distinctive_words(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )


def listing_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's keywords: the three most frequent words in its description."""
    return with_keywords(
        read_listing_texts(spark, data_dir).select(*SNAPSHOT_KEY, "description")
    ).distinct()


def model_report_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price report enriched with each model's city count, mean days on market and top words."""
    return describe_models(filter_price_report_rows(read_listings(spark, data_dir)))
