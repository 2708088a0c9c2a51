"""Per-group word and phrase counts, and top-k term selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from forecourt.functions.text import STANDARD_TOKENIZER, WordTokenizer
from forecourt.operators.ranking import (
    collect_in_rank_order,
    group_window,
    top_k_per_group,
)
from forecourt.operators.skew import repartition_by_group

TOP_WORDS = 3


def explode_words(
    cars: DataFrame, tokenizer: WordTokenizer = STANDARD_TOKENIZER, repeats: bool = True
) -> DataFrame:
    """Explode each description into one row per ``word`` and ``position``, plus a sentinel row per car.

    The sentinel has a null word, which preserves groups that have no words. It comes last, so its
    position equals the description's word count, including stop words. If ``repeats`` is False,
    words are deduplicated within each description.
    """
    word = col("word")
    tokens = coalesce(tokenizer.runs("description"), array())
    tokens_with_sentinel = concat(
        tokens if repeats else array_distinct(tokens), array(lit(None))
    )
    exploded = cars.select(
        "*", posexplode(tokens_with_sentinel).alias("position", "word")
    )
    return exploded.where(word.isNull() | tokenizer.keeps(word)).drop("description")


def count_words(
    cars: DataFrame, keys: Sequence[str], tokenizer: WordTokenizer = STANDARD_TOKENIZER
) -> DataFrame:
    """Count the ``occurrences`` of each word per group. Each group also gets a null-word row with a count of 0."""

    def count_occurrences(descriptions: DataFrame) -> DataFrame:
        return (
            explode_words(descriptions, tokenizer)
            .groupBy(*keys, "word")
            .agg(count("word").alias("occurrences"))
        )

    return repartition_by_group(cars, keys, "description", then=count_occurrences)


def count_words_with_first_seen(
    cars: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tokenizer: WordTokenizer = STANDARD_TOKENIZER,
) -> DataFrame:
    """Like ``count_words``, but add each word's first occurrence as ``first_seen``, with cars sorted by ``order``.

    Taking the minimum of a struct would make Spark sort all word rows. Instead, each task reads its
    descriptions in order and records each word's first occurrence, which is final for any group that sits in
    a single partition. Only hot groups need a second aggregation across partitions.
    """
    position_columns = (*order, "position")

    def count_occurrences(descriptions: DataFrame, *extra_keys: str) -> DataFrame:
        first_seen = struct(
            *(min_by(column, "turn").alias(column) for column in position_columns)
        )
        return (
            explode_words(descriptions, tokenizer)
            .withColumn("turn", monotonically_increasing_id())
            .groupBy(*keys, "word", *extra_keys)
            .agg(count("word").alias("occurrences"), first_seen.alias("first_seen"))
        )

    def count_across_partitions(descriptions: DataFrame) -> DataFrame:
        return (
            count_occurrences(
                descriptions.withColumn("task", spark_partition_id()), "task"
            )
            .groupBy(*keys, "word")
            .agg(
                F.sum("occurrences").alias("occurrences"),
                F.min("first_seen").alias("first_seen"),
            )
        )

    return repartition_by_group(
        cars,
        keys,
        *order,
        "description",
        order=order,
        then=count_occurrences,
        then_hot=count_across_partitions,
    )


def get_top_word_rows(
    counts: DataFrame, keys: Sequence[str], k: int = TOP_WORDS
) -> DataFrame:
    """Return each group's null-word rows, which share ``rank`` 1, and its ``k`` most frequent words.

    Ties are broken by code point. Spark applies the limit within each partition before any shuffle.
    """
    order = [
        when(col("word").isNotNull(), col("occurrences")).desc_nulls_first(),
        "word",
    ]
    ranked = counts.withColumn(
        "rank", dense_rank().over(group_window(keys).orderBy(*order))
    )
    return ranked.where(col("rank") <= k + 1)


def collect_top_terms(
    counts: DataFrame,
    keys: Sequence[str],
    term_column: str,
    k: int = TOP_WORDS,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Collect each group's ``k`` most frequent terms as ``top_<term_column>s`` and their counts as ``top_counts``.

    Ties are broken by the ``ties`` columns, then by code point.
    """
    top_terms = top_k_per_group(
        counts, keys, [desc("occurrences"), *ties, term_column], k
    )
    return (
        top_terms.withColumn(
            "occurrences", when(col(term_column).isNotNull(), col("occurrences"))
        )
        .groupBy(*keys)
        .agg(
            collect_in_rank_order(term_column).alias(f"top_{term_column}s"),
            collect_in_rank_order("occurrences").alias("top_counts"),
        )
    )
