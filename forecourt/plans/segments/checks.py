"""Segment report reconciliation across readers, missing-day policies, rounding modes, tokenizers and tie-breakers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from forecourt.functions.numbers import rounded_mean
from forecourt.functions.text import (
    SHORT_STOP_LIST_TOKENIZER,
    STANDARD_TOKENIZER,
    is_plain_ascii,
)
from forecourt.operators.listings import (
    SEGMENT_KEY,
    SNAPSHOT_KEY,
    filter_segment_report_rows,
    with_band,
)
from forecourt.operators.parsing import (
    SEGMENT_FIELDS,
    parse_segment_lines,
    with_header_flag,
)
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.terms import (
    TOP_WORDS,
    count_words,
    count_words_with_first_seen,
    collect_top_terms,
)
from forecourt.plans.segments.readers import read_cars_by_header, read_cars_by_position
from forecourt.scratch import materialize
from forecourt.sources.csv_files import CsvFiles
from forecourt.sources.line_tables import export_as_files
from forecourt.sources.tables import read_listings, read_table, ensure_min_parallelism
from forecourt.sources.text_files import read_lines


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each non-header line's ``status`` and, if it is ``ok``, its six parsed values."""
    parsed = parse_segment_lines(with_header_flag(lines).where("NOT is_header"))
    value_exprs = (
        f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in SEGMENT_FIELDS
    )
    return parsed.selectExpr(
        "file_id", "line_no", "nvl(problem, 'ok') AS status", *value_exprs
    )


def compute_run_counts(lines: DataFrame) -> DataFrame:
    """Count raw lines, parsed lines and segments per file, plus a grand total row with a null ``file_id``."""
    segment = when(expr("problem IS NULL AND NOT is_header"), struct(*SEGMENT_KEY))
    per_segment = (
        with_band(parse_segment_lines(with_header_flag(lines)))
        .groupBy("file_id", segment.alias("segment"))
        .agg(count_if(~col("is_header")).alias("lines"))
    )
    both_levels = per_segment.withColumn(
        "file_id", explode(expr("array(file_id, NULL)"))
    )
    # Emit the grand total row even if there are no input files.
    zero_row = lines.sparkSession.range(1).selectExpr("0L AS lines")
    return (
        both_levels.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.sum("lines").alias("raw_rows"),
            expr("sum(nvl2(segment, lines, 0)) AS parsed_rows"),
            count_distinct("segment").alias("group_count"),
        )
    )


def compare_readers(spark: SparkSession, path: str) -> DataFrame:
    """Return segments whose car counts differ between the header-based, positional and line-based CSV readers.

    The year is returned as a string because the positional reader does not validate it.
    """
    files = CsvFiles(spark, path)
    cars_by_reader = {
        "header_cars": read_cars_by_header(files),
        "position_cars": read_cars_by_position(files),
        "line_cars": with_band(
            parse_segment_lines(read_lines(spark, path).select("line")).where(
                "problem IS NULL"
            )
        ),
    }
    labeled_cars = (
        df.select(
            "city", col("year").cast("string"), "band", lit(name).alias("reading")
        )
        for name, df in cars_by_reader.items()
    )
    counts = (count_if(col("reading") == name).alias(name) for name in cars_by_reader)
    per_segment = (
        reduce(DataFrame.unionByName, labeled_cars).groupBy(*SEGMENT_KEY).agg(*counts)
    )
    return per_segment.where(least(*cars_by_reader) < greatest(*cars_by_reader))


def compare_day_policies(cars: DataFrame) -> DataFrame:
    """Compute mean days on market per segment with nulls excluded or zero-filled, in both rounding modes."""
    totals = cars.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("num_cars"),
        count("daysonmarket").alias("num_with_days"),
        expr("nvl(sum(daysonmarket), 0) AS days"),
    )
    means = {
        f"avg_{policy}{suffix}": rounded_mean(col("days"), col(divisor), half_even)
        for suffix, half_even in (("", False), ("_even", True))
        for policy, divisor in (("known", "num_with_days"), ("zero_filled", "num_cars"))
    }
    return totals.withColumns(means).drop("days")


def compare_word_rules(cars: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return segments whose top words differ between the short stop list, long stop list and a-z filters.

    Each filter keeps a subset of the previous one, so words are counted once and tagged with the strictest
    filter level they pass. The top ``k`` words of each level are enough to build all three lists.
    """
    word = col("word")
    filter_level = (
        when(~STANDARD_TOKENIZER.keeps(word), 1)
        .when(~is_plain_ascii(word), 2)
        .otherwise(3)
    )
    counts = (
        count_words(cars, SEGMENT_KEY, SHORT_STOP_LIST_TOKENIZER)
        .where(word.isNotNull())
        .withColumn("grade", filter_level)
    )
    candidates = (
        top_k_per_group(
            counts, [*SEGMENT_KEY, "grade"], [desc("occurrences"), "word"], k
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            expr("sort_array(collect_list(struct(-occurrences, word, grade))) AS best")
        )
    )
    top_word_exprs = (
        f"slice(filter(best, entry -> entry.grade >= {min_level}).word, 1, {k}) AS {name}"
        for min_level, name in enumerate(
            ("short_list_words", "long_list_words", "ascii_words"), start=1
        )
    )
    has_mismatch = (
        "short_list_words != long_list_words OR long_list_words != ascii_words"
    )
    return candidates.selectExpr(*SEGMENT_KEY, *top_word_exprs).where(has_mismatch)


def compare_tie_rules(cars: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return segments whose top words differ when ties are broken by code point versus first occurrence."""
    counts = materialize(count_words_with_first_seen(cars, SEGMENT_KEY, SNAPSHOT_KEY))
    by_code_point, by_first_seen = (
        collect_top_terms(counts, SEGMENT_KEY, "word", k, tie_breakers).select(
            *SEGMENT_KEY, col("top_words").alias(name)
        )
        for name, tie_breakers in (
            ("code_point_words", []),
            ("first_seen_words", ["first_seen"]),
        )
    )
    return by_code_point.join(by_first_seen, list(SEGMENT_KEY)).where(
        "code_point_words != first_seen_words"
    )


def segment_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict parser's status for each line of the segment files, with parsed values for valid lines.

    ``status`` is too_few_fields, bad_year, bad_price, bad_days or ok. The continuation lines of a
    multi-line record are reported as errors because each line is parsed independently.
    """
    return validate_lines(
        ensure_min_parallelism(read_table(spark, data_dir, "segment_lines"))
    )


def segment_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines read, lines parsed and segments found by the strict parser, per file and in total."""
    return compute_run_counts(
        ensure_min_parallelism(read_table(spark, data_dir, "segment_lines"))
    )


def segment_reader_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments whose car counts differ across the CSV report and the two text reports."""
    return compare_readers(spark, export_as_files(spark, data_dir, "segment_lines"))


def segment_days_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's mean days on market for all four combinations of null handling and rounding.

    The reports differ in whether missing days are excluded or treated as zero, and in whether halves
    round away from zero or to even.
    """
    return compare_day_policies(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )


def word_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three top-word lists for segments where the reports' tokenizers give different results."""
    return compare_word_rules(
        filter_segment_report_rows(read_listings(spark, data_dir))
    )


def tie_rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both top-word lists for segments where the tie-breaker changes the result.

    Tools that break ties by first occurrence will differ from the segment report for these segments.
    """
    return compare_tie_rules(filter_segment_report_rows(read_listings(spark, data_dir)))
