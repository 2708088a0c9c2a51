"""Validate CSV file headers against the columns a job requires."""

from __future__ import annotations

import logging
import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    explode,
    get,
    lit,
    regexp_replace,
)

from forecourt.functions.csv_lines import decode_line
from forecourt.sources.text_files import get_header_lines, read_lines

_log = logging.getLogger(__name__)


def read_headers(
    spark: SparkSession, path: str, count_lines: bool = False
) -> DataFrame:
    """Return each file's first non-blank ``line``, parsed on its own as ``header``, with ``source`` and ``file_size``.

    ``count_lines`` adds each file's ``line_count``, and a null ``header`` for a file whose lines are all blank.
    """
    header_lines_df = get_header_lines(read_lines(spark, path), count_lines)
    return header_lines_df.withColumn(
        "header", decode_line(regexp_replace("line", r"\r\z", ""))
    )


def missing_columns(required_cols: Sequence[str]) -> Column:
    """Return the required columns missing from ``header``, in ``required_cols`` order."""
    return array_except(lit(list(required_cols)), "header")


def misplaced_columns(required_cols: Sequence[str]) -> Column:
    """Return the required columns that appear in ``header`` but not at their expected position."""
    return F.filter(
        lit(list(required_cols)),
        lambda name, position: array_contains("header", name)
        & ~get("header", position).eqNullSafe(name),
    )


def looks_like_reordered_header(line: Column, required_cols: Sequence[str]) -> Column:
    """Check whether a line has a required column name as a field but does not start with all of them in order.

    Jobs can run this check on lines they already read, and skip the header scan unless a line matches.
    """
    escaped_names = [re.escape(name) for name in required_cols]
    contains_name = reduce(operator.or_, map(line.contains, required_cols))
    has_name_as_field = line.rlike(
        rf'(?:^|,)"?(?:{"|".join(escaped_names)})"?(?:,|\r?\z)'
    )
    return (
        contains_name
        & has_name_as_field
        & ~line.rlike(rf"^{','.join(escaped_names)}(?:,|\r?\z)")
    )


def warn_of_headers(
    headers_df: DataFrame, required_cols: Sequence[str], by_position: bool = False
) -> None:
    """Warn about required columns that are missing from any header or, with ``by_position``, out of order."""
    invalid_cols = (
        misplaced_columns(required_cols)
        if by_position
        else missing_columns(required_cols)
    )
    example_files = dict(
        headers_df.select("source", explode(invalid_cols))
        .groupBy("col")
        .agg(F.min("source"))
        .collect()
    )
    if example_files:
        reason = (
            f"out of the order {','.join(required_cols)}" if by_position else "missing"
        )
        names = ", ".join(name for name in required_cols if name in example_files)
        _log.warning(
            "Required columns are %s: %s (for example in %s)",
            reason,
            names,
            min(example_files.values()),
        )
