"""Impute missing listing values from similar listings instead of dropping the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_remove,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    nullif,
    stack,
    when,
)

from forecourt.files import require_disjoint_paths
from forecourt.functions.numbers import is_finite
from forecourt.limits import BROADCAST_BYTES, MAX_ROWS_PER_TASK
from forecourt.operators.joins import lookup_join
from forecourt.operators.listings import (
    MODEL_KEY,
    MODEL_YEAR_KEY,
    SNAPSHOT_KEY,
    drop_incomplete_rows,
)
from forecourt.operators.quantiles import positions, value_counts
from forecourt.operators.ranking import first_row_per_group
from forecourt.plans.outcome import Outcome, job, publish
from forecourt.scratch import MaterializedTable, new_scratch_path, materialize, store
from forecourt.sources.tables import read_as, table_path


class _ImputationRule(NamedTuple):
    """A column to impute and the grouping keys used to compute its fill value."""

    column: str
    keys: Sequence[str]


# Name columns use the group mode, numeric columns the median. Later rules for a column are fallbacks.
_NAME_RULES = (
    _ImputationRule("make_name", ("model_name",)),
    _ImputationRule("city", ("dealer_id",)),
)
_NUMBER_RULES = (
    _ImputationRule("year", MODEL_KEY),
    _ImputationRule("daysonmarket", ("city",)),
    _ImputationRule("price", MODEL_YEAR_KEY),
    _ImputationRule("price", MODEL_KEY),
)
_RULES = (*_NAME_RULES, *_NUMBER_RULES)
_FILLABLE_COLUMNS = sorted({rule.column for rule in _RULES})
_NUMERIC_COLUMNS = sorted({rule.column for rule in _NUMBER_RULES})


def _count_peer_values(
    df: DataFrame, rules: Sequence[_ImputationRule]
) -> tuple[DataFrame, list[str]]:
    """Count each ``value`` per rule and group in one scan, returning the counts and their grouping columns.

    The grouping columns are the ``rule`` index and the keys of all rules. Keys that a rule does not use are null.
    """
    keys = sorted({key for rule in rules for key in rule.keys})
    stack_args = []
    for rule in rules:
        keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in rule.keys))
        value = when(
            keys_not_null,
            (
                col(rule.column).cast("double")
                if rule in _NUMBER_RULES
                else col(rule.column)
            ),
        )
        stack_args += [
            lit(_RULES.index(rule)),
            *(key if key in rule.keys else lit(None) for key in keys),
            value,
        ]
    group_cols = ["rule", *keys]
    values = df.select(
        stack(lit(len(rules)), *stack_args).alias(*group_cols, "value")
    ).dropna(subset="value")
    return value_counts(values, group_cols, "value"), group_cols


def _most_frequent_value(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_row_per_group(counts, keys, [desc("copies"), "value"]).select(
        *keys, "value"
    )


def _lower_median(counts: DataFrame, keys: Sequence[str], skewed: bool) -> DataFrame:
    is_median = "(group_size - 1) div 2 BETWEEN smaller AND smaller + copies - 1"
    return (
        positions(counts, keys, "value", skewed).where(is_median).select(*keys, "value")
    )


def _apply_fill_values(
    df: DataFrame, modes: MaterializedTable, medians: MaterializedTable
) -> DataFrame:
    """Fill nulls with the group mode or median and list the imputed columns in ``filled_columns``."""
    joined = df
    fill_cols = {column: [] for column in _FILLABLE_COLUMNS}
    for index, rule in enumerate(_RULES):
        stats = medians if rule in _NUMBER_RULES else modes
        fill_cols[rule.column].append(f"guess_{index}")
        fill_value = (
            col("value").cast(df.schema[rule.column].dataType).alias(f"guess_{index}")
        )
        keys = {f"peer_{index}_{key}": col(key) for key in rule.keys}
        lookup = (
            stats.frame.where(col("rule") == index)
            .withColumns(keys)
            .select(*keys, fill_value)
        )
        # Rows that already have a value get null join keys, so the join skips their lookup.
        keyed = joined.withColumns(
            {name: when(isnull(rule.column), key) for name, key in keys.items()}
        )
        # A subset of a broadcastable table does not need to be materialized and measured again.
        joined = lookup_join(
            keyed,
            replace(stats, frame=lookup) if _is_broadcastable(stats) else lookup,
            [*keys],
            "left",
        )

    values = {
        column: coalesce(column, *candidates)
        for column, candidates in fill_cols.items()
    }
    labels = (
        when(isnull(column) & value.isNotNull(), column).otherwise("")
        for column, value in values.items()
    )
    filled = joined.withColumns(
        {
            **values,
            "filled_columns": array_remove(array(*labels), "").cast("array<string>"),
        }
    )
    return filled.select(*dict.fromkeys([*df.columns, "filled_columns"]))


def _is_broadcastable(table: MaterializedTable) -> bool:
    return table.size <= BROADCAST_BYTES.of(table.frame.sparkSession)


def impute_missing_values(listings: DataFrame) -> DataFrame:
    """Deduplicate listing snapshots, impute missing values and list the imputed columns in ``filled_columns``.

    Empty names and non-finite prices count as missing. Imputed values are never used as keys or to fill other rows.
    Complete rows bypass the joins when those may require a shuffle.
    """
    clean_names = {name: nullif(col(name), lit("")) for name in (*MODEL_KEY, "city")}
    finite_price = when(is_finite("price"), col("price"))
    snapshots = (
        drop_incomplete_rows(listings)
        .withColumns({**clean_names, "price": finite_price})
        .distinct()
    )
    cardinality = Observation()
    df = materialize(
        snapshots.observe(
            cardinality,
            *(approx_count_distinct(name).alias(name) for name in _NUMERIC_COLUMNS),
        )
    )

    # Medians are computed over each group's distinct values, so the column's cardinality is an upper bound.
    skewed = max(cardinality.get.values()) > MAX_ROWS_PER_TASK.of(df.sparkSession)
    modes = store(_most_frequent_value(*_count_peer_values(df, _NAME_RULES)))
    medians = store(_lower_median(*_count_peer_values(df, _NUMBER_RULES), skewed))
    if _is_broadcastable(modes) and _is_broadcastable(medians):
        return _apply_fill_values(df, modes, medians)

    has_nulls = expr(" OR ".join(f"{column} IS NULL" for column in _FILLABLE_COLUMNS))
    complete = df.where(~has_nulls).withColumn(
        "filled_columns", array().cast("array<string>")
    )
    return _apply_fill_values(df.where(has_nulls), modes, medians).union(complete)


@job
def run_gap_filling(spark: SparkSession, input_path: str, output_path: str) -> Outcome:
    """Impute missing listing values and write the result as Parquet, overwriting any previous output."""
    require_disjoint_paths(spark, input_path, output_path)
    return publish(
        impute_missing_values(read_as(spark, input_path, "listings")),
        output_path,
        "parquet",
    )


def listing_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values from similar listings and return the snapshots read back from the output table.

    Make uses the mode per model and city the mode per dealer. Year, price and days on market use medians.
    """
    imputed = run_gap_filling(
        spark, table_path(data_dir, "listings"), new_scratch_path(spark, "repaired")
    ).rows
    return imputed.select(
        *SNAPSHOT_KEY,
        *MODEL_KEY,
        "city",
        "year",
        "price",
        "daysonmarket",
        "filled_columns",
    )
