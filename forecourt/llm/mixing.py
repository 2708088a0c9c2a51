"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in DataFrame functions.

Of all sampling rates that meet each source's word target, the mix uses those closest in relative entropy to sampling
every document once. The convex dual of that problem has one multiplier per source, its ``tilt``, and gives a
document the rate ``min(max_copies, exp(tilt * size))``. Sources are disjoint, so the Hessian is diagonal and a
Newton step is one aggregation. It runs over a histogram by source and size, which stays small even under skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    exp,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    when,
    zeroifnull,
)

from forecourt.limits import MAX_ROWS_PER_TASK
from forecourt.llm.frames import (
    ROW_KEY,
    checkpoint,
    coalesce_by_row_count,
    replicate_rows,
    row_key,
)
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordered import OrderedGroups
from forecourt.scratch import MaterializedTable

# A weight per source (0 if omitted), or a list that is cycled over the sources in code point order, null last.
Weights = Mapping[str | None, float] | Sequence[float]

_ROW_KEY_COLUMNS = ("doc_id", "source", "text")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RELATIVE_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
# Large enough to saturate the rate of even a one-word document at zero or at the maximum.
_MAX_TILT = 50.0
# Fractional copies are summed in fixed point at this scale, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24


def plan_mix(
    documents: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, its source's ``source_size`` and ``target``, ``rate`` and ``copies``.

    Sizes count words separated by ASCII whitespace. ``budget`` times the total word count is allocated to the
    sources by weight. Targets are capped at ``max_copies`` times the source size; the excess is redistributed by
    weight while any source has capacity. Each source misses its target by at most half its longest document, plus
    the solver tolerance. Long documents are dropped first when downsampling and repeated first when upsampling.

    Null is treated as a separate source. Texts that are null or have no words have size 0 and get one copy.
    Duplicate rows count as separate documents, ties in size are broken by a row hash, and the result is
    deterministic. Other columns are ignored.
    """
    return _build_keyed_plan(documents, weights, budget, max_copies).drop(*ROW_KEY)


def mix_sources(
    documents: DataFrame, weights: Weights, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample the documents, with all their columns, according to ``plan_mix``. Copies keep their ``doc_id``."""
    plan = _build_keyed_plan(documents, weights, budget, max_copies)
    return replicate_rows(
        documents,
        plan.groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies")),
        _ROW_KEY_COLUMNS,
    )


def _build_keyed_plan(
    documents: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and at least one copy"
        )
    # Build a non-null key that preserves the sort order of the sources, with null last.
    group_key = coalesce(concat(lit("0"), "source"), lit("1")).alias("group")
    word_count = (
        zeroifnull(regexp_count("text", lit(_WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    document_sizes = checkpoint(
        documents.select(
            *row_key(*_ROW_KEY_COLUMNS), "doc_id", "source", group_key, word_count
        )
    ).frame

    histogram = coalesce_by_row_count(
        checkpoint(document_sizes.groupBy("group", "source", "size").count())
    )
    sources = histogram.groupBy("group", "source").agg(
        expr("sum(count * size) AS source_size"),
        expr("sum(1D * count * size * size) AS squares"),
    )
    tilts = _solve_dual(
        histogram,
        _with_targets(_with_weights(sources, weights), budget, max_copies),
        max_copies,
    )
    document_rates = lookup_join(document_sizes, tilts, ["group"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    output_columns = [
        *ROW_KEY,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
    ]
    return _with_copies(document_rates.select("group", *output_columns)).select(
        *output_columns, "copies"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    source_table = checkpoint(sources.withColumn("all", lit(0)))
    if source_table.rows < MAX_ROWS_PER_TASK.of(sources.sparkSession):
        ranked = coalesce_by_row_count(source_table).withColumn(
            "rank", row_number().over(Window.partitionBy("all").orderBy("group")) - 1
        )
    else:
        ranked = (
            OrderedGroups.of(source_table.frame, ["all"], ["group"])
            .with_total(lit(1), "sources", "rank")
            .rows()
        )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", get(weight_array, (col("rank") % len(weights)).cast("int"))
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    source_table = checkpoint(sources, words=F.sum("source_size"))
    total_target = budget * (source_table.figures["words"] or 0)
    capacity = max_copies * col("source_size")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > capacity
        num_capped, capped_words, uncapped_weight = (
            coalesce_by_row_count(source_table)
            .agg(
                count_if(is_capped),
                F.sum(when(is_capped, capacity)),
                F.sum(when(~is_capped, col("weight"))),
            )
            .first()
        )
        if num_capped <= prev_num_capped or not uncapped_weight:
            return source_table.frame.withColumn(
                "target",
                least(col("weight") * words_per_weight, capacity.cast("double")),
            )
        words_per_weight = (total_target - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_dual(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> MaterializedTable:
    """Solve for each source's ``tilt`` by Newton's method, falling back to bisection if a step leaves the bracket."""
    initial_tilt = expr(
        f"CASE WHEN target = 0 THEN -{_MAX_TILT}D WHEN target >= {max_copies} * source_size THEN {_MAX_TILT}D "
        "ELSE ln(target / source_size) * source_size / squares END AS tilt"
    )
    bracket = (lit(-_MAX_TILT).alias("low"), lit(math.log(max_copies)).alias("high"))
    state = checkpoint(
        sources.select("group", "source_size", "target", initial_tilt, *bracket)
    )
    columns = state.frame.columns

    expected_words = col("count") * col("size") * _sampling_rate(max_copies)
    gradient = (F.sum(expected_words) - col("target")).alias("gradient")
    curvature = F.sum(
        when(_sampling_rate(max_copies) < max_copies, expected_words * col("size"))
    ).alias("curvature")
    state_updates = {
        "solved": expr(f"abs(gradient) <= 0.01 + {_RELATIVE_TOLERANCE} * target"),
        "low": expr("IF(gradient < 0, tilt, low)"),
        "high": expr("IF(gradient > 0, tilt, high)"),
        # Round to single precision to mask differences in summation order and keep reruns deterministic.
        "step": expr("CAST(tilt - try_divide(gradient, curvature) AS float)"),
    }
    next_tilt = expr(
        "CASE WHEN solved THEN tilt WHEN low < step AND step < high THEN step ELSE (low + high) / 2 END"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            lookup_join(histogram, state, ["group"])
            .groupBy(*columns)
            .agg(gradient, curvature)
        )
        next_state = (
            derivatives.withColumns(state_updates)
            .withColumn("tilt", next_tilt)
            .select(*columns, "solved")
        )
        state = checkpoint(next_state, unsolved=expr("count_if(NOT solved)"))
        if not state.figures["unsolved"]:
            return state
    raise ArithmeticError(f"The mix did not settle in {_MAX_NEWTON_STEPS} Newton steps")


def _with_copies(document_rates: DataFrame) -> DataFrame:
    """Add ``copies`` by systematic rounding, accumulating fractional rates per source in descending order of size."""
    whole_copies = floor("rate")
    fraction = F.round((col("rate") - whole_copies) * _FIXED_POINT_SCALE).cast("bigint")
    ordered = OrderedGroups.of(
        document_rates.withColumn("brevity", -col("size")),
        ["group"],
        ["brevity", *ROW_KEY],
    )
    remainder = pmod(col("before") + _FIXED_POINT_SCALE // 2, _FIXED_POINT_SCALE)
    running_totals = ordered.with_total(fraction, "fractions", "before").rows()
    return running_totals.withColumn(
        "copies",
        whole_copies + (remainder + fraction >= _FIXED_POINT_SCALE).cast("int"),
    )
