"""Array column expressions for operators that use only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in a logarithmic number of passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - stride))),
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        ),
    )


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        F.array(*(when(condition, name) for name, condition in conditions.items()))
    )
