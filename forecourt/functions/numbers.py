"""Strict number parsing, exact rounding of means, and number formatting for text reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    format_string,
    lit,
    nullif,
    regexp_replace,
    rint,
    rlike,
    when,
    zeroifnull,
)

from forecourt.functions.text import trim

_PADDING = r"\p{IsWhite_Space}*+"
INTEGER_PATTERN = rf"^{_PADDING}[+-]?+[0-9]++{_PADDING}\z"
DECIMAL_PATTERN = rf"^{_PADDING}[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+{_PADDING}\z"

# Amounts below this magnitude are summed as decimals. Larger doubles have already lost cent precision.
_EXACT_DECIMAL_LIMIT = 1e15
_EXACT_DECIMAL_TYPE = "decimal(27,12)"
# Trillions of integers below this magnitude can be summed without overflowing 64 bits.
_INTEGER_SUM_LIMIT = 1e6


def is_finite(value: Column | str) -> Column:
    """Check that a value is not NaN or infinite. Uses a range check to allow Parquet predicate pushdown."""
    value = col(value) if isinstance(value, str) else value
    return (value > float("-inf")) & (value < float("inf"))


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and greater than zero."""
    value = col(value) if isinstance(value, str) else value
    return (value > 0.0) & (value < float("inf"))


def parse_integer(text: Column | str, data_type: str = "int") -> Column:
    """Parse digits with optional sign and padding as ``data_type``.

    Returns null on overflow and for any other format, including ``2019.0``.
    """
    return when(rlike(text, lit(INTEGER_PATTERN)), trim(text).try_cast(data_type))


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal with optional sign, exponent and padding as a double; return null otherwise.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and hexadecimal floats.
    """
    value = trim(text).try_cast("double")
    return when(
        rlike(text, lit(DECIMAL_PATTERN)), when(F.abs(value) < float("inf"), value)
    )


def whole_part(value: Column) -> Column:
    """Round down and return a double; ``floor`` would clamp values outside the 64-bit range."""
    nearest = rint(value)
    return nearest - (nearest > value).cast("double")


def to_exact_decimal(amount: Column) -> Column:
    """Cast an amount to decimal so that sums are order-independent. Returns null if it is out of range."""
    return when(
        F.abs(amount) < _EXACT_DECIMAL_LIMIT, amount.try_cast(_EXACT_DECIMAL_TYPE)
    )


def exact_sum(amount: Column) -> Column:
    """Return the aggregate sum of ``to_exact_decimal``. Small integers, the common case, are summed as longs."""
    is_small_integer = (F.abs(amount) < _INTEGER_SUM_LIMIT) & (amount == rint(amount))
    integer_sum = F.sum(when(is_small_integer, amount).cast("long"))
    decimal_sum = F.sum(to_exact_decimal(when(~is_small_integer, amount)))
    return zeroifnull(integer_sum) + zeroifnull(decimal_sum)


def overflow_amount(amount: Column) -> Column:
    """Return the amount if it is out of range for ``to_exact_decimal``, otherwise null."""
    return when(F.abs(amount) >= _EXACT_DECIMAL_LIMIT, amount)


def rounded_mean(total: Column, count: Column, half_even: bool = False) -> Column:
    """Round the exact value of ``total / count`` to two decimal places. Returns null when ``count`` is zero.

    ``total`` must be an integer or a decimal. The quotient is split into an even number of hundredths and a
    small remainder, for which decimal division is precise enough to distinguish a tie from a near tie.
    """
    total = total.cast("decimal(38,12)")
    count = nullif(count, lit(0)).cast("decimal(13,0)")
    remainder = (total % (count * lit(Decimal("0.02")))).cast("decimal(24,12)")
    round_fn = bround if half_even else F.round
    return (
        F.round((total - remainder) / count, 2) + round_fn(remainder / count, 2)
    ).cast("double")


def two_decimals(value: Column | str) -> Column:
    """Format with exactly two decimal places, half-even rounding, and no exponent or thousands separator."""
    return format_string("%.2f", bround(value, 2))


def shortest_decimals(value: Column | str) -> Column:
    """Format as the shortest string with at least one decimal place and no exponent: ``900.0``, ``19999.99``."""
    # No double has a significant digit beyond the 340th decimal place.
    return regexp_replace(format_string("%.340f", value), r"(?<=[0-9])0++\z", "")
