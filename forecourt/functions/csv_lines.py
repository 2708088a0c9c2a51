"""CSV parsing for individual physical lines.

A line may be a fragment of a multiline record, so parsing is lenient: a quote is special only at
the start of a field, text after a closing quote is appended to the field, and an unclosed quote extends
to the end of the line. ``from_csv`` treats such fragments differently and cannot distinguish a missing
field from an empty one. The patterns never backtrack, which keeps matching linear on very long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

# Strings that represent a missing value in a raw extract.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_ANY_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*)'
_QUOTED_PART = rf'^"({_QUOTED_TEXT})'
_ENDS_IN_QUOTES = rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))(?>[^,]*),)*+"{_QUOTED_TEXT}\z'


def decode_line(line: Column | str) -> Column:
    """Parse a line into an array of fields. An empty line yields one empty field."""
    return transform(
        regexp_extract_all(concat(lit(","), line), lit(_ANY_FIELD), 1), _unquote
    )


def count_fields(record: Column | str) -> Column:
    return regexp_count(concat(lit(","), record), lit(_ANY_FIELD))


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a quoted field is still open at the end of a line."""
    prefixed_line = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), prefixed_line.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def null_if_missing(value: Column) -> Column:
    """Replace values that exactly match one of ``MISSING_MARKERS`` with null."""
    return when(~value.isin(*MISSING_MARKERS), value)


def _unquote(field: Column) -> Column:
    quoted = regexp_extract(field, _QUOTED_PART, 1)
    suffix = substr(field, length(quoted) + 3)
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)
