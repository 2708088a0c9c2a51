"""Name normalisation, and tokenization of descriptions into words and phrases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
)

# The characters with the Unicode White_Space property.
_ASCII_WHITE_SPACE = "\t\n\v\f\r "
_WHITE_SPACE = _ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Stop words for the reports. Shorter words are already excluded by the four-character minimum token length.
SHORT_STOP_WORDS = ("with", "that", "this", "your", "from", "have")
LONG_STOP_WORDS = (
    "with",
    "that",
    "this",
    "your",
    "from",
    "have",
    "will",
    "more",
    "high",
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces.

    The cost is proportional to the size of the trim set, so ASCII text uses the smaller ASCII set.
    """
    is_ascii = octet_length(text) == length(text)
    return btrim(text, when(is_ascii, _ASCII_WHITE_SPACE).otherwise(_WHITE_SPACE))


def normalise_name(name: Column | str) -> Column:
    """Trim and lowercase a name for matching."""
    return lower(trim(name))


def strip_quotes(text: Column | str) -> Column:
    """Remove all leading and trailing double quotes."""
    return btrim(text, lit('"'))


def phrases(text: Column | str) -> Column:
    """Split text on commas into lowercased, trimmed, non-empty phrases, preserving order."""
    return array_remove(transform(split(lower(text), ","), trim), "")


def is_plain_ascii(word: Column) -> Column:
    """Check whether a word contains only the letters a-z."""
    return word.rlike(r"^[a-z]++\z")


@dataclass(frozen=True)
class WordTokenizer:
    """Splits lowercased text into tokens: maximal sequences of letters, numbers or underscores.

    With ``ascii_only``, a token containing anything outside a-z is dropped entirely, so an accented word
    is not truncated to its ASCII part.
    """

    stop_words: tuple[str, ...] = LONG_STOP_WORDS
    ascii_only: bool = False
    min_length: int = 4

    def runs(self, text: Column | str) -> Column:
        """Extract tokens of at least ``min_length`` in order, including stop words. Returns null for null text."""
        if self.ascii_only:
            pattern = rf"(?<!{_WORD_CHARACTER})[a-z]{{{self.min_length},}}+(?!{_WORD_CHARACTER})"
        else:
            pattern = rf"{_WORD_CHARACTER}{{{self.min_length},}}"
        return regexp_extract_all(lower(text), lit(pattern), 0)

    def keeps(self, token: Column) -> Column:
        """Check that a token is not null or a stop word. Filtering exploded tokens with this supports codegen."""
        return token.isNotNull() & ~token.isin(*self.stop_words)

    def words(self, text: Column | str) -> Column:
        """Extract tokens in order, excluding stop words. Returns an empty array for null text."""
        return coalesce(F.filter(self.runs(text), self.keeps), array())


STANDARD_TOKENIZER = WordTokenizer()
SHORT_STOP_LIST_TOKENIZER = WordTokenizer(stop_words=SHORT_STOP_WORDS)
ASCII_TOKENIZER = WordTokenizer(ascii_only=True)
ALL_WORDS_TOKENIZER = WordTokenizer(stop_words=())
