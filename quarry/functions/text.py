"""Word and token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters; everything else separates words.
WORD_PATTERN = "[A-Za-z]+"

# Tokens of a count file: maximal runs of characters other than space, tab,
# carriage return, line feed and form feed.
COUNT_TOKEN_PATTERN = "[^ \\t\\r\\n\\f]+"

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"

# A decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def ascii_words(text: Column) -> Column:
    """Array of the words of ``text``, matched first and lower-cased second.

    Matching before lower-casing keeps letters such as the Kelvin sign or a
    dotted capital I out of words: lower-casing first would turn them into
    ASCII letters.
    """
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def first_char(word: Column) -> Column:
    """First Unicode code point of ``word``, case kept."""
    return F.substring(word, 1, 1)


def is_int32(token: Column) -> Column:
    """True when ``token`` is a signed ASCII integer within 32-bit range."""
    return token.rlike(INTEGER_PATTERN) & token.try_cast("int").isNotNull()


def is_int64(token: Column) -> Column:
    return token.rlike(INTEGER_PATTERN) & token.try_cast("bigint").isNotNull()


def is_decimal(token: Column) -> Column:
    return token.rlike(DECIMAL_PATTERN) & token.try_cast("double").isNotNull()
