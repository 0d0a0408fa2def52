"""Field splitting and id parsing for vertex and edge lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits; values that overflow 64 bits are rejected by try_cast.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Whitespace as in Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def split_dropping_trailing(text: Column, sep_regex: str, trailing_regex: str) -> Column:
    r"""Split at ``sep_regex`` and drop trailing empty fields, as Java's ``String.split`` does.

    ``trailing_regex`` must anchor with ``\z`` (the very end): ``$`` also matches before a
    final line break.

    The empty string gives one empty field; a string made only of separators gives none.
    """
    stripped = F.regexp_replace(text, trailing_regex, "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex)))


def single_space_fields(text: Column) -> Column:
    """Fields of a line split at every single space, trailing empty fields dropped."""
    return split_dropping_trailing(text, " ", r" +\z")


def whitespace_fields(text: Column) -> Column:
    """Fields of a line split at runs of whitespace, trailing empty fields dropped."""
    return split_dropping_trailing(text, WHITESPACE_RUN, WHITESPACE_RUN + r"\z")


def word_list(field: Column) -> Column:
    """A comma-separated word list with trailing empty words dropped.

    ``','`` has no words, ``'a,,b'`` three, ``'a,b,,'`` two and an empty field one empty word.
    """
    return split_dropping_trailing(field, ",", r",+\z")


def parse_long(field: Column) -> Column:
    """A base-10, optionally signed 64-bit integer, or null when ``field`` is not one."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def is_long(field: Column) -> Column:
    """True when ``field`` parses as a 64-bit integer."""
    return parse_long(field).isNotNull()
