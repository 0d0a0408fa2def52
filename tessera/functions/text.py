"""Token and signature expressions for whitespace-delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, newline, carriage return and form feed.
# Vertical tab and no-break space are not delimiters and stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
DELIMITERS = " \t\n\r\f"


def tokens(line: Column | str) -> Column:
    """Array of the maximal runs of non-delimiter characters in ``line``, in order."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def signature(token: Column | str) -> Column:
    """The token's Unicode code points sorted ascending, joined back into a string.

    ``split(s, '')`` yields one element per code point (astral characters stay whole), and string
    ordering is binary, i.e. code-point order.
    """
    col = F.col(token) if isinstance(token, str) else token
    return F.array_join(F.array_sort(F.split(col, "")), "")


def utf8_length(text: Column | str) -> Column:
    """Number of UTF-8 bytes of ``text``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.octet_length(col)
