"""Pieces the operators share: white space, row selection and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters; everything else belongs to words.
WHITE_SPACE = " \t\n\x0b\f\r"
#: A word: a maximal run of other characters.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def text_of(column: str) -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """Names a row by its id and text, as a string, so rows that share only an id stay apart."""
    return F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(":"), F.md5(text_of(text_col)))


def keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, _key``: each row whole, as a struct, and its :func:`row_key`. Columns of any name come back by :func:`whole_rows`."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key(id_col, text_col).alias("_key"))


def whole_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select("row.*")


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose :func:`row_key` is in ``kept._key``, each key once, columns unchanged.

    Join and de-duplication use the same key, so the texts are shuffled once.
    """
    found = keyed_rows(docs, id_col, text_col).join(kept.select("_key").distinct(), "_key", "left_semi")
    return whole_rows(found.dropDuplicates(["_key"]))
