"""Anagram grouping: tokenise text, key tokens by their sorted characters, group and rank.

Frequent words make huge groups (one invented word can be 5% of all tokens), so every plan first
counts ``(signature, token)`` pairs, which map-side partial aggregation collapses before the
shuffle. Member lists are rebuilt from those counts with ``array_repeat`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import signature, tokens
from tessera.operators.ranking import global_rank


def tokenize(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``(*keep, token)``. Lines without tokens add no row."""
    return lines.select(*keep, F.explode(tokens(F.col(col))).alias("token"))


def with_signature(token_rows: DataFrame) -> DataFrame:
    """Add ``signature``: the token's code points sorted ascending."""
    return token_rows.withColumn("signature", signature(F.col("token")))


def spelling_counts(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, signature, token, n)``: occurrences of every distinct token, keyed by signature."""
    toks = tokenize(lines, col, keep).groupBy(*keep, "token").agg(F.count("*").alias("n"))
    return with_signature(toks)


def anagram_groups(counts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Groups from spelling counts: ``(*keep, signature, n_words, n_spellings, words)``.

    ``words`` lists every occurrence, repeats included, sorted by code point.
    """
    return (counts.groupBy(*keep, "signature")
            .agg(F.sum("n").alias("n_words"),
                 F.count("*").alias("n_spellings"),
                 F.array_sort(F.collect_list(F.struct("token", "n"))).alias("_spellings"))
            .withColumn("words", F.flatten(F.transform(
                "_spellings", lambda s: F.array_repeat(s["token"], s["n"].cast("int")))))
            .drop("_spellings"))


def anagram_counts(counts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Group sizes without member lists: ``(*keep, signature, n_words, n_spellings)``."""
    return (counts.groupBy(*keep, "signature")
            .agg(F.sum("n").alias("n_words"), F.count("*").alias("n_spellings")))


def rank_groups(groups: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank``: position by ``n_words`` descending, then signature ascending (within ``keep``)."""
    return global_rank(groups, [F.col("n_words").desc(), F.col("signature").asc()],
                       partition_by=keep)


def anagrams(lines: DataFrame, col: str = "value") -> DataFrame:
    """Ranked anagram groups of every token in ``lines[col]``: ``(rank, signature, n_words, words)``."""
    groups = anagram_groups(spelling_counts(lines, col))
    return rank_groups(groups).select("rank", "signature", "n_words", "words")
