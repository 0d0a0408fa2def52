"""Probable misspellings: rare words that one typing error turns from a far more common word.

Words are never compared in pairs. Two words one error apart share a key: the word with one place
left out (a letter added or dropped), with one place blanked (a letter replaced) or with two neighbours in
ascending order (letters swapped). Each key passes on only its most common word, so the work is linear in
the letters of the distinct words, however many of them look alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bare_word(token: Column) -> Column:
    """``token`` from its first to its last letter, in lower case; empty if it has no letter."""
    return F.lower(F.regexp_extract(token, r"(?s)\p{L}(?:.*\p{L})?", 0))


def _keys(word: Column) -> Column:
    """All ``(kind, at, key, asks, offers)`` of a word: whether it looks for a correction there, and is one itself."""
    size = F.char_length(word)

    def entry(kind: str, at: Column, key: Column, asks: bool, offers: bool) -> Column:
        return F.struct(F.lit(kind).alias("kind"), at.cast("int").alias("at"), key.alias("key"),
                        F.lit(asks).alias("asks"), F.lit(offers).alias("offers"))

    def before(i: Column) -> Column:
        return F.substring(word, F.lit(1), i - 1)

    def after(i: Column) -> Column:
        return F.substring(word, i + 1, size)

    def swapped(i: Column) -> Column:
        a, b = F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1))
        return entry("swapped", i, F.concat(before(i), F.least(a, b), F.greatest(a, b), after(i + 1)), True, True)

    places = F.sequence(F.lit(1), size)
    nowhere = F.lit(0)
    return F.concat(
        F.array(entry("added", nowhere, word, False, True), entry("dropped", nowhere, word, True, False)),
        F.transform(places, lambda i: entry("added", nowhere, F.concat(before(i), after(i)), True, False)),
        F.transform(places, lambda i: entry("dropped", nowhere, F.concat(before(i), after(i)), False, True)),
        F.transform(places, lambda i: entry("replaced", i, F.concat(before(i), after(i)), True, True)),
        F.transform(F.slice(places, F.lit(1), size - 1), swapped))


def corrections(words: DataFrame, factor: int = 20, min_length: int = 5) -> DataFrame:
    """``word, n, correction, n_correction`` for every word that looks like a misspelling.

    ``words`` holds distinct words and their occurrences ``n``. A word of at least ``min_length`` letters is
    reported if one error leads to a word at least ``factor`` times as common; the most common of these is
    the correction, on a tie the smallest by code point. ``factor`` must be above 1.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1")
    most = words.agg(F.max("n")).first()[0] or 0
    # Only words that are rare enough look for corrections, and only common and long enough ones are offered.
    asks = F.col("k.asks") & (F.char_length("word") >= min_length) & (F.col("n") * factor <= most)
    offers = F.col("k.offers") & (F.char_length("word") >= min_length - 1) & (F.col("n") >= factor)
    keyed = (words.where("word <> ''").select("word", "n", F.explode(_keys(F.col("word"))).alias("k"))
             .select("word", "n", "k.kind", "k.at", "k.key", asks.alias("asks"), offers.alias("offers"))
             .where("asks OR offers"))
    by_key = ["kind", "at", "key"]
    best = (keyed.where("offers").groupBy(*by_key)
            .agg(F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("correction"))).alias("best")))
    found = keyed.where("asks").join(best, by_key).where(-F.col("best.less") >= F.col("n") * factor)
    return (found.groupBy("word", "n").agg(F.min("best").alias("best"))
            .select("word", "n", "best.correction", (-F.col("best.less")).alias("n_correction")))
