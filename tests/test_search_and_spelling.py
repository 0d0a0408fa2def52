"""Search index, misspellings and frequent tokens: SQL statements of the results, small worked cases and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.frequent import frequent_tokens
from tessera.operators.search_index import find_phrase, positional_index
from tessera.operators.spelling import bare_word, corrections
from tessera.plans import text
from tests.conftest import assert_same, duck

LINES = "file_name string, byte_offset bigint, value string"


@pytest.mark.parametrize("job, sql", [(text.text_search_index, text.TEXT_SEARCH_INDEX_SQL),
                                      (text.spelling_corrections, text.SPELLING_CORRECTIONS_SQL)], ids=["index", "spelling"])
def test_matches_sql(spark, small_folder, odd_folder, job, sql):
    for folder in (small_folder, odd_folder):
        assert_same(job(spark, folder), duck(folder), sql)


def test_phrases_are_found_across_lines(spark):
    lines = spark.createDataFrame([("a", 20, "be that is"), ("a", 0, "to be or"), ("a", 9, None), ("a", 10, " \t"), ("a", 12, "not to"),
                                   ("b", 0, "to be be be")], LINES)
    index = positional_index(lines).cache()
    assert {(r.token, r.file_name): r.positions for r in index.collect()}[("be", "a")] == [1, 5]
    for phrase, places in ((["to", "be"], [("a", 0), ("a", 4), ("b", 0)]), (["be", "be"], [("b", 1), ("b", 2)]),
                           (["or", "not", "to", "be", "that"], [("a", 2)]), (["be", "to"], []), (["gone"], [])):
        assert sorted(map(tuple, find_phrase(index, phrase).collect())) == places


def test_one_error_of_every_kind(spark):
    rare = ["lettter", "leter", "lettor", "eltter", "lettre", "lettering", "ltetre", "letter", "the"]
    words = spark.createDataFrame([(w, 1) for w in rare if w != "letter"] + [("letter", 50), ("lettes", 50), ("thee", 90), ("theme", 3)], "word string, n bigint")
    got = {r.word: (r.correction, r.n_correction) for r in corrections(words).collect()}
    assert got == {"lettter": ("letter", 50), "leter": ("letter", 50), "lettor": ("letter", 50), "eltter": ("letter", 50),
                   "lettre": ("letter", 50), "theme": ("thee", 90)}


def test_bare_words(spark):
    tokens = ["«Été!»", "don't.", "42", "a1" + "1" * 5000, "x\u000by", "..B"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string").select(bare_word(F.col("t")))
    assert [r[0] for r in df.collect()] == ["été", "don't", "", "a", "x\u000by", "b"]


def test_frequent_tokens_among_many_rare_ones(spark):
    """A hundred thousand different tokens hide three that pass a share of one percent and one just below it."""
    rows = spark.range(100_000).select(F.concat_ws(" ", F.col("id").cast("string"), F.when(F.col("id") % 20 == 0, "often"),
                                                   F.when(F.col("id") % 40 == 1, "some"), F.when(F.col("id") < 1100, "few"),
                                                   F.when(F.col("id") >= 99_000, "below")).alias("value"))
    want = {("often", 5000), ("some", 2500), ("few", 1100)}
    assert {tuple(r) for r in frequent_tokens(rows, 0.01).collect()} == want
    plan = frequent_tokens(rows, 1e-6)
    assert plan.count() == 100_004
    assert frequent_tokens(rows.limit(0), 0.01).count() == 0
