"""Anagram and token jobs: small worked cases, SQL statements of the results, files and laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import signature, tokens
from tessera.operators.anagrams import anagrams
from tessera.plans import text
from tests.conftest import assert_same, duck, spark_rows

LINES = ["listen silent enlist listen", "Listen tab\tbat", "", "  tab, été téé"]


def test_worked_example(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    got = [(r.signature, r.n_words, list(r.words)) for r in anagrams(lines).orderBy("rank").collect()]
    assert got == [("eilnst", 4, ["enlist", "listen", "listen", "silent"]),
                   ("abt", 2, ["bat", "tab"]),
                   ("téé", 2, ["téé", "été"]),
                   (",abt", 1, ["tab,"]),
                   ("Leinst", 1, ["Listen"])]


def test_delimiters_and_code_points(spark):
    # vertical tab and no-break space stay inside tokens; an astral character sorts as one code point
    df = spark.createDataFrame([("a\u000bb c d\fe\r\nf \U0001F600ba",)], "value string")
    row = df.select(tokens(F.col("value")).alias("t")).first()
    assert list(row.t) == ["a\u000bb", "c d", "e", "f", "\U0001F600ba"]
    sig = df.select(signature(F.lit("\U0001F600ba")).alias("s")).first().s
    assert sig == "ab\U0001F600"


SQL_CASES = [
    (text.anagram_sorter, text.ANAGRAM_GROUPS_SQL),
    (text.token_frequencies, text.TOKEN_FREQUENCIES_SQL),
    (text.anagram_classes, text.ANAGRAM_CLASSES_SQL),
    (text.anagram_group_size_histogram, text.ANAGRAM_SIZE_HISTOGRAM_SQL),
    (text.top_anagram_classes, text.TOP_ANAGRAM_CLASSES_SQL),
    (text.anagram_groups_per_file, text.ANAGRAM_GROUPS_PER_FILE_SQL),
    (text.text_file_stats, text.TEXT_FILE_STATS_SQL),
    (text.heavy_tokens, text.heavy_tokens_sql()),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job,sql", SQL_CASES[:4], ids=[j.__name__ for j, _ in SQL_CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_folder, job, sql):
    assert_same(job(spark, odd_folder), duck(odd_folder), sql)


def test_distinct_estimates_within_two_percent(spark, folder):
    est = text.approx_distinct_tokens(spark, folder).first()
    exact = duck(folder).execute(
        "WITH t AS (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS token FROM text_lines) "
        "SELECT count(*), count(DISTINCT token), "
        "count(DISTINCT array_to_string(list_sort(string_split(token, '')), '')) FROM t").fetchone()
    assert est.n_tokens == exact[0]
    assert abs(est.distinct_tokens - exact[1]) <= 0.02 * exact[1]
    assert abs(est.distinct_signatures - exact[2]) <= 0.02 * exact[2]


def test_anagram_files_and_rerun(spark, folder, tmp_out):
    ranked = text.anagram_sorter(spark, folder, out_dir=tmp_out)
    groups = spark_rows(ranked)
    temp_lines = spark.read.text(os.path.join(tmp_out, "temp")).count()
    final_files = [f for f in os.listdir(os.path.join(tmp_out, "final")) if f.startswith("part-")]
    assert temp_lines == len(groups) and len(final_files) == 1
    final = [line.rstrip("\n") for line in open(os.path.join(tmp_out, "final", final_files[0]), encoding="utf-8")]
    by_rank = ranked.orderBy("rank").collect()
    assert final == ["\t".join(r.words) for r in by_rank]
    assert not any(line.endswith("\t") for line in final)
    # a second run finds the complete temporary folder and reruns only the ranking
    again = text.anagram_sorter(spark, folder, out_dir=tmp_out)
    assert spark_rows(again) == groups


def test_laws(spark, folder):
    groups = text.anagram_sorter(spark, folder)
    n_tokens = text.approx_distinct_tokens(spark, folder).first().n_tokens
    assert groups.agg(F.sum("n_words")).first()[0] == n_tokens
    hist = text.anagram_group_size_histogram(spark, folder)
    assert hist.agg(F.sum(F.col("n_words") * F.col("n_groups"))).first()[0] == n_tokens
    per_file = text.anagram_groups_per_file(spark, folder).groupBy("signature").agg(F.sum("n_words").alias("n"))
    assert spark_rows(per_file) == spark_rows(groups.select("signature", "n_words"))
    # the result does not depend on how the input is partitioned
    lines = spark.read.parquet(os.path.join(folder, "text_lines.parquet"))
    assert spark_rows(anagrams(lines.repartition(3))) == spark_rows(anagrams(lines.repartition(11)))


def test_classes_are_permutations(spark, folder):
    for row in text.anagram_classes(spark, folder).limit(50).collect():
        assert len({"".join(sorted(s)) for s in row.spellings}) == 1
