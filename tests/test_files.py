"""Text files in and out: line ends, file names, odd characters and byte order marks, all made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.anagrams import anagrams
from tessera.operators.ranking import global_rank
from tessera.plans import text
from tessera.sources.text import read_groups, read_lines, read_ranked_lines, write_groups, write_ranked_lines
from tests.conftest import assert_same, duck

FILES = {
    "a.txt": b"one\ntwo\r\nthree\rfour\n\n\n last",
    "sub/b + c%20.txt": " \tblanks \x0b\x0c   \x85   stay \n".encode(),
    "sub/deeper/ü.txt": "\ufeffmark\n\ufeffno mark\n".encode(),
    "empty.txt": b"",
}
LINES = {
    "a.txt": ["one", "two", "three", "four", "", "", " last"],
    "sub/b + c%20.txt": [" \tblanks \x0b\x0c   \x85   stay "],
    "sub/deeper/ü.txt": ["mark", "\ufeffno mark"],
}


def test_lines_of_a_folder(spark, tmp_out):
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(os.path.join(tmp_out, name)), exist_ok=True)
        with open(os.path.join(tmp_out, name), "wb") as handle:
            handle.write(content)
    found: dict[str, list[str]] = {}
    for row in sorted(read_lines(spark, tmp_out).collect(), key=lambda r: (r.file_name, r.split, r.line)):
        found.setdefault(row.file_name, []).append(row.value)
    assert found == LINES
    one = read_lines(spark, os.path.join(tmp_out, "a.txt")).collect()
    assert {r.file_name for r in one} == {"a.txt"} and len(one) == 7


def test_large_files_keep_their_order_when_split(spark, tmp_out):
    with open(os.path.join(tmp_out, "large.txt"), "w", encoding="utf-8") as handle:
        handle.writelines(f"{i}\r\n" for i in range(60_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        ranked = read_ranked_lines(spark, tmp_out)
        assert ranked.where("text <> position - 1").count() == 0 and ranked.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_members_that_start_with_a_byte_order_mark_survive(spark, tmp_out):
    lines = spark.createDataFrame([("\ufeffab \ufeffab b\ufeffa x",), ("\ufeff",)], "value string")
    ranked = anagrams(lines).cache()
    want = sorted((r.signature, r.words) for r in ranked.collect())
    write_groups(ranked, f"{tmp_out}/temp")
    assert sorted((r.signature, r.words) for r in read_groups(spark, f"{tmp_out}/temp").collect()) == want
    write_groups(ranked, f"{tmp_out}/final", ranked=True)
    back = {r.position: r.text for r in read_ranked_lines(spark, f"{tmp_out}/final").collect()}
    assert back == {r["rank"]: "\t".join(r.words) for r in ranked.collect()}


def test_ranked_file_has_the_ranked_groups(spark, small_folder):
    got = text.anagram_ranked_file_lines(spark, small_folder)
    groups = text.ANAGRAM_GROUPS_SQL
    assert_same(got, duck(small_folder), f"SELECT rank, array_to_string(words, chr(9)) FROM ({groups})")


def test_ranked_lines_are_written_without_a_sort(spark, tmp_out):
    lines = spark.range(500).selectExpr("id", "concat('w', id * 7919 % 500) AS line").repartition(9)
    ranked = global_rank(lines, [F.col("id").asc()])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "rangepartitioning" not in plan
    write_ranked_lines(ranked, tmp_out)
    assert [(r.position, r.text) for r in read_ranked_lines(spark, tmp_out).orderBy("position").collect()] == [
        (n + 1, f"w{n * 7919 % 500}") for n in range(500)]
    with pytest.raises(Exception, match="rank order"):
        write_ranked_lines(ranked.orderBy(F.col("rank").desc()), f"{tmp_out}-2")
