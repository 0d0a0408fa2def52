"""Text jobs over ``text_lines``: anagram groups and ranking, token statistics and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import signature, tokens, utf8_length
from tessera.operators.anagrams import (anagram_counts, anagram_groups, rank_groups,
                                        spelling_counts, tokenize)
from tessera.operators.frequent import frequent_tokens
from tessera.operators.ranking import small_rank
from tessera.operators.search_index import positional_index, write_index
from tessera.operators.spelling import bare_word, corrections
from tessera.session import job_dir, materialize, path_exists
from tessera.sources.tables import text_lines
from tessera.sources.text import read_group_lines, read_ranked_lines, write_groups, write_ranked_lines

# Tokens and signatures in SQL, shared by the statements below.
_TOKENS_SQL = """
toks AS (SELECT file_name, unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS token FROM text_lines),
sigs AS (SELECT file_name, token, array_to_string(list_sort(string_split(token, '')), '') AS signature FROM toks)
"""

ANAGRAM_GROUPS_SQL = f"""
WITH {_TOKENS_SQL},
g AS (SELECT signature, count(*) AS n_words, list_sort(list(token)) AS words FROM sigs GROUP BY signature)
SELECT CAST(row_number() OVER (ORDER BY n_words DESC, signature) AS BIGINT) AS rank,
       signature, CAST(n_words AS BIGINT) AS n_words, words
FROM g
"""

TOKEN_FREQUENCIES_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line_id, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS toks
               FROM text_lines),
occ AS (SELECT line_id, unnest(toks) AS token FROM lines)
SELECT token, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT line_id) AS BIGINT) AS n_lines
FROM occ GROUP BY token
"""

ANAGRAM_CLASSES_SQL = f"""
WITH {_TOKENS_SQL}
SELECT signature, list_sort(list(DISTINCT token)) AS spellings,
       CAST(count(DISTINCT token) AS BIGINT) AS n_spellings, CAST(count(*) AS BIGINT) AS n_words
FROM sigs GROUP BY signature HAVING count(DISTINCT token) >= 2
"""

ANAGRAM_SIZE_HISTOGRAM_SQL = f"""
WITH {_TOKENS_SQL},
g AS (SELECT signature, count(*) AS n_words, count(DISTINCT token) AS n_spellings FROM sigs GROUP BY signature)
SELECT CAST(n_words AS BIGINT) AS n_words, CAST(count(*) AS BIGINT) AS n_groups,
       CAST(sum(n_spellings) AS BIGINT) AS n_distinct_tokens
FROM g GROUP BY n_words
"""

TOP_ANAGRAM_CLASSES_SQL = f"""
WITH {_TOKENS_SQL},
g AS (SELECT signature, count(DISTINCT token) AS n_spellings, count(*) AS n_words,
             list_sort(list(DISTINCT token)) AS spellings FROM sigs GROUP BY signature)
SELECT CAST(row_number() OVER (ORDER BY n_spellings DESC, n_words DESC, signature) AS BIGINT) AS rank,
       signature, CAST(n_spellings AS BIGINT) AS n_spellings, CAST(n_words AS BIGINT) AS n_words, spellings
FROM g ORDER BY n_spellings DESC, n_words DESC, signature LIMIT 20
"""

ANAGRAM_GROUPS_PER_FILE_SQL = f"""
WITH {_TOKENS_SQL},
g AS (SELECT file_name, signature, count(*) AS n_words, count(DISTINCT token) AS n_spellings
      FROM sigs GROUP BY file_name, signature)
SELECT file_name, signature, CAST(n_words AS BIGINT) AS n_words, CAST(n_spellings AS BIGINT) AS n_spellings,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY n_words DESC, signature) AS BIGINT) AS rank
FROM g
"""

TEXT_FILE_STATS_SQL = """
WITH lines AS (SELECT file_name, value, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS toks FROM text_lines),
per_file AS (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE len(toks) = 0) AS n_blank_lines,
                    sum(len(toks)) AS n_tokens, max(len(toks)) AS max_line_tokens,
                    sum(strlen(value) + 1) AS n_bytes
             FROM lines GROUP BY file_name),
dist AS (SELECT file_name, count(DISTINCT token) AS n_distinct_tokens
         FROM (SELECT file_name, unnest(toks) AS token FROM lines) GROUP BY file_name)
SELECT p.file_name, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_blank_lines AS BIGINT) AS n_blank_lines,
       CAST(n_tokens AS BIGINT) AS n_tokens, CAST(coalesce(n_distinct_tokens, 0) AS BIGINT) AS n_distinct_tokens,
       CAST(max_line_tokens AS BIGINT) AS max_line_tokens, CAST(n_bytes AS BIGINT) AS n_bytes
FROM per_file p LEFT JOIN dist d ON p.file_name = d.file_name
"""


def anagram_sorter(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rank the anagram groups of all text lines and write the two group files.

    Writes ``<out>/temp`` (one tab-joined group per line, unordered, in parallel) and then
    ``<out>/final`` (one file, groups in rank order). When ``temp`` is already complete (it has
    its success marker) from an earlier, interrupted run, only the ranking is rerun.
    Groups are sorted as lines, which are far smaller than lists of words. Returns ``(rank, signature, n_words, words)``.
    """
    out = out_dir or job_dir(spark, "anagram-sorter")
    temp, final = f"{out}/temp", f"{out}/final"
    if not path_exists(spark, f"{temp}/_SUCCESS"):
        groups = anagram_groups(spelling_counts(text_lines(spark, folder)))
        write_groups(groups, temp)
    ranked = rank_groups(read_group_lines(spark, temp))
    write_ranked_lines(ranked, final)
    return ranked.select("rank", "signature", "n_words", F.split("line", "\t").alias("words"))


def anagram_ranked_file_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The lines of the ranked group file of :func:`anagram_sorter`, read back: ``(position, text)``."""
    out = out_dir or job_dir(spark, "anagrams")
    anagram_sorter(spark, folder, out)
    return read_ranked_lines(spark, f"{out}/final")


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every distinct token and the number of rows containing it.

    One explode emits each occurrence ``(token, 1, 0)`` and each row's distinct tokens
    ``(token, 0, 1)``, so both counts come out of a single partially aggregated shuffle.
    """
    toks = tokens(F.col("value"))
    marked = F.concat(F.transform(toks, lambda t: F.struct(t.alias("token"), F.lit(1).alias("o"), F.lit(0).alias("l"))),
                      F.transform(F.array_distinct(toks),
                                  lambda t: F.struct(t.alias("token"), F.lit(0).alias("o"), F.lit(1).alias("l"))))
    return (text_lines(spark, folder).select(F.inline(marked))
            .groupBy("token").agg(F.sum("o").cast("bigint").alias("n"), F.sum("l").cast("bigint").alias("n_lines")))


def anagram_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Signatures spelled by two or more distinct tokens, with the spellings and total occurrences."""
    counts = spelling_counts(text_lines(spark, folder))
    return (counts.groupBy("signature")
            .agg(F.array_sort(F.collect_list("token")).alias("spellings"),
                 F.count("*").alias("n_spellings"), F.sum("n").cast("bigint").alias("n_words"))
            .where(F.col("n_spellings") >= 2))


def anagram_group_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many signatures have each occurrence count, and how many distinct tokens they hold."""
    groups = anagram_counts(spelling_counts(text_lines(spark, folder)))
    return (groups.groupBy("n_words")
            .agg(F.count("*").alias("n_groups"), F.sum("n_spellings").cast("bigint").alias("n_distinct_tokens")))


def top_anagram_classes(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` signatures with the most distinct spellings (then most occurrences, then signature).

    Spelling lists are collected only for the ``k`` winners: the top-k runs on counts, and its
    ``k`` signatures (a bounded broadcast) select the spellings to collect.
    """
    counts = spelling_counts(text_lines(spark, folder))
    order = [F.col("n_spellings").desc(), F.col("n_words").desc(), F.col("signature").asc()]
    top = anagram_counts(counts).orderBy(*order).limit(k)
    spellings = (counts.join(F.broadcast(top.select("signature")), "signature")
                 .groupBy("signature").agg(F.array_sort(F.collect_list("token")).alias("spellings")))
    ranked = small_rank(top.join(spellings, "signature"), order)
    return ranked.select("rank", "signature", F.col("n_spellings").cast("bigint").alias("n_spellings"),
                         F.col("n_words").cast("bigint").alias("n_words"), "spellings")


def anagram_groups_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Anagram group sizes per source file, ranked within each file."""
    keep = ("file_name",)
    groups = anagram_counts(spelling_counts(text_lines(spark, folder), keep=keep), keep=keep)
    ranked = rank_groups(groups, keep=keep)
    return ranked.select("file_name", "signature", F.col("n_words").cast("bigint").alias("n_words"),
                         F.col("n_spellings").cast("bigint").alias("n_spellings"), "rank")


def text_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens, the longest line in tokens, bytes."""
    lines = text_lines(spark, folder).select("file_name", "value", F.size(tokens(F.col("value"))).alias("nt"))
    per_file = (lines.groupBy("file_name")
                .agg(F.count("*").alias("n_lines"),
                     F.count_if(F.col("nt") == 0).alias("n_blank_lines"),
                     F.sum("nt").cast("bigint").alias("n_tokens"),
                     F.max("nt").cast("bigint").alias("max_line_tokens"),
                     F.sum(utf8_length("value") + 1).cast("bigint").alias("n_bytes")))
    distinct = (tokenize(text_lines(spark, folder), keep=("file_name",)).distinct()
                .groupBy("file_name").agg(F.count("*").alias("n_distinct_tokens")))
    return (per_file.join(distinct, "file_name", "left")
            .select("file_name", "n_lines", "n_blank_lines", "n_tokens",
                    F.coalesce("n_distinct_tokens", F.lit(0)).cast("bigint").alias("n_distinct_tokens"),
                    "max_line_tokens", "n_bytes"))


def approx_distinct_tokens(spark: SparkSession, folder: str, lg_k: int = 16) -> DataFrame:
    """Exact token count and HyperLogLog estimates of distinct tokens and signatures.

    DataSketches HLL sketches with ``2**lg_k`` buckets: at ``lg_k`` = 16 the relative standard
    error is about 0.4%, so 2% is five standard errors. Sketches merge map-side, so each
    partition ships one compact binary buffer.
    """
    toks = tokenize(text_lines(spark, folder))
    return toks.agg(F.count("*").alias("n_tokens"),
                    F.hll_sketch_estimate(F.hll_sketch_agg("token", lg_k)).alias("distinct_tokens"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(signature(F.col("token")), lg_k))
                    .alias("distinct_signatures"))


def heavy_tokens(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Tokens holding at least ``share`` of all occurrences, with their exact counts."""
    return frequent_tokens(text_lines(spark, folder), share)


def heavy_tokens_sql(share: float = 0.001) -> str:
    """Exact heavy tokens in SQL, for tests."""
    return f"""
WITH occ AS (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS token FROM text_lines),
c AS (SELECT token, count(*) AS n FROM occ GROUP BY token)
SELECT token, CAST(n AS BIGINT) AS n FROM c WHERE n >= {share!r} * (SELECT sum(n) FROM c)
"""


TEXT_SEARCH_INDEX_SQL = """
WITH occ AS (SELECT file_name, byte_offset, generate_subscripts(toks, 1) AS k, unnest(toks) AS token
             FROM (SELECT *, regexp_extract_all(value, '[^ \\t\\n\\r\\f]+') AS toks FROM text_lines)),
placed AS (SELECT token, file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset, k) - 1 AS place FROM occ)
SELECT token, file_name, CAST(count(*) AS BIGINT) AS n, list(place ORDER BY place) AS positions
FROM placed GROUP BY token, file_name
"""

SPELLING_CORRECTIONS_SQL = """
WITH occ AS (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS token FROM text_lines),
words AS (SELECT word, count(*) AS n FROM (SELECT lower(regexp_extract(token, '(?s)\\pL(?:.*\\pL)?')) AS word FROM occ)
          WHERE word <> '' GROUP BY word),
near AS (SELECT a.word, a.n, b.word AS correction, b.n AS n_correction
         FROM words a JOIN words b ON b.n >= 20 * a.n AND abs(length(a.word) - length(b.word)) <= 1
         WHERE length(a.word) >= 5 AND list_aggregate(list_transform(generate_series(1, length(a.word) + 1), lambda i:
             left(a.word, i - 1) || substr(a.word, i + 1) = b.word OR left(b.word, i - 1) || substr(b.word, i + 1) = a.word
             OR (length(a.word) = length(b.word) AND left(a.word, i - 1) = left(b.word, i - 1)
                 AND (substr(a.word, i + 1) = substr(b.word, i + 1)
                      OR (substr(a.word, i, 1) = substr(b.word, i + 1, 1) AND substr(a.word, i + 1, 1) = substr(b.word, i, 1)
                          AND substr(a.word, i + 2) = substr(b.word, i + 2))))), 'bool_or'))
SELECT word, CAST(n AS BIGINT) AS n, correction, CAST(n_correction AS BIGINT) AS n_correction FROM near
QUALIFY row_number() OVER (PARTITION BY word ORDER BY n_correction DESC, correction) = 1
"""


def text_search_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Where in which file every token stands: ``(token, file_name, n, positions)``.

    Writes the index under ``<out>/index``, sorted by token, and returns that table.
    :func:`tessera.operators.search_index.find_phrase` searches it.
    """
    path = f"{out_dir or job_dir(spark, 'search')}/index"
    write_index(positional_index(text_lines(spark, folder)), path)
    return spark.read.parquet(path)


def spelling_corrections(spark: SparkSession, folder: str, factor: int = 20, min_length: int = 5) -> DataFrame:
    """Words that are probably misspelled, each with the far more common word one typing error away.

    Case, and anything but letters around a word, don't matter. Returns ``(word, n, correction, n_correction)``.
    """
    counts = tokenize(text_lines(spark, folder)).groupBy("token").agg(F.count("*").alias("n"))
    words = counts.groupBy(bare_word(F.col("token")).alias("word")).agg(F.sum("n").alias("n")).where("word <> ''")
    return corrections(materialize(words, "words"), factor, min_length)
