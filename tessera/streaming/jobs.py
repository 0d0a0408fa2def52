"""Streaming jobs: anagram counts, vertex degrees, held-out error and record-file ingest.

Each job reads its table as a stream of files (in any order and batch size), drops rows
delivered twice and returns the final result over everything processed so far. Rerunning with the same
``state_dir`` continues where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import signature
from tessera.operators import learn as lr_ops
from tessera.operators.anagrams import tokenize
from tessera.operators.graph import parse_edge_lines
from tessera.sources.records import decode_records, valid_frames
from tessera.sources.tables import model_weights
from tessera.streaming.runs import append_rows, keep_totals, state_root, table_stream


def stream_anagram_counts(spark: SparkSession, folder: str, state_dir: str | None = None,
                          max_files_per_trigger: int = 1000) -> DataFrame:
    """Anagram group counts over text lines arriving as a stream: ``(signature, n_words, n_spellings)``.

    A line delivered again with the same ``(file_name, byte_offset)`` counts once.
    """
    root = state_root(spark, "stream-anagrams", state_dir)
    lines = table_stream(spark, folder, "text_lines", max_files_per_trigger).dropDuplicates(["file_name", "byte_offset"])
    counts = keep_totals(tokenize(lines).groupBy("token").agg(F.count("*")), f"{root}/checkpoint", "token string", "n bigint")
    return counts.groupBy(signature("token").alias("signature")).agg(F.sum("n").cast("bigint").alias("n_words"),
                                                                     F.count("*").alias("n_spellings"))


def stream_out_degrees(spark: SparkSession, folder: str, state_dir: str | None = None,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Out- and in-degree of every id over edge lines arriving as a stream.

    A line delivered again with the same ``line_no`` counts once; invalid lines are quarantined
    with their reason in the table ``<state>/rejects``.
    """
    root = state_root(spark, "stream-degrees", state_dir)
    parsed = parse_edge_lines(table_stream(spark, folder, "edge_lines", max_files_per_trigger))
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_no", "value", "reason").dropDuplicates(["line_no"])
    append_rows(rejects, f"{root}/rejects-checkpoint", f"{root}/rejects")
    edges = parsed.where(F.col("reason").isNull()).dropDuplicates(["line_no"])
    ends = edges.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(True).alias("out")),
                                         F.struct(F.col("dst").alias("id"), F.lit(False).alias("out")))))
    totals = keep_totals(ends.groupBy("id", "out").agg(F.count("*")), f"{root}/checkpoint", "id bigint, out boolean", "n bigint")
    return totals.groupBy("id").agg(*[F.coalesce(F.sum(F.when(end, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
                                      for end, name in ((F.col("out"), "out_degree"), (~F.col("out"), "in_degree"))])


def stream_heldout_error(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int = 1000, weights_folder: str | None = None) -> DataFrame:
    """Running error counts per file of the saved model over examples arriving as a stream.

    A row delivered again with the same ``(file_no, rec_no)`` counts once. The model is the
    fixed ``model_weights`` table (1.0 where absent).
    """
    root = state_root(spark, "stream-heldout", state_dir)
    examples = table_stream(spark, folder, "click_examples", max_files_per_trigger).dropDuplicates(["file_no", "rec_no"])
    margins = lr_ops.margins(lr_ops.valid_examples(examples), ["file_no", "rec_no"], model_weights(spark, weights_folder or folder))
    scored = keep_totals(margins, f"{root}/checkpoint", "file_no int, rec_no bigint, label bigint",
                         "margin double, n_features bigint, n_unknown bigint")
    scored = lr_ops.predictions(scored.withColumn("margin", F.coalesce("margin", F.lit(0.0))))
    return scored.groupBy("file_no").agg(F.count("*").alias("n"), F.count_if("is_error").alias("n_errors"),
                                         (100.0 * F.count_if("is_error") / F.count("*")).alias("error_pct"))


def stream_record_ingest(spark: SparkSession, folder: str, state_dir: str | None = None,
                         max_files_per_trigger: int = 1000) -> DataFrame:
    """Decode record files as they arrive and append the examples to a table.

    A file arriving again under the same path contributes once. All decoded frames are in ``<state>/frames``, bad ones
    and cut-off tails with their status. Returns the examples so far.
    """
    root = state_root(spark, "stream-records", state_dir)
    files = table_stream(spark, folder, "record_files", max_files_per_trigger).dropDuplicates(["path"])
    return valid_frames(append_rows(decode_records(files), f"{root}/checkpoint", f"{root}/frames"))


# Final results stated in SQL over the whole tables, for tests (each key is delivered once there).
STREAM_ANAGRAM_COUNTS_SQL = """
WITH toks AS (SELECT unnest(regexp_extract_all(value, '[^ \\t\\n\\r\\f]+')) AS token FROM text_lines),
sigs AS (SELECT token, array_to_string(list_sort(string_split(token, '')), '') AS signature FROM toks)
SELECT signature, CAST(count(*) AS BIGINT) AS n_words, CAST(count(DISTINCT token) AS BIGINT) AS n_spellings
FROM sigs GROUP BY signature
"""

STREAM_OUT_DEGREES_SQL = """
WITH ef AS (SELECT line_no, string_split(rtrim(value, ' '), ' ') AS f FROM edge_lines),
ev AS (SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst FROM ef
       WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL)
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM ev UNION ALL SELECT dst, 0, 1 FROM ev) GROUP BY id
"""

STREAM_HELDOUT_ERROR_SQL = """
WITH ex AS (SELECT * FROM click_examples
       WHERE label IN (1, -1) AND len(index) = len(value)
         AND coalesce(list_bool_and(list_transform(index, lambda x: x >= 0 AND x < 33762578)), true)),
occ AS (SELECT file_no, rec_no, unnest(index) AS feature, unnest(value) AS x FROM ex),
mg AS (SELECT o.file_no, o.rec_no, sum(coalesce(CAST(w.weight AS DOUBLE), 1.0) * x) AS margin
       FROM occ o LEFT JOIN model_weights w ON o.feature = w.feature GROUP BY o.file_no, o.rec_no),
scored AS (SELECT e.file_no, e.label, CAST(sign(coalesce(mg.margin, 0.0)) AS BIGINT) AS prediction
           FROM ex e LEFT JOIN mg ON e.file_no = mg.file_no AND e.rec_no = mg.rec_no)
SELECT file_no, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label <> prediction) AS BIGINT) AS n_errors,
       100.0 * count(*) FILTER (WHERE label <> prediction) / count(*) AS error_pct
FROM scored GROUP BY file_no
"""
