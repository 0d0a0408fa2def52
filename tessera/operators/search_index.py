"""A positional index of text files: where in which file every token stands, and phrase search on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.ranking import running_sums

#: Every file's lines are dealt over so many parts for joins, as one file may hold much of the text.
PARTS = 64


def token_positions(lines: DataFrame) -> DataFrame:
    """``token, file_name, position`` of every token occurrence; a file's first token has position 0.

    The tokens before a line are summed over all lines in one parallel sort, so that a single
    large file is spread over many tasks as well.
    """
    counted = lines.select(F.struct("file_name", "byte_offset").alias("place"), "value",
                           F.coalesce(F.size(tokens("value")), F.lit(0)).cast("bigint").alias("n")).where("n > 0")
    placed = (running_sums(counted, "place", ["n"])
              .select("place.file_name", "value", "n_before", F.pmod(F.xxhash64("n_before"), F.lit(PARTS)).cast("int").alias("part")))
    begins = (placed.groupBy("file_name").agg(F.min("n_before").alias("begin"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    return (placed.join(begins, ["file_name", "part"])
            .select("file_name", F.posexplode(tokens("value")).alias("at", "token"), (F.col("n_before") - F.col("begin")).alias("first"))
            .select("token", "file_name", (F.col("first") + F.col("at")).alias("position")))


def positional_index(lines: DataFrame) -> DataFrame:
    """``token, file_name, n, positions``: one row per token and file that contains it, positions ascending."""
    return (token_positions(lines).groupBy("token", "file_name").agg(F.sort_array(F.collect_list("position")).alias("positions"))
            .select("token", "file_name", F.size("positions").cast("bigint").alias("n"), "positions"))


def write_index(index: DataFrame, path: str) -> None:
    """Write the index sorted by token, so that a search reads only the row groups that can hold its tokens."""
    (index.repartitionByRange("token", "file_name").sortWithinPartitions("token", "file_name")
     .write.mode("overwrite").parquet(path))


def find_phrase(index: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """``file_name, position`` of every place where the tokens of ``phrase`` follow one another, also across lines."""
    if not phrase:
        raise ValueError("a phrase has at least one token")
    places = F.create_map(*[part for token in dict.fromkeys(phrase) for part in
                            (F.lit(token), F.array(*[F.lit(i).cast("bigint") for i, t in enumerate(phrase) if t == token]))])
    return (index.where(F.col("token").isin(*phrase))
            .select("file_name", F.explode("positions").alias("at"), places[F.col("token")].alias("offsets"))
            .select("file_name", F.explode(F.transform("offsets", lambda o: F.col("at") - o)).alias("position"))
            .groupBy("file_name", "position").agg(F.count("*").alias("n")).where(F.col("n") == len(phrase))
            .select("file_name", "position"))
