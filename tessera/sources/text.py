"""Text files in and out: line scans and tab-joined anagram group files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import signature
from tessera.session import checkpoint, hadoop_path, is_folder


#: A byte order mark. Readers drop one at the start of a file, so a text that begins with it needs a second.
_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, or of all files under a folder: ``(file_name, value, split, line)``.

    A line ends at a newline, a carriage return or both together; nothing else ends or trims it, except that a
    byte order mark at a file's start goes. ``file_name`` is relative to the folder. Large files are
    read in splits; ``(split, line)`` orders a file's lines without being consecutive.
    """
    fs, root = hadoop_path(spark, path)
    base = fs.getFileStatus(root).getPath()
    folder = base.toUri().getPath().rstrip("/") + "/" if is_folder(spark, path) else base.getParent().toUri().getPath().rstrip("/") + "/"
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.locate(folder, full) + len(folder)
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.substring(full, start, F.length(full)).alias("file_name"), "value",
                    F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line")))


def read_ranked_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(position, text)``: the numbered lines of a ranked group file, from 1.

    The lines of a split are in order already, so only the lines before each split are counted and nothing is sorted.
    """
    lines = checkpoint(read_lines(spark, path))
    splits = lines.groupBy("file_name", "split").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    before = Window.orderBy("file_name", "split").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("begin"))
    return lines.join(F.broadcast(begins), ["file_name", "split"]).select(
        (F.col("line") + F.col("begin")).alias("position"), F.col("value").alias("text"))


def write_ranked_lines(ranked: DataFrame, path: str) -> None:
    """Write the ``line`` of every row to one file, from rank 1 on.

    The rows must be in rank order already, partition by partition, as
    :func:`tessera.operators.ranking.global_rank` returns them. One task passes them on and holds none; a row out of place is an error.
    """
    placed = ranked.select("rank", "line").coalesce(1).withColumn("place", F.monotonically_increasing_id() + 1)
    line = F.when((F.col("place") == 1) & F.col("line").startswith(_MARK), F.concat(F.lit(_MARK), "line")).otherwise(F.col("line"))
    checked = F.when(F.col("place") == F.col("rank"), line).otherwise(F.raise_error(F.lit("rows are not in rank order")))
    placed.select(checked.alias("value")).write.mode("overwrite").text(path)


def write_groups(groups: DataFrame, path: str, ranked: bool = False) -> None:
    """Write one line per group, its members joined by tabs (no trailing tab).

    Unranked output is written in parallel, one file per partition. Ranked output is one file
    in rank order, sorted inside its only partition. A file whose first member starts with a byte order mark
    gets another one before it, for the reader to drop.
    """
    if ranked:
        groups = groups.repartition(1).sortWithinPartitions("rank")
    line = F.array_join("words", "\t")
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    groups.select(F.when(first & line.startswith(_MARK), F.concat(F.lit(_MARK), line)).otherwise(line).alias("value")) \
        .write.mode("overwrite").text(path)


def read_group_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read group lines back as ``(signature, n_words, line)``, without tabs or spaces around ``line``."""
    line = F.regexp_replace(F.col("value"), r"\A[ \t]+|[ \t]+\z", "")
    return (spark.read.text(path)
            .where(F.col("value") != "")
            .select(line.alias("line"))
            .select(signature(F.substring_index("line", "\t", 1)).alias("signature"),
                    F.size(F.split("line", "\t")).cast("bigint").alias("n_words"), "line"))


def read_groups(spark: SparkSession, path: str) -> DataFrame:
    """Read group lines back as ``(signature, n_words, words)``; a trailing tab is accepted."""
    return read_group_lines(spark, path).select("signature", "n_words", F.split("line", "\t").alias("words"))
