"""Exact de-duplication by deterministic block naming.

A text without its white space is cut into blocks of fixed size. Every distinct block gets an
integer name; then adjacent names are paired and each distinct pair gets a name, level by level,
until one name is left. Two texts have the same number of blocks and the same last name exactly
when they are equal.

A name is the 64-bit hash of what it names. Hashes alone could collide, so every level is
checked: rows are sorted by name, and a name that covers two different contents is taken from all
but the smallest of them, which get other names. Contents only meet for this check, as one
smallest and one largest content for each name and task, so a block that fills a third of the
corpus is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE, row_key, text_of
from tessera.session import checkpoint


def _blocks(text: Column, block_chars: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))


def _name(item: Column, renamed: dict[str, int]) -> Column:
    """The name of a content: its hash, or the name that ``renamed`` gives it."""
    name = F.xxhash64(item)
    for content, other in sorted(renamed.items()):
        name = F.when(item == F.lit(content), F.lit(other).cast("bigint")).otherwise(name)
    return name


def find_collisions(items: DataFrame, renamed: dict[str, int]) -> dict[str, int]:
    """Extend ``renamed`` until no two contents in ``items.item`` share a name.

    What reaches the driver are contents whose 64-bit hashes collide: next to none at any size
    (about 300 expected among 10^11 blocks).
    """
    attempt = 0
    while True:
        attempt += 1
        named = items.select(_name(F.col("item"), renamed).alias("name"), "item")
        clashes = (named.groupBy("name").agg(F.min("item").alias("low"), F.max("item").alias("high"))
                   .filter("low <> high").select("high").collect())
        if not clashes:
            return renamed
        for row in clashes:
            fresh = items.sparkSession.range(1).select(F.xxhash64(F.lit(row["high"]), F.lit(attempt))).first()[0]
            renamed = {**renamed, row["high"]: fresh}


def name_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = 1024) -> DataFrame:
    """One row per row of ``docs`` with its exact-copy group.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256, _key``. Texts are equal when they
    are identical after white space is deleted. Of equal texts the row with the most characters
    stays, then the smallest id, then one of the repeated rows. Null counts as the empty text, and
    all empty texts are equal. An empty table gives an empty result.
    """
    squeezed = F.translate(text_of(text_col), WHITE_SPACE, "")
    blocks = docs.select(F.explode(_blocks(squeezed, block_chars)).alias("item"))
    renamed = find_collisions(blocks, {})
    rows = checkpoint(
        docs.select(F.col(id_col), row_key(id_col, text_col).alias("_key"), F.length(text_of(text_col)).alias("_chars"),
                    F.sha2(squeezed, 256).alias("text_sha256"), _blocks(squeezed, block_chars).alias("_blocks"))
        .select("*", F.monotonically_increasing_id().alias("_row"), F.size("_blocks").alias("_n"),
                F.transform("_blocks", lambda b: _name(b, renamed)).alias("_names"))
        .drop("_blocks"))

    longest = rows.agg(F.max("_n")).first()[0] or 0
    while longest > 1:
        def pairs(names: Column) -> Column:
            last = F.size(names)
            return F.transform(F.sequence(F.lit(1), last, F.lit(2)),
                               lambda i: F.concat_ws(",", F.slice(names, i, 2).cast("array<string>")))

        several = F.size("_names") > 1
        level = rows.filter(several).select(F.explode(pairs(F.col("_names"))).alias("item"))
        renamed = find_collisions(level, {})
        rows = checkpoint(rows.withColumn(
            "_names", F.when(several, F.transform(pairs(F.col("_names")), lambda p: _name(p, renamed)))
            .otherwise(F.col("_names"))))
        longest = (longest + 1) // 2

    rows = rows.withColumn("_name", F.when(F.col("_n") > 0, F.col("_names")[0]).otherwise(F.lit(0))).drop("_names")
    # Written out, so that the join below reads both sides from a shuffle and can split a large group.
    groups = checkpoint(rows.groupBy("_n", "_name").agg(
        F.min(F.struct((-F.col("_chars")).alias("c"), F.col(id_col).alias("id"), F.col("_row").alias("row"))).alias("_keep"),
        F.count("*").alias("group_size")))
    return rows.join(groups, ["_n", "_name"]).select(
        id_col, F.col("_keep.id").alias("keep_id"), "group_size", (F.col("_keep.row") == F.col("_row")).alias("kept"),
        "text_sha256", "_key")
