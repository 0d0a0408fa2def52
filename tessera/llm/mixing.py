"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target: its share of all words by weight, but at most ``max_repeat`` times its
own words; what a full source leaves is shared out again by weight. Each source is dealt into
shards, and each shard's words, in a seeded order of its documents, are cut into blocks of equal
size. The source's target is a number of whole blocks and a partial one. A shard with ``v`` of the source's words
has the quotients v/1, v/3, v/5, ..., and the highest quotients of all shards win one block each; the next one
wins the partial block, so the source meets its target to the word. A quota beyond the shard's
blocks starts over with its first block.

All of it is DataFrame code: windows run over one row per source, over a few quotients per shard, and over one
bounded shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import WORD_PATTERN, row_key, text_of
from tessera.session import checkpoint


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeat: int) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size, n_docs`` per source.

    Sources take the weights in turn, in code-point order with null last. A source is full when
    even its cap lies below its share; testing sources in the order cap / weight finds all full
    ones in one pass. The window sees one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("_i", F.row_number().over(by_name) - 1)
              .withColumn("_w", F.element_at(cycle, (F.col("_i") % len(weights) + 1).cast("int")))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat))))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), "_i")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_w").over(after))
    shares = ranked.withColumn("_level", level).withColumn("_full", F.col("_cap") <= F.col("_level") * F.col("_w"))
    open_level = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_w"), "_i", "_level"))).over(everything)
    return shares.select("source", "source_size", "n_docs",
                         F.when(F.col("_full"), F.col("_cap")).otherwise(open_level["_level"] * F.col("_w")).alias("target"))


def shard_quotas(shards: DataFrame, block_words: int, max_repeat: int, near: int = 3) -> DataFrame:
    """``_shard, _all, _quota``: the words that each shard gives, from ``_shard, _s, _all, source_size, target``.

    A shard's share of the blocks is within ``near`` of its proportional one, so only the quotients there are
    compared. No shard gives more than ``max_repeat`` times its words (``_all``), and all give that if the target asks for it.
    """
    source = Window.partitionBy("_s")
    fair = F.col("target") * F.col("_all") / F.col("source_size") / block_words
    sure = shards.withColumn("_sure", F.greatest(F.floor(fair) - near, F.lit(0))).withColumn(
        "_open", F.floor(F.col("target") / block_words) - F.sum("_sure").over(source))
    quotients = sure.withColumn("_next", F.explode(F.sequence(F.lit(1), F.lit(2 * near + 1))))
    best = source.orderBy(F.desc(F.col("_all") / (2 * (F.col("_sure") + F.col("_next")) - 1)), "_shard", "_next")
    won = quotients.withColumn("_place", F.row_number().over(best)).withColumn(
        "_words", F.when(F.col("_place") <= F.col("_open"), F.lit(block_words))
        .when(F.col("_place") == F.col("_open") + 1, F.floor("target") - F.floor(F.col("target") / block_words) * block_words).otherwise(0))
    everything = F.first("_all") * max_repeat
    given = F.first("_sure") * block_words + F.sum("_words")
    full = F.first("target") >= F.first("source_size") * max_repeat
    return won.groupBy("_shard").agg(F.first("_all").alias("_all"), F.when(full, everything).otherwise(F.least(given, everything)).alias("_quota"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeat: int = 3, block_words: int = 64,
                shard_docs: int = 2000, seed: int = 17) -> DataFrame:
    """``<id_col>, size, source_size, target, taken, _key`` for each row of ``docs``.

    ``size`` is the number of words (null: 0), ``taken`` the words that the mix takes from the
    row, repeats counted, never above ``max_repeat * size``. Null is a source of its own; a
    source without words has target 0. Repeated rows are separate rows. Reruns agree.
    """
    rows = checkpoint(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"), row_key(id_col, text_col).alias("_key"),
        F.regexp_count(text_of(text_col), F.lit(WORD_PATTERN)).cast("bigint").alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, max_repeat)
    shard = F.pmod(F.xxhash64("_key", F.lit(seed)), F.ceil(F.col("n_docs") / F.lit(shard_docs)))
    dealt = (rows.withColumn("_s", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
             .join(targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_s"), "source_size", "n_docs", "target"), "_s")
             .withColumn("_shard", F.concat_ws(":", shard, "_s")))

    shards = (dealt.groupBy("_shard", "_s").agg(F.sum("size").alias("_all"), F.first("source_size").alias("source_size"),
                                                F.first("target").alias("target")).filter("_all > 0"))
    order = Window.partitionBy("_shard").orderBy(F.xxhash64("_key", F.lit(seed + 1)), "_key")
    placed = (dealt.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .join(shard_quotas(shards, block_words, max_repeat), "_shard", "left"))
    words = F.col("_quota")
    rounds = F.floor(words / F.col("_all"))
    rest = words - rounds * F.col("_all") - (F.col("_end") - F.col("size"))
    taken = F.when(F.col("size") > 0, rounds * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size")))
    return placed.select(F.col("_id").alias(id_col), "size", "source_size", "target",
                         F.coalesce(taken, F.lit(0)).cast("bigint").alias("taken"), "_key")
