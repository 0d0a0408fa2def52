"""The corpus pipeline: from raw documents to packed training sequences in five stages.

Each stage is a function ``(spark, docs, folder) -> DataFrame``. :func:`run` writes every stage's
rows as Parquet and hands them to the next. All stages but the last return the columns of
``documents``; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bag_minhash import find_near_duplicates
from tessera.llm.block_naming import name_documents
from tessera.llm.common import keep_rows, keyed_rows, whole_rows
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack_documents
from tessera.llm.pairwise_quality import rank_quality
from tessera.session import materialize
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    scored = rank_quality(docs, read_table(spark, folder, "labels"))
    poor = scored.filter("predicted = 0").select("_key").distinct()
    return whole_rows(keyed_rows(docs, "doc_id", "text").join(poor, "_key", "left_anti"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_rows(docs, name_documents(docs).filter("kept").select("_key"), "doc_id", "text")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_rows(docs, find_near_duplicates(docs).filter("kept").select("_key"), "doc_id", "text")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document is taken whole, as often as the mix takes its words, rounded to whole copies; one
    without words takes no room and stays.
    """
    mix = mix_sources(docs)
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(1).cast("int")
    repeats = mix.select("_key", copies.alias("_copies")).filter("_copies > 0").dropDuplicates(["_key"])
    keyed = keyed_rows(docs, "doc_id", "text").join(repeats, "_key")
    return whole_rows(keyed.select("row", F.explode(F.sequence(F.lit(1), "_copies"))))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
