"""The operators applied to the tables of a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bag_minhash import find_near_duplicates
from tessera.llm.block_anchors import remove_repeated_words
from tessera.llm.block_naming import name_documents
from tessera.llm.lattice_lm import score_documents
from tessera.llm.line_labels import label_lines
from tessera.llm.middle_filling import fill_in_middle, restored_text
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack_documents
from tessera.llm.pair_maxscore import rank_documents
from tessera.llm.pairwise_quality import rank_quality
from tessera.llm.pii import find_personal_data
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.url_templates import judge_urls
from tessera.sources.tables import read_table


#: Site rules: verdict and ``host/path`` prefix.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """A row's fold from the checksum of its id; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when repeated passages of 200 bytes or more are removed."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page again: by site rules, else by its path template.

    The number in a page's path is the id of the document made from it, whose labels say whether
    the page was good.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = (read_table(spark, folder, "labels").groupBy("doc_id")
              .agg(F.min((F.coalesce("quality", F.lit(1)) == 1).cast("int") * (F.coalesce("toxic", F.lit(0)) == 0).cast("int")).alias("good")))
    number = F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) AS bigint)")
    labelled = pages.withColumn("doc_id", number).join(labels, "doc_id", "left")
    return judge_urls(labelled, URL_RULES, F.col("good"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base quality rules and the labelled lines' verdict for every document."""
    return label_lines(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), train=fold(5) != 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four folds of the labels in five."""
    scored = rank_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), train=fold(5) != 0)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, learned from six folds in seven."""
    return score_documents(read_table(spark, folder, "documents"), held_out=fold(7) == 2)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy group of every document and the one that stays of each group."""
    return name_documents(read_table(spark, folder, "documents")).drop("_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a 5:2:1 mix of the sources takes from every document."""
    return mix_sources(read_table(spark, folder, "documents")).drop("_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy class of every document and the one that stays of each class."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("_key")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 13 words or more that an earlier document has are removed."""
    left = remove_repeated_words(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to see where its passages are."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with checksums of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
