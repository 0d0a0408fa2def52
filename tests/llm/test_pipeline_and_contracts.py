"""Targets of small sources, tokenizer ids, url templates of bad hosts, and the corpus pipeline stage by stage.

All texts and urls are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import TokenIds
from tessera.llm.url_templates import judge_urls, path_shape

RNG = random.Random(23)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 9))) for _ in range(500)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def test_small_sources_reach_their_targets(spark):
    sizes = {"a": [20_000, 3000, 1], "b": [10], "c": [40], "d": [1], "e": [150, 50], "f": [0], "g": [7] * 30}
    rows = [(i, prose(n), source) for i, (source, n) in enumerate((s, n) for s, ns in sizes.items() for n in ns)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for shard_docs in (2000, 4):
        got = mix_sources(docs, shard_docs=shard_docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
        assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
        by_source = got.groupby("source").agg({"taken": "sum", "target": "first"})
        allowed = 1 if shard_docs == 2000 else 64
        assert ((by_source.taken - by_source.target).abs() <= allowed).all(), by_source


def test_ids_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, ids = Tokenizer.from_file(path), TokenIds(path)
    pieces = ["<|endoftext|>", "<|endoftext", " ", "  ", "\n", "\t ", "word", "Wörter", "界", "12 3", "it's", "!?", "|>", "a"]
    for _ in range(3000):
        text = "".join(RNG.choice(pieces) for _ in range(RNG.randint(0, 12)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode(text), "<u4").tolist() == want, text


def test_new_pages_of_a_bad_host_are_blocked(spark):
    """Every page of one host is bad, each under its own slug; of another only one folder is."""
    rows = [(f"http://bad.test/{w}", 0) for w in WORDS[:300]] + [(f"http://bad.test/{w}", None) for w in WORDS[300:350]]
    rows += [(f"http://good.test/{w}", 1) for w in WORDS[:300]] + [(f"http://good.test/{w}", None) for w in WORDS[300:350]]
    rows += [(f"http://mixed.test/{folder}/{w}", int(folder != "spam")) for folder in ("news", "spam", "blog") for w in WORDS[:40]]
    rows += [(f"http://mixed.test/{folder}/new", None) for folder in ("news", "spam", "blog", "unseen")]
    rows += [("http://good.test" + "/x" * 2000, None), (None, None), (None, None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, ok int")
    got = {r.page_id: r.verdict for r in judge_urls(pages, [], pages["ok"]).collect()}
    assert len(got) == len(rows)
    for i, (url, _) in enumerate(rows):
        assert got[i] == ("block" if url and ("bad.test" in url or "/spam/" in url) else "allow"), url
    assert pages.select(F.max(F.size(path_shape(F.col("url"))))).first()[0] == 10


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _key int, `a.b` string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, shouting junk, exact and near copies, odd rows; two columns have awkward names."""
    good = [prose(120) + "." for _ in range(80)]
    junk = ["BUY NOW ! " * 20 + "$ % & " * RNG.randint(5, 30) for _ in range(40)]
    copies = [good[0], good[0].replace(" ", "\n"), good[1] + " end", good[2]]
    texts = good + junk + copies + [None, ""]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "xx", f"s{i % 3}", len(t or ""), 5, "dot") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in range(0, 120, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_columns_and_does_its_work(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, corpus).collect(), docs.schema)
        assert docs.columns == columns and {(r["_key"], r["a.b"]) for r in docs.collect()} == {(5, "dot")}
        kept[name] = [r.doc_id for r in docs.collect()]
    assert set(range(80)) <= set(kept["quality"]) and not set(range(80, 120)) & set(kept["quality"])
    assert len({0, 120, 121} & set(kept["exact duplicates"])) == 1 and len({2, 123} & set(kept["exact duplicates"])) == 1
    assert len({1, 122} & set(kept["near duplicates"])) == 1 and len(kept["near duplicates"]) == len(set(kept["near duplicates"]))
    assert set(range(3, 80)) <= set(kept["near duplicates"])
    assert set(kept["source mix"]) <= set(kept["near duplicates"])


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert packed.where("length > 1024 OR offset + length > 1024").count() == 0
    assert packed.where("doc_id BETWEEN 80 AND 119").count() == 0 < packed.count()
