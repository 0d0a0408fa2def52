"""Ranked word search that skips documents by joint bounds of pairs of terms.

The documents are indexed in blocks: for each term of the queries, who holds it and how often. A block is
then searched for all queries at once. Within a block every term has a greatest contribution to a
score; their sum bounds the score of any document, and documents that can't reach the best ``k`` found so
far are skipped. That bound is loose, as terms rarely peak in one document. So the lists of two terms of a
query are intersected beforehand, and the pair's greatest joint contribution is kept: a query adds up the
bounds of its pairs, which rules out more.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.session import materialize, ship_package

_NO_ID = 2 ** 63 - 1
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, of which only A-Z are lower-cased."""
    return text.encode().translate(_LETTERS).split()


class TermNumbers(dict):
    """Numbers of the terms that queries use; -1 for all others."""

    def __missing__(self, term: bytes) -> int:
        return -1


def _lists(values: np.ndarray, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values))


def index_documents(rows: DataFrame, numbers: TermNumbers) -> DataFrame:
    """Blocks of the index over ``rows(id, text)``, with the terms in ``numbers``.

    A block lists its documents (``ids``, ``sizes`` in terms) and its postings by term: ``terms``, how many
    documents hold each (``held``), and those documents' places in the block with the term's occurrences
    (``docs``, ``times``).
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = [], []
            for text in batch.column(1).to_pylist():
                terms = terms_of(text)
                sizes.append(len(terms))
                found.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
            if not sizes:
                continue
            term = np.concatenate(found)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            places, times = np.unique(term[term >= 0] * len(sizes) + doc[term >= 0], return_counts=True)
            terms, held = np.unique(places // len(sizes), return_counts=True)
            columns = {"ids": batch.column(0).to_numpy(), "sizes": np.array(sizes, np.int64), "terms": terms.astype(np.int32),
                       "held": held.astype(np.int32), "docs": (places % len(sizes)).astype(np.int32), "times": times.astype(np.int32)}
            yield pa.RecordBatch.from_arrays([_lists(v, [len(v)]) for v in columns.values()], names=list(columns))

    return rows.mapInArrow(index, "ids array<bigint>, sizes array<bigint>, terms array<int>, held array<int>, docs array<int>, times array<int>")


class Block:
    """The postings of one block as contributions to scores, with bounds of single terms and pairs."""

    def __init__(self, row: dict[str, np.ndarray], n_docs: int, n_terms: int, weights: np.ndarray):
        self.ids = row["ids"]
        length = 100 - 25 + (25 * row["sizes"] * n_docs) // max(n_terms, 1)
        times = row["times"].astype(np.int64)
        impact = (1_000_000_000 * times) // (1000 * times + 12 * length[row["docs"]])
        impact *= np.repeat(weights[row["terms"]], row["held"])
        self.postings = {}
        start = 0
        for term, end in zip(row["terms"].tolist(), np.cumsum(row["held"]).tolist()):
            self.postings[term] = row["docs"][start:end], impact[start:end], int(impact[start:end].max())
            start = end
        self._joint: dict[tuple, int] = {}

    def bound(self, group: tuple[tuple[int, int], ...]) -> int:
        """The most that a group of one or two ``(term, times in the query)`` adds to any score here."""
        present = tuple(part for part in group if part[0] in self.postings)
        if len(present) < 2:
            return sum(times * self.postings[term][2] for term, times in present)
        if present not in self._joint:
            (a, times_a), (b, times_b) = present
            docs_a, impact_a, most_a = self.postings[a]
            docs_b, impact_b, most_b = self.postings[b]
            _both, in_a, in_b = np.intersect1d(docs_a, docs_b, assume_unique=True, return_indices=True)
            joint = (times_a * impact_a[in_a] + times_b * impact_b[in_b]).max(initial=0)
            self._joint[present] = max(int(joint), times_a * most_a, times_b * most_b)
        return self._joint[present]

    def search(self, groups: list[tuple[tuple[int, int], ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents here that score at least ``least``, and above 0.

        Groups of the smallest bounds that together stay below ``least`` can't lift a document by themselves:
        only documents in the other groups' lists are looked at, and dropped once they can't reach it.
        """
        bounded = sorted((bound, group) for group in groups if (bound := self.bound(group)) > 0)
        below = np.cumsum([0, *(bound for bound, _ in bounded)])
        optional = int(np.searchsorted(below[1:], least, side="left"))
        scores = np.zeros(len(self.ids), np.int64)
        for _, group in bounded[optional:]:
            for term, times in group:
                if term in self.postings:
                    docs, impact, _most = self.postings[term]
                    scores[docs] += times * impact
        left = np.flatnonzero(scores)
        for i in range(optional, 0, -1):
            left = left[scores[left] + below[i] >= least]
            if not len(left):
                break
            for term, times in bounded[i - 1][1]:
                if term in self.postings:
                    docs, impact, _most = self.postings[term]
                    at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                    scores[left] += np.where(docs[at] == left, times * impact[at], 0)
        left = left[scores[left] >= max(least, 1)]
        return left, scores[left]


def _pairs(terms: Counter, documents: dict[int, int]) -> list[tuple[tuple[int, int], ...]]:
    """The terms of a query in pairs of neighbours by the number of documents that hold them.

    Equally rare terms seldom meet in a document, so their joint bound is far below the sum of both.
    """
    held = sorted((documents[t], t, times) for t, times in terms.items() if t in documents)
    return [tuple((t, times) for _, t, times in held[i:i + 2]) for i in range(0, len(held), 2)]


def _search_some(rows: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """``query, id, score``: the best documents of each query, from every task the best ``k``."""
    numbers = TermNumbers({term: i for i, term in enumerate(sorted({t for q in queries for t in q}))})
    index = materialize(index_documents(rows, numbers), "search-index")
    n_docs, n_terms = index.select(F.explode("sizes").alias("size")).agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    documents = {r.terms: r.n for r in index.select(F.inline(F.arrays_zip("terms", "held")))
                 .groupBy("terms").agg(F.sum("held").alias("n")).collect()}
    weights = np.zeros(len(numbers), np.int64)
    for term, n in documents.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    groups = [_pairs(Counter({numbers[t]: times for t, times in q.items()}), documents) for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(groups)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: column[i].values.to_numpy() for name, column in zip(batch.schema.names, batch.columns)}
                block = Block(row, n_docs, n_terms or 0, weights)
                for q, wanted in enumerate(groups):
                    ids, scores = best[q]
                    left, found = block.search(wanted, int(scores[-1]) if len(scores) == k else 0)
                    if len(left):
                        ids, scores = np.append(ids, block.ids[left]), np.append(scores, found)
                        order = np.lexsort((ids, -scores))[:k]
                        best[q] = ids[order], scores[order]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]).astype(np.int32)),
             *(pa.array(np.concatenate([b[c] for b in best] or [np.zeros(0, np.int64)])) for c in (0, 1))], names=["query", "id", "score"])

    return index.mapInArrow(search, "query int, id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", items_at_once: int = 5000) -> DataFrame:
    """``<item_id>, rank, <id_col>, score``: the ``k`` documents that match each row of ``items`` best.

    Terms are weighted by rarity and their occurrences damped by the document's length, all in whole
    numbers. Documents that share no term with an item, or only terms of weight 0, are not listed. Equal scores are
    ordered by id. Ids of documents are integers; null ids come last. Null texts have no terms, and an item
    without terms no rows. Repeated rows are ranked one by one. Items are read in blocks of
    ``items_at_once``, and each block is held against all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("id"), text_of(text_col).alias("text"))
    item_type = items.schema[item_id].dataType.simpleString()
    source = items.select(item_id, text_of(item_text).alias("text")).toLocalIterator()
    ranked = spark.createDataFrame([], f"{item_id} {item_type}, rank int, {id_col} bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    while some := list(islice(source, items_at_once)):
        found = _search_some(rows, [Counter(terms_of(item[1])) for item in some], k)
        names = spark.createDataFrame([(q, item[0]) for q, item in enumerate(some)], f"query int, item {item_type}")
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).join(names, "query")
        ranked = ranked.unionByName(best.select(F.col("item").alias(item_id), "rank",
                                                F.when(F.col("id") < _NO_ID, F.col("id")).alias(id_col), "score"))
    return ranked
