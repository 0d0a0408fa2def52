"""Removal of word passages that an earlier document holds, found through fixed blocks.

A window of ``window`` words always contains a whole block of ``(window + 1) // 2`` words that starts at a
multiple of that length in its document. These blocks, a fraction of all positions, are the index. Every
stretch of as many words in every document probes it, so equal windows meet whatever their offset. Where a
probe hits, it is extended to all windows around it; each is removed if a smaller document has it as well,
and overlapping ones join into the maximal repeat.

Hashes travel in packed arrays, dealt into buckets by their value, so that a bucket holds a bounded number
of them at any size of the corpus. A frequent passage doesn't fill its bucket: a slice of documents
settles what it can among its own documents and sends on one entry per hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.llm.repeated_text import RollingHash
from tessera.session import ship_package

_LAST = 2 ** 63 - 1
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SLICE_BYTES = 2_000_000
#: Text bytes per bucket, about a sixth as many hashes; and the fewest buckets, which keep all cores busy on small inputs.
_BUCKET_BYTES = 50_000_000
_LEAST_BUCKETS = 24


class Words:
    """The words of some texts in one row, with hashes of any run of them."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False))
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self._hashes = RollingHash(data)(edges[::2], edges[1::2])
        #: Word numbers at which each text begins, and the number of words.
        self.first = np.searchsorted(edges[::2], starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def runs(self, length: int, seed: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on, as far as all texts together reach."""
        n = max(len(self._hashes) - length + 1, 0)
        factor, mixed = np.uint64(2 * seed + 0x9E3779B97F4A7C15), np.zeros(n, np.uint64)
        for i in range(length if n else 0):
            mixed = mixed * factor + self._hashes[i:i + n]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))

    def inside(self, length: int) -> np.ndarray:
        """Words from which ``length`` words lie in one text."""
        n = max(len(self.text) - length + 1, 0)
        return np.flatnonzero(self.text[:n] == self.text[length - 1:length - 1 + n])


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of ``texts`` with about ``_SLICE_BYTES`` each."""
    sizes = np.cumsum([len(t.as_buffer()) for t in texts])
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + _SLICE_BYTES)))
        yield start, end
        start = end


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted ``values``."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The stretches of ``values`` that begin at ``starts``, as bytes."""
    offsets = np.append(starts, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _deal(bucket: np.ndarray, doc: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: its documents, how many entries each has, and the columns of all entries."""
    order = np.lexsort((doc, bucket))
    bucket, doc = bucket[order], doc[order]
    rows = _starts(bucket)
    both = np.union1d(rows, _starts(doc))
    ends = pa.array(np.append(np.searchsorted(both, rows), len(both)).astype(np.int32))
    counts = np.diff(np.append(both, len(doc))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[rows].astype(np.int32)), pa.ListArray.from_arrays(ends, pa.array(doc[both])), pa.ListArray.from_arrays(ends, pa.array(counts)),
         *(_binary(values[order], rows) for values in columns.values())], names=["bucket", "doc", "n", *columns])


def _entries(table: pa.Table, **kinds: type) -> tuple[np.ndarray, ...]:
    """The document of every entry in a bucket, and its columns."""
    doc, n = (np.concatenate([part.flatten().to_numpy() for part in table.column(c).chunks]) for c in ("doc", "n"))
    return np.repeat(doc, n), *(np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in kinds.items())


def _by_document(doc: np.ndarray, found: np.ndarray) -> pa.Table:
    """``doc, found``: one row per document with the values found for it."""
    order = np.argsort(doc, kind="stable")
    rows = _starts(doc[order])
    return pa.table({"doc": pa.array(doc[order][rows]), "found": _binary(found[order], rows)})


def _collected(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(F.collect_list("found").alias("found"))


def probe_blocks(rows: DataFrame, block: int, buckets: int) -> DataFrame:
    """``doc, found``: hashes of the stretches of ``block`` words that a document shares with others.

    Of all documents that hold such a stretch, at least one has it as an indexed block, or two of them
    lie in the same slice. Only 31 bits of a hash are kept, so a few stretches are listed in vain.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(1).to_numpy()
            for a, b in _slices(batch.column(2)):
                words = Words([t.as_buffer().to_pybytes() for t in batch.column(2)[a:b]])
                at = words.inside(block)
                if not len(at):
                    continue
                key, text = words.runs(block, 0)[at], words.text[at]
                order = np.argsort(key, kind="stable")
                key, text, at = key[order], text[order], at[order]
                new = _starts(key)
                indexed = np.logical_or.reduceat((at - words.first[text]) % block == 0, new)
                several = text[new] != text[np.append(new[1:], len(key)) - 1]
                # Stretches in several documents of the slice are found already; one entry tells the other slices.
                settled = np.repeat(several, np.diff(np.append(new, len(key))))
                low = (key & np.uint64(0xFFFFFFFE)).astype(np.uint32)
                owner = docs[a:b][text]
                bucket = ((key[new] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                yield _deal(np.append(bucket, np.full(settled.sum(), buckets + int(docs[a]) % buckets)),
                            np.append(np.where(several, 0, owner[new]), owner[settled]),
                            found=np.append(low[new] | indexed, low[settled]).astype(np.uint32))

    def answer(table: pa.Table) -> pa.Table:
        doc, found = _entries(table, found=np.uint32)
        if table.column("bucket")[0].as_py() < buckets:
            order = np.argsort(found)
            doc, found = doc[order], found[order]
            new = _starts(found >> np.uint32(1))
            size = np.diff(np.append(new, len(found)))
            hit = (size > 1) & (np.bitwise_or.reduceat(found, new) & np.uint32(1) > 0)
            wanted = np.repeat(hit, size) & (doc != 0)
            doc, found = doc[wanted], found[wanted] & np.uint32(0xFFFFFFFE)
        return _by_document(doc, found)

    dealt = rows.mapInArrow(probe, "bucket int, doc array<bigint>, n array<int>, found binary")
    return dealt.groupBy("bucket").applyInArrow(answer, "doc bigint, found binary")


def extend_hits(hits: DataFrame, block: int, window: int, buckets: int) -> DataFrame:
    """``doc, found``: the words at which windows start that a document with a smaller id has as well.

    ``hits`` are documents with their shared stretches, ``id, doc, text, found``. A window is tried wherever it
    contains one of them.
    """
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b in _slices(batch.column(2)):
                words = Words([t.as_buffer().to_pybytes() for t in batch.column(2)[a:b]])
                found = [np.frombuffer(b"".join(f), np.uint32) for f in batch.column(3)[a:b].to_pylist()]
                shared = np.concatenate(found).astype(np.uint64) | np.repeat(np.arange(b - a, dtype=np.uint64) << np.uint64(32), [len(f) for f in found])
                at = words.inside(block)
                probes = (words.runs(block, 0)[at] & np.uint64(0xFFFFFFFE)) | (words.text[at].astype(np.uint64) << np.uint64(32))
                at = at[np.isin(probes, shared)]
                tried = np.zeros(len(words.text) + 1, bool)
                for back in range(window - block + 1):
                    tried[np.maximum(at - back, 0)] = True
                at = words.inside(window)
                at = at[tried[at]]
                if not len(at):
                    continue
                key, other, text = words.runs(window, 1)[at], words.runs(window, 2)[at], words.text[at]
                order = np.lexsort((ids[a:b][text], key))
                key, other, text, at = key[order], other[order], text[order], at[order]
                # All but the smallest document of the slice are settled; that one asks the other slices.
                settled = _repeated(key, ids[a:b][text])
                bucket = np.where(settled, buckets + int(docs[a]) % buckets, (other % np.uint64(buckets)).astype(np.int64))
                yield _deal(bucket, docs[a:b][text], key=np.where(settled, np.uint64(0), key), id=ids[a:b][text], start=(at - words.first[text]).astype(np.int32))

    def answer(table: pa.Table) -> pa.Table:
        doc, key, ids, start = _entries(table, key=np.uint64, id=np.int64, start=np.int32)
        if table.column("bucket")[0].as_py() < buckets:
            order = np.lexsort((ids, key))
            order = order[_repeated(key[order], ids[order])]
            doc, start = doc[order], start[order]
        return _by_document(doc, start)

    dealt = hits.mapInArrow(extend, "bucket int, doc array<bigint>, n array<int>, key binary, id binary, start binary")
    return dealt.groupBy("bucket").applyInArrow(answer, "doc bigint, found binary")


def _repeated(key: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which entries, sorted by key and id, have an id above the smallest one of their key."""
    new = _starts(key)
    return ids > np.repeat(ids[new], np.diff(np.append(new, len(key))))


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n_words, n_removed, kept``.

    Words are runs of anything but ASCII white space. A word goes if it lies in a window of ``window`` words that
    also starts in a document with a smaller id; ``kept`` is the rest, joined by single spaces. Windows are judged on the
    input, and none crosses from one text to another. Ids are integers; a null id counts as greater than all
    others, and rows of the same id don't repeat each other. A null text has no words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST)).alias("id"), F.encode(text_of(text_col), "UTF-8").alias("text"))
    rows = rows.select("id", F.xxhash64("id", "text").alias("doc"), "text")
    buckets = max(_LEAST_BUCKETS, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET_BYTES))
    block = (window + 1) // 2
    hits = rows.join(_collected(probe_blocks(rows, block, buckets)), "doc").select("id", "doc", "text", "found")
    starts = _collected(extend_hits(hits, block, window, 4 * buckets))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                words = text.as_buffer().to_pybytes().split()
                n_words.append(len(words))
                if found:
                    start = np.frombuffer(b"".join(found), np.int32)
                    change = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + window, minlength=len(words) + 1)
                    words = list(compress(words, (np.cumsum(change)[:-1] == 0).tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])

    left = rows.join(starts, "doc", "left").select("id", "text", "found").mapInArrow(
        remove, "id bigint, n_words bigint, n_removed bigint, kept string")
    return left.select(F.when(F.col("id") < _LAST, F.col("id")).alias(id_col), "n_words", "n_removed", "kept")
