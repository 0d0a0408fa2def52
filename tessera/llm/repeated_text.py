"""Removal of passages that occur more than once, found with suffix arrays.

A byte is removed when it lies in a string of ``length`` bytes that also starts somewhere else in the
corpus. Every such string (window) has an anchor: its 64-byte piece with the smallest hash. Equal
windows have equal anchors at the same distance, so windows only need comparing around anchors that
occur twice; that leaves out most of the corpus after one narrow shuffle.

The windows that share an anchor position form a context of at most 336 bytes. Where an anchor has
the same context everywhere, all its windows are repeated. Where contexts differ, as at the edges of
a passage or around an edit, they are sorted: a suffix array over the different contexts puts equal
windows next to each other. A context is cut in two first, by whether its windows reach further to
the left or to the right of the anchor. Halves that share 132 bytes are sorted together, so a common
short line does not bring all documents that hold it into one task. At the edges of a passage that many
documents share, even those groups grow with the corpus; the windows of a large group are counted by
their hash instead, spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.llm.lyndon_suffixes import suffix_array
from tessera.session import materialize, ship_package

PIECE = 64
_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """64-bit hashes of any stretch of a text from one pass over it."""

    _letters = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        cls = type(self)
        if len(cls._powers) < len(data) + 1:
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 2 ** 64))):
                factors = np.full(2 * len(data) + 1, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._letters[data] * self._powers[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self._sums[end] - self._sums[start]) * self._inverses[start] + (end - start).astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``key, context, first, last, anchor`` for each run of windows with the same anchor.

    ``first`` and ``last`` are the first and the last start of a window in the run. Of equal
    pieces the rightmost one in the window counts.
    """
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    span = length - PIECE + 1
    hashed = RollingHash(data)
    starts = np.arange(len(data) - PIECE + 1)
    pieces = hashed(starts, starts + PIECE)
    least, width = pieces, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    entering = pieces[span - 1:] == least
    fresh = entering.copy()
    fresh[0] = True
    fresh[1:] |= least[1:] != least[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], n) - 1
    anchor = first + span - 1
    for part in np.array_split(np.flatnonzero(~entering[first]), 1 + len(first) // 10_000):
        inside = pieces[first[part][:, None] + np.arange(span - 1, -1, -1)] == least[first[part]][:, None]
        anchor[part] -= inside.argmax(axis=1)
    context = hashed(first, last + length) + (anchor - first).astype(np.uint64) * np.uint64(_BASE)
    return pieces[anchor].view(np.int64), context.view(np.int64), first, last, anchor


def repeated_starts(texts: list[bytes], times: list[int], length: int) -> list[np.ndarray]:
    """For each text a mask of the window starts whose window occurs twice in all texts.

    A text with ``times`` above 1 stands for as many copies of itself.
    """
    masks = [np.full(len(text) - length + 1, n > 1) for text, n in zip(texts, times)]
    if all(n > 1 for n in times):
        return masks
    whole = b"".join(texts)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    offset = np.concatenate([np.arange(len(text)) for text in texts])
    fits = offset + length <= np.array([len(text) for text in texts])[owner]
    order = np.array(suffix_array(whole), np.int64)
    order = order[fits[order]]  # windows within one text; equal ones stay neighbours
    same = [whole[a:a + length] == whole[b:b + length] for a, b in zip(order[:-1].tolist(), order[1:].tolist())]
    pairs = np.flatnonzero(same)
    found = order[np.union1d(pairs, pairs + 1)]
    for i in np.unique(owner[found]).tolist():
        masks[i][offset[found[owner[found] == i]]] = True
    return masks


def _ranges(mask: np.ndarray) -> np.ndarray:
    """``(first, last)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return edges.reshape(-1, 2) - [0, 1]


def split_groups(parts: DataFrame, most_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The ``parts`` in groups (``shared``) of at most ``most_bytes`` bytes, and those in larger ones."""
    large = F.broadcast(parts.groupBy("shared").agg(F.sum(F.octet_length("part")).alias("bytes"))
                        .filter(F.col("bytes") > most_bytes).select("shared"))
    return parts.join(large, "shared", "left_anti"), parts.join(large, "shared", "left_semi")


def count_windows(parts: DataFrame, length: int) -> DataFrame:
    """``key, context, low, high``: the runs of window starts in ``parts`` whose window occurs twice.

    Equal windows are always in parts of the same group, so counting them over all ``parts`` is exact.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                texts = some.column(4).to_pylist()
                counts = np.array([len(text) - length + 1 for text in texts])
                row = pa.array(np.repeat(np.arange(len(texts)), counts))
                start = np.concatenate([np.arange(n) for n in counts]) + np.repeat(some.column(3).to_numpy(), counts)
                hashes = [hashlib.blake2b(text[i:i + length], digest_size=16).digest() for text, n in zip(texts, counts) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(k).take(row) for k in range(3)), pa.array(start.astype(np.int32)), pa.array(hashes, pa.binary())],
                    names=["key", "context", "n", "start", "window"])

    found = parts.select("key", "context", "n", "skip", "part").mapInArrow(
        windows, "key bigint, context bigint, n int, start int, window binary")
    twice = found.groupBy("window").agg(F.sum("n").alias("times")).filter("times > 1").select("window")
    place = F.row_number().over(Window.partitionBy("key", "context").orderBy("start"))
    return (found.join(twice, "window").withColumn("run", F.col("start") - place).groupBy("key", "context", "run")
            .agg(F.min("start").alias("low"), F.max("start").alias("high")).drop("run"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   bucket_bytes: int = 2_000_000) -> DataFrame:
    """One row per row of ``docs`` with what is left after repeated passages are removed.

    Returns ``<id_col>, n_bytes, n_removed, n_spans, kept_sha256, kept``; ``kept`` is the remaining
    text in bytes, as a passage may start inside a character. Passages are judged on the input, overlaps
    count, and no passage crosses from one text to another. A null text is empty. Repeated rows
    repeat each other.
    """
    ship_package(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64(F.col("id").cast("string"), "text", F.octet_length("text")))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_of, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.append(find_anchors(np.frombuffer(text.as_py(), np.uint8), length))
                docs_of.append(np.full(len(found[-1][0]), doc, np.int64))
            key, context, first, last, anchor = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(docs_of)), pa.array(key), pa.array(context), pa.array(first), pa.array((last - first).astype(np.int16)),
                 pa.array((anchor - first).astype(np.int16))], names=["doc", "key", "context", "first", "more", "anchor"])

    found = rows.select("doc", F.encode("text", "UTF-8").alias("text")).mapInArrow(
        anchors, "doc bigint, key bigint, context bigint, first bigint, more smallint, anchor smallint")
    twice = found.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    repeated = materialize(found.join(twice, "key"), "repeated-anchors")

    kinds = repeated.groupBy("key").agg((F.min("context") == F.max("context")).alias("alike"))
    marked = materialize(repeated.join(kinds, "key"), "marked-anchors")
    contexts = (marked.filter("NOT alike").groupBy("key", "context")
                .agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "more", "anchor")).alias("at"))
                .select("key", "context", "n", "at.*"))
    wanted = contexts.groupBy("doc").agg(F.collect_list(F.struct("key", "context", "n", "first", "more", "anchor")).alias("contexts"))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = (length - PIECE) // 2
        for batch in batches:
            out = []
            for text, contexts in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for c in contexts.as_py():
                    at = c["first"] + c["anchor"]
                    middle = min(max(at - reach, c["first"]), c["first"] + c["more"] + 1)  # first window of the right half
                    for side, a, b, low, high in ((0, c["first"], middle, at - reach - 1, at + PIECE),
                                                  (1, middle, c["first"] + c["more"] + 1, at, at + length - reach)):
                        if a < b:
                            shared = hashlib.blake2b(text[low:high], digest_size=8, salt=bytes([side])).digest()
                            out.append((int.from_bytes(shared, "little", signed=True), c["key"], c["context"], min(c["n"], 2),
                                        a - c["first"], text[a:b - 1 + length]))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                names=["shared", "key", "context", "n", "skip", "part"])

    parts = rows.select("doc", F.encode("text", "UTF-8").alias("text")).join(wanted, "doc").dropDuplicates(["doc"]).select("text", "contexts").mapInArrow(
        halves, "shared bigint, key bigint, context bigint, n int, skip int, part binary")

    def sort_parts(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shared", "ascending")])
        shared = table.column("shared").to_numpy()
        texts, times, skips = (table.column(name).to_pylist() for name in ("part", "n", "skip"))
        rows_of, low, high = [], [], []
        edges = [0, *(np.flatnonzero(np.diff(shared)) + 1).tolist(), len(shared)]
        for a, b in zip(edges[:-1], edges[1:]):
            masks = repeated_starts(texts[a:b], times[a:b], length) if b - a > 1 or times[a] > 1 else []
            for i, mask in enumerate(masks, a):
                for start, end in _ranges(mask).tolist():
                    rows_of.append(i)
                    low.append(start + skips[i])
                    high.append(end + skips[i])
        return (table.select(["key", "context"]).take(pa.array(rows_of, pa.int64()))
                .append_column("low", pa.array(low, pa.int32())).append_column("high", pa.array(high, pa.int32())))

    parts = materialize(parts, "contexts")
    small, large = split_groups(parts, bucket_bytes)
    buckets = max(1, -(-(small.agg(F.sum(F.octet_length("part"))).first()[0] or 0) // bucket_bytes))
    sorted_parts = (small.withColumn("bucket", F.pmod(F.xxhash64("shared"), F.lit(buckets))).groupBy("bucket")
                    .applyInArrow(sort_parts, "key bigint, context bigint, low int, high int")
                    .unionByName(count_windows(large, length)))

    everywhere = marked.filter("alike").select("doc", F.col("first").alias("low"), (F.col("first") + F.col("more")).alias("high"))
    somewhere = (marked.filter("NOT alike").join(sorted_parts, ["key", "context"])
                 .select("doc", (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high")))
    spans = everywhere.unionByName(somewhere).groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, kept, done, n_spans = text.as_py(), [], 0, 0
                end = 0
                for low, high in sorted((s["low"], s["high"] + length) for s in spans.as_py() or ()):
                    if low > end or not n_spans:
                        kept.append(text[end:low])
                        n_spans += 1
                        done += high - low
                        end = high
                    elif high > end:
                        done += high - end
                        end = high
                kept.append(text[end:])
                left = b"".join(kept)
                out.append((len(text), done, n_spans, hashlib.sha256(left).hexdigest(), left))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))]],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (rows.join(spans, "doc", "left").select("id", F.encode("text", "UTF-8").alias("text"), "spans").mapInArrow(
        remove, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
        .withColumnRenamed("id", id_col))
