"""Near-duplicate detection with BagMinHash signatures.

A document is a multiset of five-word shingles. Two documents are similar when the sum of the
smaller counts is at least 0.8 of the sum of the larger ones (weighted Jaccard similarity).

Signature: every shingle owns a Poisson process in time for each interval (0,1], (1,2], (2,4], ...
of its count, with a rate equal to the interval's width. Each point also has a height within the
interval and a register. Points above the shingle's count do not exist for this document. A
register keeps the time of its first point. Two documents agree in a register exactly with
probability equal to their similarity. Points come in order of time, so a process ends as soon as
all registers have earlier ones.

Search: registers are grouped into bands, and documents that agree in a band meet in a bucket.
There each is compared with one leader, not with all others. The leader is the member that meets
most others over all buckets: the copy with the fewest edits, which most of its family resemble,
and the same one in many buckets. Links join documents into classes. Those outside the classes of
their leaders meet sixteen more. In the end all members of a bucket that are still in different classes are
compared, joined or not, so every link within a bucket counts. Only two bounds spare comparisons, and both
are exact: distances (1 - similarity) obey the triangle inequality, here over the leader, and counts summed
over cells of shingles differ by no more than the counts themselves. No pair is compared twice, and none
within a class. Every comparison is made on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import row_key, text_of
from tessera.operators.components import component_labels
from tessera.session import materialize, ship_package


#: Cells over which the shingles of a text are counted to rule out pairs.
CELLS = 256


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler(dict):
    """Multisets of word shingles as sorted 64-bit codes with counts; remembers the words seen lately."""

    def __init__(self, width: int = 5, keep: int = 400_000):
        super().__init__()
        self.width, self._keep = width, keep

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self._keep:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text with fewer words than a shingle is one shingle; one without words has none."""
        words = text.encode("utf-8", "surrogatepass").split()
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(codes))
        if not width:
            return codes, np.zeros(0, np.int64)
        n = len(codes) - width + 1
        shingles = np.full(n, width, np.uint64)
        for k in range(width):
            shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
        return np.unique(_mix(shingles), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets; two empty ones are equal."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][in_a], b[1][in_b]).sum())
    together = int(a[1].sum() + b[1].sum()) - shared
    return shared / together if together else 1.0


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of register times per multiset; infinite for an empty one."""
    first = np.full((len(bags), registers), np.inf)
    if not sum(len(codes) for codes, _ in bags):
        return first
    doc = np.repeat(np.arange(len(bags)), [len(codes) for codes, _ in bags])
    code = np.concatenate([codes for codes, _ in bags]).astype(np.uint64)
    count = np.concatenate([counts for _, counts in bags]).astype(np.float64)
    parts = []
    low, width, level = 0.0, 1.0, 0
    while (inside := np.flatnonzero(count > low)).size:
        parts.append((doc[inside], _mix(code[inside] + np.uint64(level)), np.full(inside.size, low), np.full(inside.size, width), count[inside]))
        low, width, level = low + width, max(low + width, 1.0), level + 1
    doc, state, low, width, count = (np.concatenate(column) for column in zip(*parts))
    time = np.zeros(len(doc))
    while doc.size:
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width
        place = _mix(state ^ np.uint64(0xD1B54A32D192ED03))
        height = low + width * ((place >> np.uint64(32)).astype(np.float64) * 2.0 ** -32)
        real = height < count
        register = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first.reshape(-1), (doc * registers + register)[real], time[real])
        going = time < first.max(axis=1)[doc]
        doc, state, low, width, count, time = (column[going] for column in (doc, state, low, width, count, time))
    return first


def band_codes(first: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit code per row and band of registers."""
    rows = first.view(np.uint64).reshape(len(first), bands, -1)
    codes = np.zeros(rows.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for k in range(rows.shape[2]):
        codes = _mix(codes + rows[:, :, k])
    return codes.view(np.int64)


def sign_documents(docs: DataFrame, id_col: str, text_col: str, width: int, bands: int, rows_per_band: int) -> DataFrame:
    """``id, _key, chars, bag, bands`` per row; ``bag`` names the multiset of shingles by a 128-bit digest."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        shingle = Shingler(width)
        for batch in batches:
            texts, done = batch.column(3), 0
            digests, codes, bags, waiting = [], [], [], 0
            for i, text in enumerate(texts):
                bags.append(shingle(text.as_py()))
                waiting += len(bags[-1][0])
                digests.append(xxhash.xxh3_128_hexdigest(bags[-1][0].tobytes() + bags[-1][1].tobytes()))
                if waiting > 500_000 or i == len(texts) - 1:  # the registers of several texts fill side by side
                    found = band_codes(signatures(bags, bands * rows_per_band), bands)
                    codes += [row if len(bag[0]) else row[:0] for row, bag in zip(found, bags)]
                    done, bags, waiting = done + len(bags), [], 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(digests, pa.string()), pa.array(codes, pa.list_(pa.int64()))],
                names=["id", "_key", "chars", "bag", "bands"])

    return docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("_key"),
                       F.length(text_of(text_col)).alias("chars"), text_of(text_col).alias("text")).mapInArrow(
        sign, f"id {dict(docs.dtypes)[id_col]}, _key string, chars int, bag string, bands array<bigint>")


class RecentBags(dict):
    """Multisets of the texts met lately, by node; holds at most ``keep`` codes."""

    def __init__(self, width: int, keep: int = 2_000_000):
        super().__init__()
        self._shingle, self._keep, self._held = Shingler(width), keep, 0

    def of(self, node: int, text: pa.StringScalar) -> tuple[np.ndarray, np.ndarray]:
        if node not in self:
            bag = self._shingle(text.as_py())
            if self._held + len(bag[0]) > self._keep:
                self.clear()
                self._held = 0
            self[node] = bag
            self._held += len(bag[0])
            return bag
        return self[node]


def verified(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``node, leader, similarity`` for the ``pairs`` (node, leader), compared on their texts (node, text)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags = RecentBags(width)
        for batch in batches:
            nodes, leaders = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = [similarity(bags.of(node, one), bags.of(leader, other))
                     for node, leader, one, other in zip(nodes, leaders, batch.column(2), batch.column(3))]
            yield batch.select(["node", "leader"]).append_column("similarity", pa.array(found, pa.float64()))

    return (pairs.join(texts, "node")
            .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader")
            .select("node", "leader", "text", "leader_text").mapInArrow(compare, "node bigint, leader bigint, similarity double"))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``node, bucket, weight, class`` for each bucket of two or more nodes (node, bands).

    ``weight`` counts the members of all buckets of the node; each node is a class of its own.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    shared = materialize(members.join(sizes, "bucket"))
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    return materialize(shared.join(weights, "node").select("node", "bucket", "weight", F.col("node").alias("class")))


def with_leaders(members: DataFrame, leaders: int) -> DataFrame:
    """``members`` with each leader of their bucket and its class.

    Members are dealt by their hash to as many places as there may be leaders; the one with the
    greatest weight leads its place. Only maxima are aggregated, so a large bucket is summed on the
    map side.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(leaders))
    chosen = members.groupBy("bucket", place.alias("place")).agg(F.max(F.struct("weight", "node", "class")).alias("leader"))
    return materialize(members.join(chosen.select("bucket", F.col("leader.node").alias("leader"),
                                                 F.col("leader.class").alias("leader_class")), "bucket"))


def outside(led: DataFrame, classes: DataFrame) -> DataFrame:
    """The members in ``led`` that belong to none of their leaders' ``classes`` (node, component)."""
    def current(node: str, name: str) -> DataFrame:
        return classes.select(F.col("node").alias(node), F.col("component").alias(name))

    placed = (led.join(current("node", "own"), "node", "left").join(current("leader", "other"), "leader", "left")
              .withColumn("class", F.coalesce("own", "node")).withColumn("joined", F.col("class") == F.coalesce("other", "leader")))
    return (placed.groupBy("node", "bucket", "weight", "class").agg(F.max("joined").alias("joined"))
            .filter("NOT joined").drop("joined"))


def cell_counts(bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The counts of a multiset summed over ``CELLS`` cells of its codes, each at most 255."""
    return np.minimum(np.bincount((bag[0] % np.uint64(CELLS)).astype(np.int64), bag[1], CELLS), 255).astype(np.uint8)


def with_cells(texts: DataFrame, width: int) -> DataFrame:
    """``node, size, cells`` for the ``texts`` (node, text): the number of shingles and their :func:`cell_counts`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(width)
        for batch in batches:
            bags = [shingle(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(bag[1].sum()) for bag in bags], pa.int64()),
                 pa.array([cell_counts(bag).tobytes() for bag in bags], pa.binary())], names=["node", "size", "cells"])

    return texts.select("node", "text").mapInArrow(count, "node bigint, size bigint, cells binary")


def may_be_similar(size: int, sizes: np.ndarray, cells: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """False for those ``others`` whose cells alone show that their similarity is below ``threshold``.

    Multisets of sizes a and b whose counts differ by d in all have the similarity (a + b - d) / (a + b + d).
    """
    apart = np.abs(others - cells).sum(axis=1, dtype=np.int64)
    together = sizes + size
    return together - apart >= (threshold - 1e-9) * (together + apart)


def pairs_between_classes(members: DataFrame, classes: DataFrame, cells: DataFrame, threshold: float, place_rows: int = 1000) -> DataFrame:
    """``node, leader`` for all members of a bucket that are in different ``classes`` and may be similar.

    ``members`` (node, bucket, near) hold the similarity to the first leader of the bucket. Members
    outside the largest class of their bucket meet all others, which are dealt to places of about
    ``place_rows``, so a large bucket is spread over many tasks. Pairs that a bound rules out never
    become rows.
    """
    placed = (members.join(classes, "node", "left")
              .select("node", "bucket", "near", F.coalesce("component", "node").alias("class")))
    largest = (placed.groupBy("bucket", "class").agg(F.count("*").alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("classes"))
               .filter("classes > 1").select("bucket", F.col("largest.class").alias("home"), F.ceil(F.col("n") / place_rows).alias("places")))
    mixed = materialize(placed.join(largest, "bucket").join(cells, "node"))
    columns = ["bucket", "place", "node", "class", "near", "size", "cells"]
    guests = mixed.filter("class <> home").withColumn("place", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("places") - 1)))
    others = mixed.withColumn("place", F.pmod(F.xxhash64("node"), "places"))

    def meet(guests: pa.Table, others: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> list[np.ndarray]:
            counts = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
            return [*(table.column(name).to_numpy() for name in ("node", "class", "near", "size")), counts]

        ones, twos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(guests) and len(others):
            nodes, labels, near, sizes, counts = arrays(others)
            for node, label, similar, size, count in zip(*arrays(guests)):
                left = np.flatnonzero((labels != label) & (np.abs(near - similar) <= 1 - threshold + 1e-9))
                left = left[may_be_similar(size, sizes[left], count, counts[left], threshold)]
                ones.append(np.minimum(nodes[left], node))
                twos.append(np.maximum(nodes[left], node))
        return pa.table({"node": np.concatenate(ones), "leader": np.concatenate(twos)})

    return (guests.select(columns).groupBy("bucket", "place").cogroup(others.select(columns).groupBy("bucket", "place"))
            .applyInArrow(meet, "node bigint, leader bigint").distinct())


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                         shingle_words: int = 5, bands: int = 24, rows_per_band: int = 5) -> DataFrame:
    """``<id_col>, class_id, class_size, kept, _key`` for each row of ``docs``.

    Rows joined by links of at least ``threshold`` form a class, named by its smallest id. Its
    longest text stays, then the smallest id. Texts with equal shingle multisets are one node of the
    search, so exact copies cost nothing; all texts without words are one class. With the default
    bands a pair at exactly 0.8 meets in some bucket with probability 0.9999.
    """
    rows = materialize(sign_documents(docs, id_col, text_col, shingle_words, bands, rows_per_band)
                      .withColumn("row", F.monotonically_increasing_id()))
    nodes = materialize(rows.groupBy("bag").agg(F.min(F.struct("row", "_key", "bands")).alias("first"))
                       .select("bag", F.col("first.row").alias("node"), "first._key", "first.bands"))
    members = shared_buckets(nodes)

    wanted = nodes.join(members.select("node").distinct(), "node").select("node", "_key")
    texts = materialize(docs.select(row_key(id_col, text_col).alias("_key"), text_of(text_col).alias("text"))
                       .join(wanted, "_key").dropDuplicates(["node"]).select("node", "text"))
    compared = members.select("node", F.col("node").alias("leader"), F.lit(1.0).alias("similarity")).limit(0)
    classes, near, waiting = members.select("node", F.col("node").alias("component")).limit(0), None, members

    def compare(pairs: DataFrame) -> None:
        nonlocal compared, classes
        found = materialize(verified(pairs, texts, shingle_words))
        compared = compared.unionByName(found)
        if not found.filter(F.col("similarity") >= threshold).isEmpty():
            classes = component_labels(compared.filter(F.col("similarity") >= threshold), "node", "leader")

    for leaders in (1, 16):
        led = with_leaders(waiting, leaders)
        pair = [F.least("node", "leader").alias("node"), F.greatest("node", "leader").alias("leader")]
        compare(led.filter("class <> leader_class").select(*pair).distinct().join(compared, ["node", "leader"], "left_anti"))
        if near is None:
            near = materialize(led.select(F.col("node").alias("member"), "bucket", *pair).join(compared, ["node", "leader"], "left")
                              .select(F.col("member").alias("node"), "bucket", F.coalesce("similarity", F.lit(1.0)).alias("near")))
        waiting = materialize(outside(led, classes))
    left = pairs_between_classes(near, classes, with_cells(texts, shingle_words), threshold)
    compare(left.join(compared, ["node", "leader"], "left_anti"))

    named = (rows.join(classes.join(nodes.select("node", "bag"), "node").select("bag", "component"), "bag", "left")
             .select("id", "_key", "chars", "row", F.coalesce(F.col("component").cast("string"), "bag").alias("class")))
    named = materialize(named)
    stays = F.min(F.struct((-F.col("chars")).alias("chars"), "id", "row"))
    groups = materialize(named.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"), stays.alias("stays")))
    return named.join(groups, "class").select(F.col("id").alias(id_col), "class_id", "class_size",
                                              (F.col("row") == F.col("stays.row")).alias("kept"), "_key")
