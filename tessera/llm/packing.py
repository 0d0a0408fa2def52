"""Packing documents into sequences by first-fit decreasing over a tournament tree.

Each document is encoded and cut into full sequences and one remainder. All pieces are dealt at
random into groups of bounded size, and each group is packed on its own: pieces go, longest
first, into the leftmost sequence with room. A tournament tree over the room left in each
sequence finds it in logarithmic time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.session import checkpoint, ship_package

_PIECES = "id {id}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
#: White space beside a space. Elsewhere the split pattern starts a token at every space, so words can be encoded alone.
_WIDE_SPACE = re.compile(r" \s|[^\S ] ")


class TokenIds(dict):
    """Token ids of texts as little-endian 32-bit bytes; remembers the ids of words seen lately."""

    def __init__(self, path: str, keep: int = 400_000):
        import json

        import tiktoken

        super().__init__()
        with open(path, encoding="utf-8") as handle:
            settings = json.load(handle)
        vocabulary = settings["model"]["vocab"]
        #: Ids of tokens that stand for a whole string wherever it occurs, such as the end of a text.
        self._added = {token["content"]: np.array([token["id"]], dtype="<u4").tobytes() for token in settings["added_tokens"]}
        self._added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")") if self._added else None
        # Byte-level vocabularies write each byte as one printable character: the printable
        # Latin-1 ones stand for themselves, the others for 256, 257, ... in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary.items()
                 if token not in self._added}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self._split = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._keep = keep

    def _ids(self, text: str) -> bytes:
        return np.array(self._split.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) < 64:
            if len(self) >= self._keep:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            parts = self._added_pattern.split(text)
            return b"".join(self._added[part] if i % 2 else self._plain(part) for i, part in enumerate(parts) if part)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; ties keep their order.

    ``room`` is a tournament tree: leaves are bins, and each inner node holds the larger room of
    its two children. A piece walks from the root to the leftmost leaf that has room for it.
    """
    n = len(lengths)
    leaves = 1 << max(n - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 1024, group_pieces: int = 20_000, end_id: int = 0, seed: int = 29) -> DataFrame:
    """One row per piece of a document, with its place in the packed sequences.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (JSON); the default is
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Each document is its ids and
    then ``end_id``; null is the empty text, which is one ``end_id``. Returns ``<id_col>, start,
    length, ids_crc32, doc_tokens, sequence_id, offset``. Repeated rows are packed separately. Only
    lengths are shuffled, never ids.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ship_package(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_col]
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(path).encode
        for batch in batches:
            row, start, size, crc, total = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                for a in range(0, n, length):
                    b = min(a + length, n)
                    row.append(i)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
                    total.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *[pa.array(x, pa.int64()) for x in (start, size, crc, total)]],
                names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    pieces = checkpoint(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
                        .mapInArrow(cut, _PIECES.format(id=id_type)))
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), length)
        sequence = table.column("_group").to_numpy().astype(np.int64) * (1 << 32) + bins
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("id", "start", "ids_crc32", F.lit(seed)), F.lit(groups)))
    packed = dealt.groupBy("_group").applyInArrow(pack, _PIECES.format(id=id_type) + ", sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_col)
