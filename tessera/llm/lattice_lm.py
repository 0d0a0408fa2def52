"""Language-model scores from a lattice of subwords.

Each word can be cut into the pieces of an existing subword vocabulary in many ways. The pieces'
probabilities are learned from the corpus, and a word's probability is the sum over all its
segmentations, found by a forward recursion in log space. A document's score adds up its words and
its end.

Counts cover every word of the corpus and are never held in one place. Documents are dealt into
blocks; each block asks once for each of its distinct words, the word's counts from all blocks meet
in one place, and the answer goes back to the blocks that asked. That moves a fraction of the
document-word pairs.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.llm.packing import TokenIds
from tessera.session import checkpoint, ship_package

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def tokens(text: str) -> list[bytes]:
    """The words of a text with A-Z lower-cased, as bytes; bytes split at the six ASCII white spaces only."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary (JSON), by id. A piece that starts a word starts with a space."""
    with open(path, encoding="utf-8") as handle:
        vocabulary = json.load(handle)["model"]["vocab"]
    # Printable Latin-1 characters stand for their own byte, 256, 257, ... for the other bytes in order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return [bytes(byte_of[c] for c in piece) for piece, _ in sorted(vocabulary.items(), key=lambda item: item[1])]


class Lattice:
    """Log probabilities of pieces, and of words over all their segmentations."""

    _BASE = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, pieces: list[bytes], counts: np.ndarray):
        usable = [i for i, piece in enumerate(pieces) if b" " not in piece[1:]]
        scores = np.log((counts[usable] + 1.0) / (counts.sum() + len(pieces)))
        keys = np.zeros(len(usable), np.uint64)
        for place, i in enumerate(usable):
            key = 0
            for byte in pieces[i]:
                key = (key * int(self._BASE) + byte + 1) % 2 ** 64
            keys[place] = key
        order = np.argsort(keys)
        self._keys, self._scores = keys[order], scores[order]
        self._longest = max(len(pieces[i]) for i in usable)

    def _piece(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._scores[at], -np.inf)

    def words(self, words: list[bytes]) -> np.ndarray:
        """The natural log of each word's marginal probability.

        Words of equal length go through the recursion side by side: ``ahead[k]`` is the log
        probability of the first ``k`` bytes over all ways to cut them into pieces. Every byte is a
        piece, so every word has a segmentation.
        """
        out = np.zeros(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            letters = np.frombuffer(b"".join([b" " + words[i] for i in rows.tolist()]), np.uint8).reshape(len(rows), n + 1)
            letters = np.ascontiguousarray(letters.T).astype(np.uint64) + np.uint64(1)
            ahead = {0: np.zeros(len(rows))}
            for start in range(n + 1):
                reached, key = ahead.pop(start), np.zeros(len(rows), np.uint64)
                for end in range(start + 1, min(n + 1, start + self._longest) + 1):
                    key = key * self._BASE + letters[end - 1]
                    through = reached + self._piece(key)
                    ahead[end] = np.logaddexp(ahead[end], through) if end in ahead else through
            out[rows] = ahead[n + 1]
        return out


def learn_pieces(docs: DataFrame, vocabulary: str, n_pieces: int) -> tuple[np.ndarray, int, int]:
    """How often the tokenizer uses each piece in the training rows of ``docs`` (text, train), the words, the documents.

    Every partition adds up its own texts and returns one number per piece it uses, so the driver
    receives at most the vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(vocabulary).encode
        counts = np.zeros(n_pieces + 2)
        for batch in batches:
            for text in batch.column(0):
                words = tokens(text.as_py())
                ids = np.frombuffer(encode(" " + b" ".join(words).decode("utf-8", "replace")), "<u4")
                counts[:n_pieces] += np.bincount(ids, minlength=n_pieces)
                counts[n_pieces:] += (len(words), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["piece", "n"])

    rows = (docs.filter("train").select("text").mapInArrow(count, "piece int, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(n_pieces + 2)
    counts[rows["piece"]] = rows["n"]
    return counts[:n_pieces], int(counts[n_pieces]), int(counts[n_pieces + 1])


def score_documents(docs: DataFrame, held_out: Column | None = None, vocabulary: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text", novelty: float = 0.05, block_bytes: int = 16_000_000) -> DataFrame:
    """Word counts and log10 probabilities for each row of ``docs``.

    A word's probability is ``1 - novelty`` times its share of the training words plus ``novelty``
    times its probability in the lattice, which knows every word that can be written.

    Rows for which ``held_out`` is true are scored but not learned from. ``vocabulary`` is the path
    of a byte-level vocabulary (JSON), by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names. Returns ``<id_col>, held_out, n_tokens, n_known, train_tokens,
    base_score, score``. The end of a document counts as a token; a null or empty text is its end
    only. ``base_score`` is a word model with add-one smoothing.
    """
    ship_package(docs.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = read_pieces(path)
    id_type = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"),
                       (~F.coalesce(F.lit(False) if held_out is None else held_out, F.lit(False))).alias("train"))
    learned, train_words, ends = learn_pieces(rows, path, len(pieces))
    lattice = Lattice(pieces, learned)
    train_tokens = train_words + ends
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        trained, seen = Counter(), set()
        for text, train in zip(table.column("text"), table.column("train").to_pylist()):
            if train:
                trained.update(tokens(text.as_py()))
            else:
                seen.update(tokens(text.as_py()))
        words = [*trained, *(seen - trained.keys())]
        counts = np.zeros(len(words), np.int64)
        counts[:len(trained)] = list(trained.values())
        return pa.table({"block": pa.array([table.column("block")[0].as_py()] * len(words), pa.int32()),
                         "word": pa.array(words, pa.binary()), "n": counts})

    same = Window.partitionBy("word")
    asked = (dealt.groupBy("block").applyInArrow(ask, "block int, word binary, n bigint")
             .select("block", "word", F.sum("n").over(same).alias("n"), F.row_number().over(same.orderBy("block")).alias("nth")))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros(1)
        for batch in batches:  # rows of one word follow each other and are counted from 1
            first = batch.column(3).to_numpy() == 1
            words = batch.column(1).filter(pa.array(first)).to_pylist()
            known = batch.column(2).to_numpy()[first] / max(train_tokens, 1)
            found = np.log((1 - novelty) * known + novelty * np.exp(spelled := lattice.words(words)) + 1e-300)
            found = np.where(known > 0, found, spelled + log(novelty))
            scores = np.concatenate([last, found])[np.cumsum(first)]
            last = scores[-1:] if len(scores) else last
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float32())], names=[*batch.schema.names, "score"])

    answered = asked.mapInArrow(answer, "block int, word binary, n bigint, nth int, score float")

    def add_up(table: pa.Table, words: pa.Table) -> pa.Table:
        n, nth = words.column("n").to_numpy(), words.column("nth").to_numpy()
        place = {word: i for i, word in enumerate(words.column("word").to_pylist())}
        base, scores = np.log10(n + 1.0), words.column("score").to_numpy()
        out = []
        for text in table.column("text"):
            found = tokens(text.as_py())
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            out.append((len(found), int((n[at] > 0).sum()), float(base[at].sum()), float(scores[at].sum(dtype=np.float64))))
        columns = [[row[i] for row in out] for i in range(4)]
        first = (nth == 1) & (n > 0)
        return pa.table({
            "id": table.column("id"), "train": table.column("train"), "n_words": pa.array(columns[0], pa.int64()),
            "n_known": pa.array(columns[1], pa.int64()), "base": pa.array(columns[2], pa.float64()),
            "score": pa.array(columns[3], pa.float64()),
            # The block's own part of the corpus's distinct words, on its first row.
            "new_words": pa.array([int(first.sum())] + [0] * (len(out) - 1), pa.int64())})

    scored = checkpoint(dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        add_up, f"id {id_type}, train boolean, n_words bigint, n_known bigint, base double, score double, new_words bigint"))
    distinct = (scored.agg(F.sum("new_words")).first()[0] or 0) + (ends > 0)
    end_score = log(max((1 - novelty) * ends, 1) / max(train_tokens, 1))
    n_tokens = F.col("n_words") + 1
    return scored.select(
        F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"), F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + log10(ends + 1) - n_tokens * log10(train_tokens + distinct + 1)).alias("base_score"),
        ((F.col("score") + end_score) / log(10)).alias("score"))
