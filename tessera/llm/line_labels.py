"""Quality rules and a line labeller: a linear-chain conditional random field over a document's lines.

The field labels every line as content or as one of two kinds of boilerplate. Its weights score what a line looks
like, whether it recurs in all kinds of places, and which label follows which; Viterbi decoding finds the
best labelling of the whole document. A document stays when its content lines hold enough of its words and
it passes the base rules.

Licence notes, menus and the like stand behind ever different lines, whereas a line of a copied text always
follows the same one. That tells boilerplate inside good documents from copies of their content.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE, text_of
from tessera.llm.shapes import FEATURES, text_shape
from tessera.session import materialize, ship_package

#: Labels of a line. The last two are boilerplate: lines of poor documents, and lines that recur in all kinds of places.
CONTENT, POOR, RECURRING = LABELS = range(3)


@dataclass
class LineField:
    """``emit``: weights of the features, and a constant, for each label; ``move``: label by next label."""

    emit: np.ndarray
    move: np.ndarray

    def emissions(self, lines: np.ndarray) -> np.ndarray:
        return lines @ self.emit[:-1] + self.emit[-1]

    def decode(self, lines: np.ndarray) -> list[int]:
        """The most probable labels of a document's lines (Viterbi); ties go to the first label."""
        into = self.move.T.tolist()
        best, came = [0.0] * len(into), []
        for i, emitted in enumerate(self.emissions(lines).tolist()):
            if i:
                reached = [[score + move for score, move in zip(best, moves)] for moves in into]
                best = [max(scores) for scores in reached]
                came.append([scores.index(top) for scores, top in zip(reached, best)])
            best = [score + weight for score, weight in zip(best, emitted)]
        labels = [best.index(max(best))]
        for before in reversed(came):
            labels.append(before[labels[-1]])
        return labels[::-1]


def split_lines(text: str) -> list[str]:
    """The lines of ``text`` that hold a word."""
    return [line for line in text.split("\n") if line.strip(WHITE_SPACE)]


def line_name(line: str) -> int:
    """A 64-bit hash that names a line, whatever white space surrounds it."""
    named = hashlib.blake2b(line.strip(WHITE_SPACE).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(named.digest(), "little", signed=True)


def line_features(lines: list[str], recurring: Collection[int] = ()) -> np.ndarray:
    """A row per line: its shape, whether an earlier line is equal, and whether it is among the ``recurring`` ones."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        rows.append([*text_shape(line), float(line in seen), float(bool(recurring) and line_name(line) in recurring)])
        seen.add(line)
    return np.array(rows, dtype=float).reshape(-1, len(FEATURES) + 2)


def recurring_lines(docs: DataFrame, text_col: str = "text", one_in: int = 20_000, at_least: int = 5) -> frozenset[int]:
    """Names of the lines that stand behind many different lines: one in ``one_in`` of all lines, and ``at_least`` some.

    All lines of all documents are counted. As every line stands behind one other, at most ``one_in`` can qualify.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [[0, *map(line_name, split_lines(text.as_py()))] for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([x for doc in names for x in doc[1:]], pa.int64()),
                                              pa.array([x for doc in names for x in doc[:-1]], pa.int64())], names=["line", "before"])

    found = docs.select(text_of(text_col).alias("text")).mapInArrow(pairs, "line bigint, before bigint")
    places = materialize(found.groupBy("line", "before").agg(F.count("*").alias("n")).groupBy("line")
                         .agg(F.count("*").alias("places"), F.sum("n").alias("n")), "line-places")
    total = places.agg(F.sum("n")).first()[0] or 0
    return frozenset(r.line for r in places.where((F.col("places") >= at_least) & (F.col("places") * one_in >= total)).select("line").collect())


def fit_field(documents: list[np.ndarray], labels: list[np.ndarray], steps: int = 200, rate: float = 0.1,
              ridge: float = 1e-3) -> LineField:
    """Maximise the likelihood of the labels, with expectations from the forward-backward recursion.

    Documents are handled side by side, longest first, one line position at a time.
    """
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    documents, labels = [documents[i] for i in order if len(documents[i])], [labels[i] for i in order if len(documents[i])]
    n_features = documents[0].shape[1] if documents else len(FEATURES) + 2
    field = LineField(np.zeros((n_features + 1, len(LABELS))), np.zeros((len(LABELS), len(LABELS))))
    if not documents:
        return field
    sizes = np.array([len(d) for d in documents])
    alive = [int((sizes > t).sum()) for t in range(sizes[0])]
    x = [np.array([d[t] for d in documents[:k]]) for t, k in enumerate(alive)]
    y = [np.array([v[t] for v in labels[:k]]) for t, k in enumerate(alive)]
    total = sizes.sum()
    moved = np.zeros_like(field.move)
    for t in range(1, len(alive)):
        np.add.at(moved, (y[t - 1][:alive[t]], y[t]), 1)
    first, second = ([np.zeros_like(field.emit), np.zeros_like(field.move)] for _ in range(2))
    for step in range(1, steps + 1):
        emitted = [field.emissions(rows) for rows in x]
        ahead = [emitted[0]]
        for t in range(1, len(alive)):
            ahead.append(np.logaddexp.reduce(ahead[t - 1][:alive[t], :, None] + field.move, axis=1) + emitted[t])
        behind = [np.zeros((k, len(LABELS))) for k in alive]
        for t in range(len(alive) - 1, 0, -1):
            behind[t - 1][:alive[t]] = np.logaddexp.reduce(field.move + (emitted[t] + behind[t])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead[0] + behind[0], axis=1)
        emit_slope, move_slope = -ridge * field.emit, moved / total - ridge * field.move
        for t, k in enumerate(alive):
            wrong = (np.eye(len(LABELS))[y[t]] - np.exp(ahead[t] + behind[t] - whole[:k, None])) / total
            emit_slope[:-1] += x[t].T @ wrong
            emit_slope[-1] += wrong.sum(axis=0)
            if t:
                both = ahead[t - 1][:k, :, None] + field.move + (emitted[t] + behind[t])[:, None, :] - whole[:k, None, None]
                move_slope -= np.exp(both).sum(axis=0) / total
        for i, (name, slope) in enumerate((("emit", emit_slope), ("move", move_slope))):  # Adam
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            change = rate * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
            setattr(field, name, getattr(field, name) + change)
    return field


def repeated_window_words(words: list, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words which occurs at least twice."""
    if len(words) <= width:
        return 0
    names: dict = defaultdict(count().__next__)
    ids = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    windows, base = ids[:len(ids) - width + 1], len(names)
    for k in range(1, width):
        if k > 1:
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * base + ids[k:len(ids) - width + 1 + k]
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = times[place] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(width):
        covered[k:len(ids) - width + 1 + k] |= repeated
    return int(covered.sum())


def judge(text: str, field: LineField, recurring: Collection[int], min_words: int, max_repeated: float, min_content: float) -> tuple:
    """The output columns of one text."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at the six ASCII characters only
    n = len(words)
    lines = split_lines(text)
    repeated = repeated_window_words(words)
    failed = n < min_words or repeated > max_repeated * n
    lengths = [len(line.encode("utf-8", "surrogatepass").split()) for line in lines]
    labels = field.decode(line_features(lines, recurring)) if lines else []
    content = sum(size for size, label in zip(lengths, labels) if label == CONTENT)
    share = content / n if n else 0.0
    return (n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)),
            repeated, failed, not failed and share >= min_content, share)


def train_field(docs: DataFrame, labels: DataFrame, train: Column | None, id_col: str, text_col: str, label_col: str,
                sample: int, recurring: Collection[int]) -> LineField:
    """Fit the field on whole labelled documents, whose lines are recurring, poor as their document is, or content.

    At most ``sample`` documents of each label reach the driver, those with the smallest hash of
    their id, and of these only the features of their lines.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).alias("_good"))
    if train is not None:
        known = known.filter(train)
    chosen = known.filter("_good = 0").orderBy(F.xxhash64(id_col)).limit(sample).unionByName(
        known.filter("_good = 1").orderBy(F.xxhash64(id_col)).limit(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_features(split_lines(text.as_py()), recurring).ravel().tolist() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["good", "lines"])

    rows = (docs.join(F.broadcast(chosen), id_col).select(F.col("_good").cast("int").alias("good"), text_of(text_col).alias("text"))
            .mapInArrow(features, "good int, lines array<double>").toPandas())
    lines = [np.array(x, dtype=float).reshape(-1, len(FEATURES) + 2) for x in rows["lines"]]
    return fit_field(lines, [np.where(x[:, -1] > 0, RECURRING, CONTENT if good else POOR) for x, good in zip(lines, rows["good"])])


def label_lines(docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", min_words: int = 50, max_repeated: float = 0.5, min_content: float = 0.5,
                sample: int = 400) -> DataFrame:
    """One row per row of ``docs``: counts, ``base_failed``, ``kept`` and the share of words in content lines.

    Null and empty texts have no words and fail. Without labels every line counts as content, so
    the base rules alone decide.
    """
    ship_package(docs.sparkSession)
    recurring = recurring_lines(docs, text_col)
    field = train_field(docs, labels, train, id_col, text_col, label_col, sample, recurring)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
    types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(text.as_py(), field, recurring, min_words, max_repeated, min_content) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]], names=["id", *names])

    schema = (f"id {dict(docs.dtypes)[id_col]}, " + ", ".join(f"{name} bigint" for name in names[:5])
              + ", base_failed boolean, kept boolean, content_share double")
    return (docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).mapInArrow(run, schema)
            .withColumnRenamed("id", id_col))
