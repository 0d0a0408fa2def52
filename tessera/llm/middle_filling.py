"""Fill-in-the-middle training texts: a document's middle moves to its end, behind markers.

Where to cut is drawn in code points, so the cuts must be found in the encoded text. The text is cut into
chunks whose ends depend on their content alone, so passages that many documents share give the same
chunks. A bounded cache maps a chunk's content to a summary of its characters; adding up the counts of a
document's chunks leads to the chunk of a cut, and the chunk's summary to the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.session import ship_package

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(data: bytes, bits: int = 9, least: int = 64, most: int = 8192) -> list[int]:
    """Ends of the chunks of ``data``: where the hash of the last eight bytes has ``bits`` zeros on top.

    A chunk is ``least`` to ``most`` bytes long (the last may be shorter) and never ends inside a
    character, which may make it up to three bytes longer.
    """
    if len(data) <= least:
        return [len(data)] if data else []
    letters = np.frombuffer(data, np.uint8)
    last_eight = np.lib.stride_tricks.as_strided(letters[:8].view("<u8"), (len(data) - 7,), (1,))
    ends = np.flatnonzero((last_eight * _FACTOR) >> np.uint64(64 - bits) == 0) + 8
    found, start = [], 0
    while start < len(data):
        i = int(np.searchsorted(ends, start + least))
        end = min(int(ends[i]) if i < len(ends) else len(data), start + most, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        found.append(end)
        start = end
    return found


class ChunkSummaries(dict):
    """``chunk: (characters, byte offset of every 64th character)`` of the chunks seen lately.

    The offsets are None where every character is one byte. Looking a chunk up compares its content.
    """

    STEP = 64

    def __init__(self, keep: int = 40_000):
        super().__init__()
        self._keep = keep

    def __missing__(self, chunk: bytes) -> tuple[int, np.ndarray | None]:
        if len(self) >= self._keep:
            self.clear()
        if chunk.isascii():
            summary = len(chunk), None
        else:
            starts = np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)
            summary = len(starts), starts[::self.STEP].astype(np.int32)
        self[chunk] = summary
        return summary


class Characters:
    """The number of characters of a text and the byte at which any of them starts."""

    def __init__(self, data: bytes, summaries: ChunkSummaries):
        self._data, self._summaries = data, summaries
        self._ends = chunk_ends(data)
        self._starts = [0, *self._ends[:-1]]
        counts = [summaries[data[a:b]][0] for a, b in zip(self._starts, self._ends)]
        self._before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.count = int(self._before[-1])

    def byte_of(self, character: int) -> int:
        if character >= self.count:
            return len(self._data)
        i = int(np.searchsorted(self._before, character, side="right")) - 1
        start, within = self._starts[i], character - int(self._before[i])
        offsets = self._summaries[self._data[start:self._ends[i]]][1]
        if offsets is None:
            return start + within
        at = start + int(offsets[within // ChunkSummaries.STEP])
        rest = self._data[at:at + 4 * ChunkSummaries.STEP].decode("utf-8", "ignore")
        return at + len(rest[:within % ChunkSummaries.STEP].encode())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = "1", share: int = 90,
                   suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the text's code points. Of 100 documents about ``share`` are rearranged, and of those
    ``suffix_first`` in 100 start with the suffix (form ``spm``), the others with the prefix (``psm``).
    The cuts and the form depend on ``seed`` and the id only; a null id counts as empty. The rest keeps its
    text (``plain``, with null counts of characters), as do empty texts and those that hold a marker. A
    null text is empty. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    id_type = dict(docs.dtypes)[id_col]
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = ChunkSummaries()
        for batch in batches:
            out = []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                characters = Characters(data, summaries)
                n = characters.count
                digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
                one, two, three, four = np.frombuffer(digest[:16], ">u4").tolist()
                if not data or three % 100 >= share or any(m in data for m in (prefix_mark, suffix_mark, middle_mark)):
                    out.append((n, "plain", None, None, data))
                    continue
                first, last = sorted((one % (n + 1), two % (n + 1)))
                a, b = characters.byte_of(first), characters.byte_of(last)
                parts = [prefix_mark, data[:a], suffix_mark, data[b:], middle_mark, data[a:b]]
                form = "psm"
                if four % 100 < suffix_first:
                    form, parts[:4] = "spm", parts[2:4] + parts[:2]
                out.append((n, form, first, last - first, b"".join(parts)))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays[:4], arrays[4].cast(pa.string())],
                                             names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key"),
                       text_of(text_col).alias("text"))
    return rows.mapInArrow(
        rearrange, f"id {id_type}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    ).withColumnRenamed("id", id_col)


def restored_text(form: Column, output: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    prefix_mark, suffix_mark, middle_mark = markers
    ends = F.substring_index(output, middle_mark, 1)
    middle = F.substring_index(output, middle_mark, -1)

    def after(text: Column, mark: str) -> Column:
        return F.substring_index(text, mark, -1)

    def between(text: Column, first: str, second: str) -> Column:
        return after(F.substring_index(text, second, 1), first)

    return (F.when(form == "psm", F.concat(between(ends, prefix_mark, suffix_mark), middle, after(ends, suffix_mark)))
            .when(form == "spm", F.concat(after(ends, prefix_mark), middle, between(ends, suffix_mark, prefix_mark)))
            .otherwise(output))
