"""Framed binary record files of sparse labelled examples, decoded on executors.

A file is a sequence of frames: uint64 little-endian payload length ``L``, masked CRC-32C of
those 8 bytes, ``L`` payload bytes, masked CRC-32C of the payload. A payload is a serialized
``Example`` whose ``features`` map holds ``label`` (one int64), ``index`` (int64 list) and
``value`` (float list). A remainder shorter than a header or than its frame, or a bad length
checksum, ends the file.

Each file is one row (``path, modified_at, length, content``, as Spark's ``binaryFile`` source
returns), so Spark spreads files over tasks; ``mapInArrow`` decodes them with the helpers below.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

# CRC-32C (Castagnoli), reflected polynomial 0x82F63B78.
_POLY = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def _table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ _POLY if c & 1 else c >> 1
        table[n] = c
    return table


TABLE = _table()
_TABLE_LIST = TABLE.tolist()


def crc32c(data: bytes) -> int:
    """CRC-32C of ``data``."""
    crc = 0xFFFFFFFF
    table = _TABLE_LIST
    for b in data:
        crc = table[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def crc32c_many(chunks: list[bytes]) -> np.ndarray:
    """CRC-32C of many byte strings at once: one NumPy step per byte position, all strings in lock-step."""
    n = len(chunks)
    out = np.zeros(n, dtype=np.uint32)
    if n == 0:
        return out
    lengths = np.array([len(c) for c in chunks])
    order = np.argsort(-lengths, kind="stable")
    width = int(lengths.max())
    buf = np.zeros((n, max(width, 1)), dtype=np.uint8)
    for row, idx in enumerate(order):
        chunk = chunks[idx]
        if chunk:
            buf[row, :len(chunk)] = np.frombuffer(chunk, dtype=np.uint8)
    sorted_len = lengths[order]
    crc = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    active = n
    for p in range(width):
        while active > 0 and sorted_len[active - 1] <= p:
            active -= 1
        c = crc[:active]
        crc[:active] = TABLE[(c ^ buf[:active, p]) & 0xFF] ^ (c >> 8)
    out[order] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def mask(crc: int) -> int:
    """The masked form stored in frames: rotate right by 15 bits and add a constant."""
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    """Yield ``(field_number, wire_type, value)`` of a protobuf message; value is int or bytes."""
    pos, end = 0, len(buf)
    while pos < end:
        key, pos = _varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _varint(buf, pos)
        elif wire == 1:
            value, pos = buf[pos:pos + 8], pos + 8
        elif wire == 2:
            size, pos = _varint(buf, pos)
            value, pos = buf[pos:pos + size], pos + size
        elif wire == 5:
            value, pos = buf[pos:pos + 4], pos + 4
        else:
            raise ValueError(f"unsupported wire type {wire}")
        if pos > end:
            raise ValueError("truncated message")
        yield field, wire, value


def _signed(v: int) -> int:
    if v >= 1 << 64:
        raise ValueError("integer of more than 64 bits")
    return v - (1 << 64) if v >= 1 << 63 else v


def _int64_list(buf: bytes) -> list[int]:
    out: list[int] = []
    for field, wire, value in _fields(buf):
        if field != 1:
            continue
        if wire == 0:
            out.append(_signed(value))
        elif wire == 2:
            pos = 0
            while pos < len(value):
                v, pos = _varint(value, pos)
                out.append(_signed(v))
    return out


def _float_list(buf: bytes) -> list[float]:
    out: list[float] = []
    for field, wire, value in _fields(buf):
        if field != 1:
            continue
        if wire == 5:
            out.append(struct.unpack("<f", value)[0])
        elif wire == 2:
            out.extend(np.frombuffer(value, dtype="<f4").tolist())
    return out


def _messages(buf: bytes, number: int) -> Iterator[bytes]:
    """The nested messages or strings in field ``number``; ValueError when the field is something else."""
    for field, wire, value in _fields(buf):
        if field == number:
            if wire != 2:
                raise ValueError(f"field {number} has wire type {wire}, not 2")
            yield value


def parse_example(payload: bytes) -> dict[str, tuple[str, list]]:
    """Features of a serialized Example as ``name -> (kind, values)``; kind is int64, float or bytes.

    Raises ValueError or IndexError for bytes that are not an Example.
    """
    features: dict[str, tuple[str, list]] = {}
    for feats in _messages(payload, 1):
        for entry in _messages(feats, 1):
            name = b"".join([*_messages(entry, 1)][-1:]).decode("utf-8", "replace")
            feature = b"".join([*_messages(entry, 2)][-1:])
            kind, values = "none", []
            for field, wire, value in _fields(feature):
                if field in (1, 2, 3) and wire != 2:
                    raise ValueError("a value list must be a message")
                if field == 1:
                    kind, values = "bytes", []
                elif field == 2:
                    kind, values = "float", _float_list(value)
                elif field == 3:
                    kind, values = "int64", _int64_list(value)
            features[name] = (kind, values)
    return features


def frames(content: bytes) -> tuple[list[bytes], list[int], bool]:
    """Split a file into complete frames: ``(payloads, stored payload checksums, cut)``.

    Stops at a remainder too short for a header or for its frame, or at a bad length checksum;
    ``cut`` tells whether bytes remain after the last complete frame.
    """
    payloads, checks = [], []
    pos, end = 0, len(content)
    while end - pos >= 12:
        header = content[pos:pos + 8]
        (length,) = struct.unpack("<Q", header)
        (length_check,) = struct.unpack("<I", content[pos + 8:pos + 12])
        if mask(crc32c(header)) != length_check or end - pos < 16 + length:
            break
        payloads.append(content[pos + 12:pos + 12 + length])
        (check,) = struct.unpack("<I", content[pos + 12 + length:pos + 16 + length])
        checks.append(check)
        pos += 16 + length
    return payloads, checks, pos < end


DECODED_SCHEMA = ("path string, rec_no bigint, status string, label bigint, index array<bigint>, "
                  "value array<float>, cut boolean")


def decode_file(path: str, content: bytes) -> dict[str, list]:
    """Decode one file: a row per complete frame (status ``valid``, ``bad_checksum`` or
    ``no_label``) and a final ``eof`` row carrying the frame count and the ``cut`` flag."""
    payloads, checks, cut = frames(content)
    sums = crc32c_many(payloads)
    rows = {"path": [], "rec_no": [], "status": [], "label": [], "index": [], "value": [], "cut": []}

    def add(rec_no, status, label=None, index=None, value=None, is_cut=None):
        rows["path"].append(path)
        rows["rec_no"].append(rec_no)
        rows["status"].append(status)
        rows["label"].append(label)
        rows["index"].append(index)
        rows["value"].append(value)
        rows["cut"].append(is_cut)

    for rec_no, (payload, check, crc) in enumerate(zip(payloads, checks, sums.tolist())):
        if mask(crc) != check:
            add(rec_no, "bad_checksum")
            continue
        try:
            feats = parse_example(payload)
        except (ValueError, IndexError):
            add(rec_no, "no_label")
            continue
        kind, labels = feats.get("label", ("none", []))
        if kind != "int64" or len(labels) != 1:
            add(rec_no, "no_label")
            continue
        ikind, index = feats.get("index", ("none", []))
        vkind, value = feats.get("value", ("none", []))
        add(rec_no, "valid", labels[0], index if ikind == "int64" else [], value if vkind == "float" else [])
    add(len(payloads), "eof", is_cut=cut)
    return rows


def _decode_batches(batches):
    schema = pa.schema([("path", pa.string()), ("rec_no", pa.int64()), ("status", pa.string()),
                        ("label", pa.int64()), ("index", pa.list_(pa.int64())), ("value", pa.list_(pa.float32())),
                        ("cut", pa.bool_())])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py() or b""
            yield pa.RecordBatch.from_pydict(decode_file(path, content), schema=schema)


def decode_records(files: DataFrame) -> DataFrame:
    """Decode ``(path, content)`` file rows into frame rows (see ``decode_file``) plus ``file_no``.

    ``file_no`` is the two digits after ``tfrecords`` in the path.
    """
    ship_package(files.sparkSession)
    decoded = files.select("path", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)
    return decoded.withColumn("file_no", F.regexp_extract("path", r"tfrecords(\d\d)", 1).try_cast("int"))


def valid_frames(decoded: DataFrame) -> DataFrame:
    """The example table: ``(path, file_no, rec_no, label, index, value)`` of the valid frames."""
    return decoded.where(F.col("status") == "valid").select("path", "file_no", "rec_no", "label", "index", "value")


def frame_rejects(decoded: DataFrame) -> DataFrame:
    """Quarantine rows ``(path, rec_no, reason)``: bad frames and cut-off tails."""
    bad = decoded.where(F.col("status").isin("bad_checksum", "no_label")).select(
        "path", "rec_no", F.col("status").alias("reason"))
    tails = decoded.where((F.col("status") == "eof") & F.col("cut")).select(
        "path", "rec_no", F.lit("cut").alias("reason"))
    return bad.unionByName(tails)


def file_report(decoded: DataFrame) -> DataFrame:
    """Per file: frame counts by outcome and whether the file was cut short."""
    status = F.col("status")
    valid = status == "valid"
    return decoded.groupBy("path", "file_no").agg(
        F.count_if(status != "eof").alias("n_frames"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(status == "bad_checksum").alias("n_bad_checksum"),
        F.count_if(status == "no_label").alias("n_no_label"),
        F.count_if(valid & ~F.col("label").isin(1, -1)).alias("n_bad_label"),
        F.count_if(valid & (F.size("index") != F.size("value"))).alias("n_length_mismatch"),
        F.coalesce(F.max(F.when(status == "eof", F.col("cut"))), F.lit(False)).alias("cut"))


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode record files from storage (any file system Spark reads) into the example table."""
    files = spark.read.format("binaryFile").load(path)
    return valid_frames(decode_records(files))
