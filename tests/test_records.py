"""Record files: the frame format, checksums, defects, the decoder on Spark and the validation report."""

from __future__ import annotations

import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.plans import records
from tessera.sources.records import crc32c, crc32c_many, decode_file, decode_records, file_report, mask, parse_example, valid_frames
from tests.conftest import spark_rows

# A record assembled by hand from the public format: label=-1, index=[1, 2], value=[2.0, 1.0].
WORKED = bytes.fromhex(
    "4300000000000000" "b18525a0"
    "0a410a0f0a05696e64657812061a040a0201020a170a056c6162656c120e1a0c0a0affffffffffffffffff010a15"
    "0a0576616c7565120c120a0a08000000400000803f"
    "36c12424")


def varint(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        out.append(b | (0x80 if v else 0))
        if not v:
            return bytes(out)


def field(num: int, payload: bytes) -> bytes:
    return varint(num << 3 | 2) + varint(len(payload)) + payload


def example(label=None, index=(), value=()) -> bytes:
    """Serialise a made-up Example with the three features."""
    entries = b""
    if label is not None:
        entries += field(1, field(1, b"label") + field(2, field(3, field(1, b"".join(varint(x) for x in label)))))
    entries += field(1, field(1, b"index") + field(2, field(3, field(1, b"".join(varint(x) for x in index)))))
    entries += field(1, field(1, b"value") + field(2, field(2, field(1, struct.pack(f"<{len(value)}f", *value)))))
    return field(1, entries)


def frame(payload: bytes, corrupt: bool = False) -> bytes:
    header = struct.pack("<Q", len(payload))
    check = mask(crc32c(payload)) ^ (1 if corrupt else 0)
    return header + struct.pack("<I", mask(crc32c(header))) + payload + struct.pack("<I", check)


def test_checksums():
    assert crc32c(b"123456789") == 0xE3069283
    data = [b"123456789", b"", b"a" * 300, bytes(range(256))]
    assert crc32c_many(data).tolist() == [crc32c(d) for d in data]


def test_worked_record():
    rows = decode_file("/x/tfrecords07/a", WORKED)
    assert rows["status"] == ["valid", "eof"]
    assert rows["label"][0] == -1 and rows["index"][0] == [1, 2] and rows["value"][0] == [2.0, 1.0]
    assert rows["cut"][1] is False


def test_defects():
    good = frame(example([1], [3, 4], [1.0, 0.5]))
    content = (good + frame(example([-1], [5], [2.0]), corrupt=True) + frame(example(None, [6], [1.0]))
               + frame(example([0], [7, 8], [1.0])) + good[:10])
    rows = decode_file("/x/tfrecords03/b", content)
    assert rows["status"] == ["valid", "bad_checksum", "no_label", "valid", "eof"]
    assert rows["rec_no"] == [0, 1, 2, 3, 4] and rows["cut"][-1] is True
    assert decode_file("/x/tfrecords03/c", b"")["status"] == ["eof"]
    bad_length = bytearray(good)
    bad_length[8] ^= 0xFF
    rows = decode_file("/x/tfrecords03/d", good + bytes(bad_length))
    assert rows["status"] == ["valid", "eof"] and rows["cut"][-1] is True
    negative = decode_file("/x/tfrecords03/e", frame(example([-1], [-5, 2 ** 40], [])))
    assert negative["index"][0] == [-5, 2 ** 40] and negative["value"][0] == []


def test_decoder_on_spark(spark, tmp_out):
    files = [("/mnt/t/tfrecords01/chunk-0", frame(example([1], [1, 2], [1.0, 2.0])) * 3),
             ("/mnt/t/tfrecords02/chunk-0", b""),
             ("/mnt/t/tfrecords03/chunk-0", frame(example([1], [9], [1.0]), corrupt=True) + b"\x01\x02")]
    df = spark.createDataFrame(files, "path string, content binary")
    decoded = decode_records(df)
    assert valid_frames(decoded).count() == 3
    report = {r.path: r for r in file_report(decoded).collect()}
    assert report["/mnt/t/tfrecords02/chunk-0"].n_frames == 0 and not report["/mnt/t/tfrecords02/chunk-0"].cut
    third = report["/mnt/t/tfrecords03/chunk-0"]
    assert (third.file_no, third.n_frames, third.n_bad_checksum, third.cut) == (3, 1, 1, True)


def test_table_decoding_agrees_with_plain_decoder(spark, folder, tmp_out):
    got = spark_rows(records.record_file_ingest(spark, folder, out_dir=tmp_out))
    want = []
    for r in spark.read.parquet(os.path.join(folder, "record_files.parquet")).collect():
        rows = decode_file(r.path, bytes(r.content))
        file_no = int(r.path.split("tfrecords")[1][:2])
        for i, status in enumerate(rows["status"]):
            if status == "valid":
                want.append((r.path, file_no, rows["rec_no"][i], rows["label"][i], rows["index"][i],
                             [float(struct.unpack("<f", struct.pack("<f", v))[0]) for v in rows["value"][i]]))
    from tests.conftest import normalise
    assert got == normalise(want)
    rejects = spark.read.parquet(os.path.join(tmp_out, "rejects"))
    assert set(r.reason for r in rejects.collect()) <= {"bad_checksum", "no_label", "cut"}


def test_validation_law(spark, folder):
    report = records.record_file_validation(spark, folder)
    assert report.count() == spark.read.parquet(os.path.join(folder, "record_files.parquet")).count()
    assert report.where(F.col("n_frames") != F.col("n_valid") + F.col("n_bad_checksum") + F.col("n_no_label")).count() == 0


@pytest.mark.parametrize("name", ["record_files.parquet"])
def test_binary_file_reader(spark, tmp_out, name):
    from tessera.sources.records import read_record_files
    path = os.path.join(tmp_out, "tfrecords04")
    os.makedirs(path)
    with open(os.path.join(path, "chunk-0"), "wb") as fh:
        fh.write(frame(example([-1], [1, 2], [0.5, 0.25])))
    rows = read_record_files(spark, path).collect()
    assert [(r.file_no, r.label, list(r["index"])) for r in rows] == [(4, -1, [1, 2])]


def test_frames_total_to_validation_counts(spark, folder):
    frames = records.record_file_frames(spark, folder)
    totals = {(r.path, r.status): r["count"] for r in frames.groupBy("path", "status").count().collect()}
    for r in records.record_file_validation(spark, folder).collect():
        assert totals.get((r.path, "valid"), 0) == r.n_valid
        assert totals.get((r.path, "bad_checksum"), 0) == r.n_bad_checksum
        assert totals.get((r.path, "no_label"), 0) == r.n_no_label


@given(st.binary(max_size=60))
@settings(max_examples=500, deadline=None)
def test_any_payload_is_decoded_or_quarantined(payload):
    """Random bytes under valid checksums, made up for the test, never stop the job."""
    header = struct.pack("<Q", len(payload))
    frame = header + struct.pack("<I", mask(crc32c(header))) + payload + struct.pack("<I", mask(crc32c(payload)))
    rows = decode_file("file", frame)
    assert len(rows["status"]) == 2 and rows["status"][0] in ("valid", "no_label")


def test_a_number_where_a_message_belongs_is_quarantined():
    with pytest.raises(ValueError):
        parse_example(b"\x08\x01")
