"""Record-file jobs over ``record_files``: decoding with quarantine, and per-file validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir, materialize
from tessera.sources.records import decode_records, file_report, frame_rejects, valid_frames
from tessera.sources.tables import record_files


def record_file_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decode every record file into ``(path, file_no, rec_no, label, index, value)``.

    Both checksums of every frame are verified. The decoded examples are written to
    ``<out>/examples`` and bad frames and cut-off tails to ``<out>/rejects`` with path, record
    number and reason; the result is read back from ``<out>/examples``.
    """
    out = out_dir or job_dir(spark, "record-ingest")
    decoded = materialize(decode_records(record_files(spark, folder)), "decoded")
    frame_rejects(decoded).write.mode("overwrite").parquet(f"{out}/rejects")
    valid_frames(decoded).write.mode("overwrite").parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples")


def record_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per record file: complete, valid and defective frames, and whether it was cut short."""
    report = file_report(decode_records(record_files(spark, folder)))
    return report.select("path", "file_no", "n_frames", "n_valid", "n_bad_checksum", "n_no_label",
                         "n_bad_label", "n_length_mismatch", "cut")


def record_file_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One row per complete frame of every record file: ``(path, file_no, rec_no, status)``.

    ``status`` is ``valid``, ``bad_checksum`` or ``no_label``; it lets a bad upload be traced to
    the exact frames, and the per-file validation counts are its group totals.
    """
    decoded = decode_records(record_files(spark, folder))
    return decoded.where(F.col("status") != "eof").select("path", "file_no", "rec_no", "status")
