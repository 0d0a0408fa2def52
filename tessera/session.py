"""Session helpers: building a session, locating the shared work folder, shipping the package."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

#: Folders written by :func:`materialize` and not yet deleted.
_intermediate: list[str] = []

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str | None = None, app: str = "tessera", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session tuned for these jobs.

    AQE is on so that shuffle partitions coalesce and skewed join partitions split at run time.
    The web UI stays off: nothing here needs it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or ``setCheckpointDir``).
    Only a local session may do without one: there a fresh local folder is made and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared work folder: cuts the lineage, keeps the partitioning.

    The rows are persisted first, so writing the checkpoint reads them back instead of
    computing them a second time; the persisted copy is released afterwards.
    """
    from pyspark import StorageLevel

    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = cached.checkpoint(eager=True)
    cached.unpersist()
    return result


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared work folder and read it back.

    One job, and the result's plan is a plain scan: lineage is cut without computing twice. The
    folder is deleted when the program ends, or earlier by :func:`discard_intermediate`.
    """
    result, path = materialize_at(df, name)
    if not _intermediate:
        atexit.register(discard_intermediate, df.sparkSession)
    _intermediate.append(path)
    return result


def discard_intermediate(spark: SparkSession) -> None:
    """Delete all tables that :func:`materialize` wrote in this program; call it once results are saved."""
    while _intermediate:
        path = _intermediate.pop()
        try:
            discard(spark, path)
        except Exception:  # the session has ended, and its gateway with it
            return


def materialize_at(df: DataFrame, name: str = "table") -> tuple[DataFrame, str]:
    """Like :func:`materialize`, also returning the folder written, for :func:`discard`."""
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote with :func:`materialize_at` once nothing reads it any more."""
    fs, jpath = hadoop_path(spark, path)
    fs.delete(jpath, True)


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as that file system's object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    fs, jpath = hadoop_path(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, which exists, is a folder."""
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically enough for a progress marker (write, then rename)."""
    fs, jpath = hadoop_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex[:8])
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker written by :func:`write_marker`, or None when absent."""
    if not path_exists(spark, path):
        return None
    fs, jpath = hadoop_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Zips the package once per session, copies the archive into the shared work folder and adds
    it with ``addPyFile``, so executors fetch it from there.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tessera_shipped", False):
        return
    build = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = os.path.join(build, "tessera.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(_PACKAGE_DIR):
            for fname in files:
                if fname.endswith((".py", ".sql")):
                    full = os.path.join(root, fname)
                    zf.write(full, os.path.relpath(full, os.path.dirname(_PACKAGE_DIR)))
    shared = f"{job_dir(spark, 'package')}/tessera.zip"
    fs, target = hadoop_path(spark, shared)
    fs.copyFromLocalFile(sc._jvm.org.apache.hadoop.fs.Path("file://" + archive), target)
    sc.addPyFile(shared)
    sc._tessera_shipped = True
