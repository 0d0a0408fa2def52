"""Restartable streams whose results live in Spark's own stores.

Counts are kept in the state of a streaming aggregation and read back from there; rows go to a table through
Spark's file sink. Both commit every micro-batch exactly once, so a stream can stop at any point and go on
from its checkpoint, with or without new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import is_folder, job_dir, path_exists


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the Parquet files of ``table``.

    ``<folder>/<table>.parquet`` may be one file or a folder of part files; without it, the files in
    ``folder`` itself are the table.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if not path_exists(spark, path):
        path = folder
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def _catch_up(stream: DataFrame, checkpoint: str, mode: str, sink: str, path: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    The state grows with the number of distinct keys, so a session still on the default in-memory
    state store is switched to RocksDB, which keeps state on local disk and its changes in the checkpoint.
    """
    spark = stream.sparkSession
    if spark.conf.get(STATE_STORE, MEMORY_STORE) == MEMORY_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB_STORE)
    writer = stream.writeStream.format(sink).outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.start(path).awaitTermination()


def keep_totals(grouped: DataFrame, checkpoint: str, keys: str, values: str) -> DataFrame:
    """Bring a streaming aggregation up to date and return all its groups.

    ``grouped`` is ``groupBy(...).agg(...)`` over a stream; ``keys`` and ``values`` are the schema of its keys and of its
    sums and counts, in order. Nothing is written but the state.
    """
    _catch_up(grouped, checkpoint, "update", "noop")
    spark = grouped.sparkSession
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], f"{keys}, {values}")
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    named = [F.col(column).cast(f"struct<{', '.join(field.strip().replace(' ', ': ', 1) for field in fields.split(','))}>").alias(column)
             for column, fields in (("key", keys), ("value", values))]
    return state.select(*named).select("key.*", "value.*")


def append_rows(rows: DataFrame, checkpoint: str, path: str) -> DataFrame:
    """Append the new rows of a stream to the table at ``path`` and return the whole table."""
    _catch_up(rows, checkpoint, "append", "parquet", path)
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], rows.schema)


def state_root(spark: SparkSession, name: str, state_dir: str | None) -> str:
    """The folder that holds everything a stream must find again after a stop."""
    return (state_dir or job_dir(spark, name)).rstrip("/")
