"""Saved state for iterative jobs: one Parquet table per saved step in a shared folder.

A step counts once its table is complete, which its success file shows, so a reader never sees a
half-written step. Reading the table back cuts the lineage, and a stopped run resumes from the
latest complete step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import path_exists, subfolders


class StepStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, step: int) -> str:
        return f"{self.root}/step={step:09d}"

    def save(self, df: DataFrame, step: int) -> DataFrame:
        """Write ``df`` as step ``step`` and return the table read back."""
        path = self._path(step)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def latest_step(self) -> int | None:
        steps = [int(name.split("=", 1)[1]) for name in subfolders(self.spark, self.root) if name.startswith("step=")]
        return max((step for step in steps if self.has(step)), default=None)

    def load(self, step: int) -> DataFrame:
        return self.spark.read.parquet(self._path(step))

    def has(self, step: int) -> bool:
        return path_exists(self.spark, f"{self._path(step)}/_SUCCESS")
