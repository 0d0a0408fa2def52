"""The input tables of the jobs, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, as the jobs receive them.
SCHEMAS = {
    "text_lines": "file_name string, byte_offset bigint, value string",
    "vertex_lines": "line_no bigint, value string",
    "edge_lines": "line_no bigint, value string",
    "click_examples": "file_no int, rec_no bigint, label bigint, index array<bigint>, value array<float>",
    "record_files": "path string, modified_at timestamp, length bigint, content binary",
    "matrix_cells": "i bigint, j bigint, v double",
    "model_weights": "feature bigint, weight float",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def vertex_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vertex_lines")


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_lines")


def click_examples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_examples")


def record_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_files")


def matrix_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "matrix_cells")


def model_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_weights")
