"""Readers for the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder.
Readers project the documented columns so that later filters and
projections are pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("station", T.StringType()),
])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

IMPORT_LOG_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_count", T.LongType()),
    T.StructField("error_msg", T.StringType()),
    T.StructField("imported_at", T.TimestampType()),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings store: ``timestamp_ms, level, source_file, station``."""
    return read_table(spark, root, "gauge_readings").select(
        *[F.col(f.name).cast(f.dataType) for f in READINGS_SCHEMA.fields])


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of incoming log files: ``path, line_no, line``."""
    return read_table(spark, root, "log_lines").select(
        *[F.col(f.name).cast(f.dataType) for f in LOG_LINES_SCHEMA.fields])


def import_log(spark: SparkSession, root: str) -> DataFrame:
    """Append-only import history."""
    return read_table(spark, root, "import_log").select(
        *[F.col(f.name).cast(f.dataType) for f in IMPORT_LOG_SCHEMA.fields])


def import_requests(spark: SparkSession, root: str) -> DataFrame:
    """Import batches: ``request_id, requested_at, files, filter_outliers, half_window, k``."""
    return read_table(spark, root, "import_requests").select(
        F.col("request_id").cast("long"), F.col("requested_at").cast("timestamp"),
        F.col("files"), F.col("filter_outliers").cast("boolean"),
        F.col("half_window").cast("int"), F.col("k").cast("double"))


def chart_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored chart and export requests."""
    return read_table(spark, root, "chart_requests").select(
        F.col("request_id").cast("long"), "station", "start_date", "end_date", "frequency")
