"""Incremental ingest of arriving log files with Structured Streaming.

The stream carries log lines (``path, line_no, line``).  The lines of one log
file may arrive in any number of part files and micro-batches, so no batch can
tell whether a file is sound: that is decided when the result is read, over all
that has arrived.  Each batch, in ``foreachBatch``:

1. drops paths whose base name was ``ready`` before the stream started;
2. parses the rest strictly and appends the candidate lines, those with an
   impossible timestamp included, and the paths it has seen;
3. appends one row to the commits table.  Readers keep only what committed
   attempts wrote and a committed batch is skipped when it is replayed, so a
   stop at any point neither duplicates nor loses a line and nothing is ever
   deleted.

Progress lives in the query's checkpoint, so a stopped stream resumes where
it left off.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.config import FLOOR_MS
from gaugeflow.sources.importlog import latest_status
from gaugeflow.sources.logs import GAUGE_ROOT, base_name, station_of, strict_candidates

ATTEMPT = "batch_id long, attempt string"
TABLES = {
    "candidates": f"path string, line_no long, station string, timestamp_ms long, level double, {ATTEMPT}",
    "files": f"path string, {ATTEMPT}",
    "commits": f"committed_at timestamp, {ATTEMPT}",
}


def _written(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of :data:`TABLES`; empty before the stream has written it."""
    path = f"{out_dir}/{name}"
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)


def _committed(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Rows of a table that committed attempts wrote, with the time of the commit."""
    return _written(spark, out_dir, name).join(_written(spark, out_dir, "commits"), ["batch_id", "attempt"])


def stream_table(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file (read from its
    folder with a file-name filter).  ``files_per_trigger`` bounds a micro-batch."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def make_batch_writer(spark: SparkSession, out_dir: str, ready_names: DataFrame, root: str = GAUGE_ROOT):
    """The ``foreachBatch`` function of :func:`start_ingest`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not _written(spark, out_dir, "commits").where(F.col("batch_id") == batch_id).isEmpty():
            return
        keys = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(uuid.uuid4().hex)}

        def append(df: DataFrame, name: str) -> None:
            df.withColumns(keys).write.mode("append").partitionBy(*keys).parquet(f"{out_dir}/{name}")

        lines = batch.select("path", "line_no", "line").join(
            ready_names, base_name(F.col("path")) == F.col("filename"), "left_anti")
        found = strict_candidates(lines).where(
            F.col("candidate") & (F.col("bad_time") | (F.col("timestamp_ms") > F.lit(FLOOR_MS))))
        append(found.select("path", "line_no", station_of(F.col("path"), root).alias("station"), "timestamp_ms",
                            "level"), "candidates")
        append(lines.select("path").distinct(), "files")
        append(spark.range(1).select(F.current_timestamp().alias("committed_at")), "commits")

    return write_batch


def start_ingest(spark: SparkSession, lines_stream: DataFrame, import_log: DataFrame, out_dir: str,
                 checkpoint: str, available_now: bool = True, root: str = GAUGE_ROOT) -> StreamingQuery:
    """Start the ingest stream; returns the running query.

    ``lines_stream`` is a streaming DataFrame of ``path, line_no, line``;
    ``import_log`` the history as it stood when the stream started.
    """
    ready = latest_status(import_log).where(F.col("status") == "ready").select("filename")

    writer = lines_stream.writeStream.foreachBatch(make_batch_writer(spark, out_dir, ready, root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings of all sound files that have arrived so far; a file with an impossible timestamp gives none."""
    found = _committed(spark, out_dir, "candidates")
    failed = found.where(F.col("timestamp_ms").isNull()).select("path").distinct()
    return found.where(F.col("timestamp_ms").isNotNull()).join(failed, "path", "left_anti").select(
        "station", "timestamp_ms", "level", base_name(F.col("path")).alias("source_file"))


def ingest_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One status row per file that has arrived: ``ready`` with its count, or ``error`` with the first bad line."""
    files = _committed(spark, out_dir, "files").groupBy("path").agg(F.max("committed_at").alias("imported_at"))
    found = _committed(spark, out_dir, "candidates").groupBy("path").agg(
        F.count("timestamp_ms").alias("n"),
        F.min(F.when(F.col("timestamp_ms").isNull(), F.col("line_no"))).alias("bad_line"))
    bad = F.col("bad_line").isNotNull()
    return files.join(found, "path", "left").select(
        "path", base_name(F.col("path")).alias("filename"),
        F.when(bad, F.lit("error")).otherwise(F.lit("ready")).alias("status"),
        F.when(~bad, F.coalesce(F.col("n"), F.lit(0))).alias("records_count"),
        F.when(bad, F.concat(F.lit("bad timestamp at line "), F.col("bad_line").cast("string"))).alias("error_msg"),
        "imported_at")
