"""The append-only import log: current state per file name, history, skip lists.

The log keeps every status write (``indexing``, then ``ready`` or
``error``).  The current state of a file name is its latest row; among rows
written at the same instant ``ready`` beats ``error`` beats ``indexing``.
Compaction is one partial aggregate per file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.ordering import with_row_index
from gaugeflow.sources.logs import base_name

STATUSES = ("indexing", "error", "ready")


def status_rank(status: Column) -> Column:
    """Tie-break rank of a status written at the same instant (higher wins)."""
    return (F.when(status == "ready", F.lit(2)).when(status == "error", F.lit(1))
            .when(status == "indexing", F.lit(0)).otherwise(F.lit(-1)))


def latest_status(log: DataFrame) -> DataFrame:
    """One row per file name from its latest log row, with ``history_rows``."""
    best = F.max(F.struct(
        F.col("imported_at"), status_rank(F.col("status")).alias("_rank"), F.col("status"),
        F.col("records_count"), F.col("error_msg")))
    x = log.groupBy("filename").agg(best.alias("_b"), F.count(F.lit(1)).alias("history_rows"))
    return x.select(
        "filename", F.col("_b.status").alias("status"), F.col("_b.records_count").alias("records_count"),
        F.col("_b.error_msg").alias("error_msg"), F.col("_b.imported_at").alias("imported_at"),
        F.col("history_rows"))


def import_history(log: DataFrame) -> DataFrame:
    """Display list: latest row per file name, newest first, null counts as 0.

    ``position`` numbers rows by ``imported_at`` descending, then file name.
    Numbering uses day blocks of the (negated) time, so no single task sorts
    the whole log.
    """
    cur = latest_status(log).select(
        "filename", "status", F.coalesce(F.col("records_count"), F.lit(0)).cast("long").alias("records_count"),
        "imported_at")
    micros = F.unix_micros(F.col("imported_at"))
    block = F.floor(-micros / F.lit(86_400_000_000)).cast("long")
    out = with_row_index(cur, [], [F.col("imported_at").desc(), F.col("filename").asc()], block, out="position")
    return out.select(F.col("position").cast("int"), "filename", "status", "records_count", "imported_at")


def requested_paths(requests: DataFrame) -> DataFrame:
    """Distinct paths named in any request's file list."""
    return requests.select(F.explode("files").alias("path")).distinct()


def files_to_load(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requested paths with the current status of their base name and whether to load them.

    A path is skipped exactly when its base name is ``ready``; ``indexing`` and
    ``error`` are retried.  Equal base names in different folders share one
    status.
    """
    paths = requested_paths(requests).withColumn("base_name", base_name(F.col("path")))
    cur = latest_status(log).select(F.col("filename").alias("base_name"), "status")
    x = paths.join(cur, "base_name", "left")
    return x.select("path", "base_name", "status",
                    F.coalesce(F.col("status") != "ready", F.lit(True)).alias("load"))


def write_compacted_log(log: DataFrame, path: str) -> None:
    """Write the current state per file name as its own table (one row per name)."""
    latest_status(log).write.mode("errorifexists").parquet(path)


def load_log_rows(loaded: DataFrame, started_at: Column) -> DataFrame:
    """``indexing`` then ``ready`` rows for the files an append-once import loaded.

    ``loaded`` has ``base_name``, ``records_count`` and ``seq`` (entry order);
    ``started_at`` is the run's start time.  Rows are a microsecond apart in
    entry order, so the latest row of each name is its ``ready`` row.
    """
    at = F.timestamp_add("MICROSECOND", F.col("seq.pos") * 2, started_at)
    base = loaded.select(F.col("base_name").alias("filename"), "records_count", at.alias("_at"))
    indexing = base.select("filename", F.lit("indexing").alias("status"),
                           F.lit(None).cast("long").alias("records_count"),
                           F.lit(None).cast("string").alias("error_msg"), F.col("_at").alias("imported_at"))
    ready = base.select("filename", F.lit("ready").alias("status"), F.col("records_count").cast("long"),
                        F.lit(None).cast("string").alias("error_msg"),
                        F.timestamp_add("MICROSECOND", F.lit(1), F.col("_at")).alias("imported_at"))
    return indexing.unionByName(ready)
