"""The readings store on disk, and a restartable import run that writes it.

The store is Parquet partitioned by ``month`` (``yyyy-MM`` of the UTC time),
so time-range readers prune whole months.  Writes never delete anything:
an import run writes into its own run folder, one sub-folder per step, and
a step that finished (Spark wrote ``_SUCCESS``) is read back instead of
recomputed when the run is restarted after a stop.  Steps, in order:

1. ``staged``: the incoming rows kept after cleaning, with their file entry;
2. ``files``: one row per file entry (failure, raw, kept and removed rows);
3. ``touched`` and ``months``: the months overlapped by an effective file, and the new content of every month touched by an effective file,
   computed from the stored rows and the staged rows;
4. ``import_log``: ``indexing`` then ``ready`` (with count) or ``error`` per
   file name, later than every row of the import log it is appended to.

Readers combine the untouched months of the previous store with the new
months (:func:`read_store` with several folders and the ``touched`` list, so
a month emptied by the import disappears).
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS
from gaugeflow.functions.timecols import fmt
from gaugeflow.plans import imports
from gaugeflow.sources.logs import GAUGE_ROOT, base_name
from gaugeflow.sources.tables import READINGS_SCHEMA

STORE_COLUMNS = ("timestamp_ms", "level", "source_file", "station")


def month_of(t: str = "timestamp_ms"):
    return fmt(t, "yyyy-MM")


def write_store(df: DataFrame, path: str) -> None:
    """Write readings partitioned by month, sorted by station and time inside each file."""
    x = df.select(*STORE_COLUMNS).withColumn("month", month_of())
    (x.repartition("month", "station").sortWithinPartitions("month", "station", "timestamp_ms")
     .write.partitionBy("month").mode("errorifexists").parquet(path))


def read_store(spark: SparkSession, *paths: str, touched: DataFrame | None = None, since_ms: int | None = None,
               until_ms: int | None = None) -> DataFrame:
    """Read one or more store folders; later folders replace the months they hold.

    With ``since_ms`` or ``until_ms`` (both included) only readings of that time
    are returned, and only the folders of its months are read.

    With ``touched`` (a ``month`` column, as written by :class:`ImportRun`),
    those months of the older folders are replaced even where the newer folder
    has no rows left for them, so a month emptied by an import disappears.
    """
    from pyspark.sql import types as T

    schema = T.StructType([*READINGS_SCHEMA.fields, T.StructField("month", T.StringType())])
    wanted = F.lit(True)
    for bound, side in ((since_ms, "__ge__"), (until_ms, "__le__")):
        if bound is not None:
            month = datetime.datetime.fromtimestamp(bound / 1000, datetime.timezone.utc).strftime("%Y-%m")
            wanted = wanted & getattr(F.col("month"), side)(month) & getattr(F.col("timestamp_ms"), side)(bound)
    frames = [spark.read.schema(schema).parquet(p).where(wanted) for p in paths]
    out = frames[-1]
    for older in reversed(frames[:-1]):
        replaced = out.select("month").distinct()
        if touched is not None:
            replaced = replaced.unionByName(touched.select("month")).distinct()
        out = out.unionByName(older.join(replaced, "month", "left_anti"))
    return out.select(*STORE_COLUMNS)


def touched_months(extents: DataFrame) -> DataFrame:
    """Distinct months overlapped by the given ``lo``/``hi`` extents."""
    days = extents.select(F.explode(F.sequence(F.floor(F.col("lo") / F.lit(DAY_MS)).cast("long"),
                                               F.floor(F.col("hi") / F.lit(DAY_MS)).cast("long"))).alias("d"))
    return days.select(month_of(F.col("d") * F.lit(DAY_MS)).alias("month")).distinct()


def import_log_rows(per_entry: DataFrame, started_at: Column) -> DataFrame:
    """``indexing`` then ``ready``/``error`` rows per file name, decided by the name's last entry.

    ``started_at`` is the time of the run; the final row follows it by a microsecond.
    """
    last = per_entry.groupBy(base_name(F.col("path")).alias("filename")).agg(
        F.max(F.struct("seq", "path", "failed", "kept_rows")).alias("last")).select("filename", "last.*")
    indexing = last.select("filename", F.lit("indexing").alias("status"),
                           F.lit(None).cast("long").alias("records_count"),
                           F.lit(None).cast("string").alias("error_msg"), started_at.alias("imported_at"))
    done = last.select(
        "filename",
        F.when(F.col("failed"), F.lit("error")).otherwise(F.lit("ready")).alias("status"),
        F.when(~F.col("failed"), F.col("kept_rows")).cast("long").alias("records_count"),
        F.when(F.col("failed"), F.concat(F.lit("bad timestamp in "), F.col("path"))).alias("error_msg"),
        F.timestamp_add("MICROSECOND", F.lit(1), started_at).alias("imported_at"))
    return indexing.unionByName(done)


def after_log(log: DataFrame | None) -> Column:
    """The present time, or just after the newest row of ``log`` if that lies ahead."""
    newest = log.agg(F.unix_micros(F.max("imported_at"))).first()[0] if log is not None else None
    if newest is None:
        return F.current_timestamp()
    return F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(newest + 1)))


class ImportRun:
    """A restartable replacing import writing into ``run_dir`` (see module docs)."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.folders: dict[str, str] = {}

    def _finished(self, name: str) -> str | None:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.run_dir)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        for st in fs.listStatus(root):
            p = st.getPath()
            if p.getName().startswith(name + "-") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                return p.toString()
        return None

    def _step(self, name: str, build, partition_by: str | None = None) -> DataFrame:
        done = self._finished(name)
        if done is None:
            done = f"{self.run_dir}/{name}-{uuid.uuid4().hex}"
            w = build().write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(partition_by)
            w.parquet(done)
        self.folders[name] = done
        return self.spark.read.parquet(done)

    def run(self, stored: DataFrame, lines: DataFrame, requests: DataFrame, hampel: bool = False,
            root: str = GAUGE_ROOT, log: DataFrame | None = None) -> dict[str, DataFrame]:
        """Run (or resume) the import; returns the written step tables and per-request totals.

        ``log`` is the import log that the run's own log rows will be appended to.
        """
        state: dict = {}

        def compute():
            if not state:
                _, state["per_entry"], state["incoming"] = imports.replace_import(
                    stored, lines, requests, root, hampel, with_incoming=True)
            return state

        staged = self._step("staged", lambda: compute()["incoming"])
        files = self._step("files", lambda: compute()["per_entry"])
        effective = files.where(~F.col("failed") & (F.col("kept_rows") >= 1))
        months = self._step("touched", lambda: touched_months(effective.select("lo", "hi")))

        def new_months():
            extents = effective.select("station", "lo", "hi", "seq")
            final = imports.replace_by_extents(stored, staged, extents, imports.lowest_seq())
            final = final.withColumn("month", month_of())
            return final.join(F.broadcast(months), "month", "inner").select(*STORE_COLUMNS, "month")

        written = self._step("months", new_months, partition_by="month")
        log_rows = self._step("import_log", lambda: import_log_rows(files, after_log(log)))
        return {"staged": staged, "files": files, "touched": months, "months": written, "import_log": log_rows,
                "totals": imports.request_totals(files)}


def append_store(df: DataFrame, path: str) -> None:
    """Append readings to a store folder (creating it if missing), without de-duplication."""
    x = df.select(*STORE_COLUMNS).withColumn("month", month_of())
    (x.repartition("month", "station").sortWithinPartitions("month", "station", "timestamp_ms")
     .write.partitionBy("month").mode("append").parquet(path))
