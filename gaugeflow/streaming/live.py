"""Live ten-minute statistics: a table that stays up to date while log lines arrive.

Spark keeps the running aggregate of every station and bucket in its state
store, which merges new lines into it and counts each micro-batch once, also
after a stop.  There is no watermark: a line counts however late it comes.
After each batch the buckets that it changed are appended with their new
totals.  Readers take the newest totals of each bucket, so a batch that is
written again after a stop changes nothing and nothing is ever deleted.  Every
``snapshot_every`` batches all current totals are written together, which
bounds what readers have to look through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.operators.resample import STATS, resample
from gaugeflow.sources.logs import GAUGE_ROOT, parse_lenient

SCHEMA = "station string, timestamp long, mean double, std double, min double, max double, count long, batch_id long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that the stream writes; empty before its first batch."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def current_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics as of the last finished batch: one row per station and non-empty bucket."""
    snapshots = _table(spark, f"{out_dir}/snapshots", f"{SCHEMA}, through long")
    newest = snapshots.agg(F.max("through")).first()[0]
    rows = _table(spark, f"{out_dir}/updates", SCHEMA)
    if newest is not None:
        rows = rows.where(F.col("batch_id") > newest).unionByName(snapshots.where(F.col("through") == newest).drop("through"))
    latest = rows.groupBy("station", "timestamp").agg(F.max_by(F.struct(*STATS, "batch_id"), "batch_id").alias("last"))
    return latest.select("station", "timestamp", "last.*")


def start_live_statistics(spark: SparkSession, lines_stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True, snapshot_every: int = 100, root: str = GAUGE_ROOT) -> StreamingQuery:
    """Start the stream over log lines (``path, line_no, line``); returns the running query.

    Lines are parsed leniently; bad ones drop out one by one.  A repeated line
    counts each time that it was delivered.  ``checkpoint`` holds the progress
    and the state; a stopped stream goes on from there.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(f"{out_dir}/updates"))
        if (batch_id + 1) % snapshot_every == 0:
            (current_statistics(spark, out_dir).withColumn("through", F.lit(batch_id).cast("long"))
             .write.mode("append").partitionBy("through").parquet(f"{out_dir}/snapshots"))

    stats = resample(parse_lenient(lines_stream, root), "10min", ["station"])
    writer = stats.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # The state has a row for every bucket ever seen, so it lives on disk; the query keeps the setting it starts with.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
